"""Colour scores, month matrices, YTD, rolling frames and creep runs on small grids."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from frames import write_star
from ledgerlens.operators.scoring import fixed_heat_score, month_matrix, relative_heat_score
from ledgerlens.plans import grids, trends


def test_fixed_score_colours(spark):
    df = spark.createDataFrame([(1, -0.9), (2, 0.0), (3, 0.25), (4, None)], "id int, ratio double")
    got = {r.id: (r.score, r.r, r.g, r.b) for r in
           fixed_heat_score(df, "ratio", F.lit(0.5), F.lit(False)).collect()}
    assert got[1] == (-1.0, 248, 105, 107)
    assert got[2] == (0.0, 255, 235, 132)
    assert got[3] == (0.5, 177, 213, 128)
    assert got[4] == (None, None, None, None)


def test_fixed_score_reversed_for_costs(spark):
    df = spark.createDataFrame([(1, 0.15)], "id int, ratio double")
    row = fixed_heat_score(df, "ratio", F.lit(0.3), F.lit(True)).first()
    assert row.score == pytest.approx(-0.5)


def test_relative_score_uses_median_and_extremes(spark):
    df = spark.createDataFrame([("a", -0.4), ("a", 0.0), ("a", 0.2), ("a", 0.6), ("a", None)], "g string, ratio double")
    got = sorted((r.ratio, r.score) for r in relative_heat_score(df, "g", "ratio", F.lit(False), F.lit(False))
                 .collect() if r.ratio is not None)
    # median of (-0.4, 0, 0.2, 0.6) is 0.1
    assert got == [(-0.4, -1.0), (0.0, pytest.approx(-0.2)), (0.2, pytest.approx(0.2)), (0.6, 1.0)]


def test_relative_score_all_on_one_side_of_zero(spark):
    df = spark.createDataFrame([("c", 0.1), ("c", 0.3)], "g string, ratio double")
    got = sorted(r.score for r in relative_heat_score(df, "g", "ratio", F.lit(True), F.lit(True)).collect())
    assert got == [pytest.approx(-1.0), pytest.approx(-1 / 3)]


def test_month_matrix_leaves_absent_cells_empty(spark):
    df = spark.createDataFrame([("x", 1, 5), ("x", 3, -2)], "unit string, month int, pct int")
    row = month_matrix(df, "unit", "pct").first()
    assert (row.jan, row.feb, row.mar, row.dec) == (5, None, -2, None)


def _opex_star(spark, root, months, creep=True):
    """Admin budget 90,000 a month; actual 1 + 0.018 m times budget (a creeping overspend)."""
    plan, post = [], []
    for i, m in enumerate(months):
        plan.append((i + 1, 10, 2025, m, D("90000.00")))
        factor = D(1) + D("0.018") * m if creep else D(1)
        post.append((1000 + i, 10, 2025, m, (D("90000.00") * factor).quantize(D("0.01"))))
    post.append((1000, 10, 2025, months[0], post[0][4]))  # an exact duplicate posting
    post.append((5000, 10, 2025, 13, D("777.00")))        # a year-end adjustment outside months 1-12
    return write_star(spark, root, budget_opex=plan, actual_opex=post)


def test_ytd_reaches_the_annual_figure(spark, tmp_path):
    root = _opex_star(spark, str(tmp_path), list(range(1, 13)))
    rows = sorted(trends.ytd_variance(spark, root).collect(), key=lambda r: r.month)
    assert rows[0].ytd_pct == pytest.approx(1.8)
    assert rows[-1].ytd_budget == D("1080000.00") and rows[-1].ytd_actual == D("1206360.00")
    assert round(rows[-1].ytd_pct, 1) == 11.7


def test_creep_detection_finds_the_steady_worsening(spark, tmp_path):
    root = _opex_star(spark, str(tmp_path), list(range(1, 13)))
    runs = trends.creep_detection(spark, root).collect()
    assert len(runs) == 1
    run = runs[0]
    assert (run.department_name, run.start_period, run.end_period, run.months) == ("Admin", "2025-01", "2025-12", 12)
    assert run.drift == pytest.approx(19.8)


def test_creep_run_ends_at_a_month_gap(spark, tmp_path):
    root = _opex_star(spark, str(tmp_path), [1, 2, 4, 5, 6, 7, 8, 9, 10])
    runs = {r.start_period: r for r in trends.creep_detection(spark, root).collect()}
    assert "2025-01" not in runs  # Jan-Feb is only two periods long
    assert runs["2025-04"].end_period == "2025-10" and runs["2025-04"].months == 7


def test_rolling_frame_shrinks_over_a_gap(spark, tmp_path):
    plan = [(1, 1, 2025, 1, D("10.00")), (2, 1, 2025, 2, D("10.00")), (3, 1, 2025, 4, D("10.00"))]
    root = write_star(spark, str(tmp_path), budget_revenue=plan)
    rows = {r.month: r for r in trends.rolling_variance(spark, root).collect()}
    assert rows[4].months_in_frame == 2 and rows[4].rolling_budget == D("20.00")
    assert rows[2].months_in_frame == 2 and rows[1].months_in_frame == 1


def test_opex_grid_counts_each_posting_once(spark, tmp_path):
    root = _opex_star(spark, str(tmp_path), [1, 2], creep=False)
    got = {r.month: (r.budget, r.actual, r.exception) for r in grids.opex_grid_flags(spark, root).collect()}
    assert got == {1: (D("90000.00"), D("90000.00"), ""), 2: (D("90000.00"), D("90000.00"), "")}


def test_opex_outlook_adds_remaining_plan(spark, tmp_path):
    root = _opex_star(spark, str(tmp_path), list(range(1, 13)), creep=False)
    row = trends.opex_year_end_outlook(spark, root, cutoff_month=9).first()
    assert (row.department_name, row.actual_to_date, row.remaining_plan, row.full_year_plan) == (
        "Admin", D("810000.00"), D("270000.00"), D("1080000.00"))
    assert row.outlook == D("1080000.00") and row.outlook_pct == 0.0
