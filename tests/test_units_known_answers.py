"""Known answers for reports by territory, department and channel, and for revised plans."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from frames import sale, ts, write_star
from ledgerlens.plans import plan_versions, sales, units
from ledgerlens.sources.loads import classify_sales
from ledgerlens.sources.star import star_scan


@pytest.fixture(scope="module")
def star_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("units"))
    fact = [sale(1, 20250105, 1, D("110.00"), ts("2025-01-06")), sale(2, 20250405, 1, D("50.00"), ts("2025-04-06")),
            sale(3, 20250105, 2, D("80.00"), ts("2025-01-06"), channel=2)]
    return write_star(
        spark, root, fact_sales=fact,
        budget_revenue=[(1, 1, 2025, 1, D("100.00")), (2, 2, 2025, 2, D("100.00"))],
        budget_channel=[(1, 1, 1, 2025, 1, D("100.00")), (2, 1, 9, 2025, 3, D("5.00"))],
        budget_revision=[(1, 2, 1, 2025, 1, D("90.00")), (2, 3, 1, 2025, 1, D("70.00")), (3, 3, 1, 2025, 1, D("50.00")),
                         (4, 2, 3, 2025, 8, D("20.00"))],
        budget_opex=[(1, 10, 2025, 1, D("100.00")), (2, 10, 2025, 2, D("0.00")), (3, 11, 2025, 1, D("100.00"))],
        actual_opex=[(1, 10, 2025, 1, D("105.00")), (2, 10, 2025, 2, D("1.00")), (3, 11, 2025, 1, D("90.00")),
                     (4, 11, 2025, 13, D("7.00"))])


def test_measures_by_unit(spark, star_dir):
    got = {(r.area, r.unit, r.quarter): (r.budget, r.actual, r.flag) for r in units.measures_by_unit(spark, star_dir).collect()}
    assert got == {
        ("Revenue", "North", 1): (D("100.00"), D("110.00"), ""),  # exactly 10 %
        ("Revenue", "North", 2): (D("0.00"), D("50.00"), ""),
        ("Revenue", "North", None): (D("100.00"), D("160.00"), "FLAG"),
        ("Revenue", "South", 1): (D("100.00"), D("80.00"), "FLAG"),
        ("Revenue", "South", None): (D("100.00"), D("80.00"), "FLAG"),
        ("OpEx", "Admin", 1): (D("100.00"), D("106.00"), "OVERSPEND"),
        ("OpEx", "Admin", None): (D("100.00"), D("106.00"), "OVERSPEND"),
        ("OpEx", "Sales", 1): (D("100.00"), D("90.00"), "UNDERSPEND"),
        ("OpEx", "Sales", None): (D("100.00"), D("90.00"), "UNDERSPEND")}


def test_opex_levels_have_percent_and_flag_of_their_own(spark, star_dir):
    got = {(r.level, r.department_id, r.month): (r.variance, r.variance_pct, r.flag)
           for r in units.opex_variance_rollup(spark, star_dir).collect()}
    assert got == {
        ("company", None, None): (D("-4.00"), -2.0, ""),
        ("department", 10, None): (D("6.00"), 6.0, "OVERSPEND"), ("department", 11, None): (D("-10.00"), -10.0, "UNDERSPEND"),
        ("cell", 10, 1): (D("5.00"), 5.0, ""), ("cell", 10, 2): (D("1.00"), None, ""),
        ("cell", 11, 1): (D("-10.00"), -10.0, "UNDERSPEND")}


def test_annual_scores_reach_from_worst_to_best(spark, star_dir):
    got = {(r.area, r.unit): r.score for r in units.annual_heat_scores(spark, star_dir).collect()}
    assert got == {("Revenue", "North"): 1.0, ("Revenue", "South"): -1.0, ("OpEx", "Admin"): -1.0, ("OpEx", "Sales"): 1.0}


def test_channels_without_plan_or_name_stay(spark, star_dir):
    got = {(r.channel_id, r.month): (r.channel_name, r.budget, r.actual, r.exception_flag)
           for r in plan_versions.channel_variance(spark, star_dir).collect()}
    assert got == {
        (1, 1): ("Online", D("100.00"), D("110.00"), "OK"), (1, 4): ("Online", D("0.00"), D("50.00"), "OK"),
        (1, None): ("Online", D("100.00"), D("160.00"), "FLAG"), (2, 1): ("Retail", D("0.00"), D("80.00"), "OK"),
        (2, None): ("Retail", D("0.00"), D("80.00"), "OK"), (9, 3): (None, D("5.00"), D("0.00"), "FLAG"),
        (9, None): (None, D("5.00"), D("0.00"), "FLAG")}


def test_latest_revision_replaces_earlier_ones(spark, star_dir):
    got = {(r.region_id, r.month): tuple(r)[2:] for r in plan_versions.revised_plan_variance(spark, star_dir).collect()}
    assert got == {
        (1, 1): (D("100.00"), D("120.00"), D("110.00"), D("20.00"), D("10.00"), D("-10.00")),
        (2, 2): (D("100.00"), D("100.00"), D("0.00"), D("0.00"), D("-100.00"), D("-100.00")),
        (3, 8): (None, D("20.00"), D("0.00"), None, None, D("-20.00"))}


def test_sales_load_reads_the_lines_once(spark, sf001):
    plan = classify_sales(star_scan(spark, sf001))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("fact_sales.parquet") == 1


def test_plans_are_matched_with_summed_lines(spark, sf001):
    plan = sales.unplanned_actuals(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and plan.index("Join") < plan.index("Aggregate")
