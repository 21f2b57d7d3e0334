"""Known answers for plan/actual alignment and the reports built on it."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from frames import sale, ts, write_star
from ledgerlens.plans import grids, sales, trends


@pytest.fixture(scope="module")
def star_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("star"))
    fact = [
        # Fan-out: one plan line of 100 against three sales of 40 in North, Jan 2025.
        sale(1, 20250105, 1, D("40.00"), ts("2025-01-06")),
        sale(2, 20250110, 1, D("40.00"), ts("2025-01-11")),
        sale(3, 20250120, 1, D("40.00"), ts("2025-01-21")),
        # An exact copy and a restatement of line 3 (the later version counts).
        sale(3, 20250120, 1, D("40.00"), ts("2025-01-21")),
        sale(4, 20250201, 1, D("50.00"), ts("2025-02-02")),
        sale(4, 20250201, 1, D("80.00"), ts("2025-03-15")),
        # Sales in an unplanned month (North, Mar 2025): absent from monthly views, in annual totals.
        sale(5, 20250310, 1, D("30.00"), ts("2025-03-11")),
        # Same month in 2024 must not mix with 2025.
        sale(6, 20240105, 1, D("999.00"), ts("2024-01-06")),
        # A territory missing from dim_region.
        sale(7, 20250105, 9, D("10.00"), ts("2025-01-06")),
        # Coast sells only in an unplanned month; its only plan cell has a zero budget.
        sale(8, 20250515, 3, D("5.00"), ts("2025-05-16")),
    ]
    plan = [
        (1, 1, 2025, 1, D("100.00")),
        (2, 1, 2025, 2, D("60.00")), (3, 1, 2025, 2, D("40.00")),   # duplicate plan lines sum to 100
        (4, 2, 2025, 1, D("100.00")),                               # no sales: actual 0, -100 %
        (5, 3, 2025, 1, D("0.00")),                                 # zero budget
        (6, 1, 2024, 1, D("900.00")),
        (7, 9, 2025, 1, D("5.00")),
    ]
    return write_star(spark, root, fact_sales=fact, budget_revenue=plan)


def test_align_keeps_every_planned_cell(spark, star_dir):
    got = {(r.region_id, r.month): (r.budget, r.actual)
           for r in grids.align_plan_actual_grid(spark, star_dir).collect()}
    assert got == {(1, 1): (D("100.00"), D("120.00")), (1, 2): (D("100.00"), D("80.00")),
                   (2, 1): (D("100.00"), D("0.00")), (3, 1): (D("0.00"), D("0.00")),
                   (9, 1): (D("5.00"), D("10.00"))}


def test_rolled_up_grid_differs_from_annual_when_months_are_unplanned(spark, star_dir):
    got = {r.region_name: r for r in grids.annual_from_monthly(spark, star_dir).collect()}
    assert got["North"].actual == D("200.00")


def test_fanout_audit_counts_without_joining(spark, star_dir):
    got = {(r.region_id, r.year, r.month): r for r in sales.fanout_audit(spark, star_dir).collect()}
    jan = got[(1, 2025, 1)]
    assert (jan.plan_rows, jan.fact_rows, jan.budget, jan.naive_budget, jan.inflation) == (
        1, 3, D("100.00"), D("300.00"), 3.0)
    assert got[(2, 2025, 1)].fact_rows == 0 and got[(2, 2025, 1)].inflation is None


def test_rollup_levels_recompute_percent(spark, star_dir):
    rows = {(r.level, r.region_name, r.month): r for r in grids.variance_rollup(spark, star_dir).collect()}
    company = rows[("company", None, None)]
    assert (company.budget, company.actual) == (D("300.00"), D("200.00"))
    assert company.variance_pct == pytest.approx(-100 / 3)


def test_unplanned_actuals_lists_cells_without_plan(spark, star_dir):
    got = {(r.region_id, r.year, r.month): (r.actual, r.lines) for r in sales.unplanned_actuals(spark, star_dir).collect()}
    assert got == {(1, 2025, 3): (D("30.00"), 1), (3, 2025, 5): (D("5.00"), 1)}


def test_late_sales_report_counts_copies_and_restatements(spark, star_dir):
    got = {(r.year, r.month): r for r in sales.late_sales_report(spark, star_dir).collect()}
    jan, feb = got[(2025, 1)], got[(2025, 2)]
    assert (jan.lines, jan.copies, jan.restated, jan.late_lines) == (4, 1, 0, 0)
    assert (feb.lines, feb.restated, feb.late_lines, feb.late_net_revenue) == (1, 1, 1, D("80.00"))


def test_monthly_trend_keeps_orphan_territories(spark, star_dir):
    got = {r.month: (r.budget, r.actual) for r in grids.monthly_trend(spark, star_dir).collect()}
    assert got[1] == (D("205.00"), D("130.00")) and got[3] == (D("0.00"), D("30.00"))
    assert got[5] == (D("0.00"), D("5.00"))


def test_two_years_never_mix(spark, star_dir):
    rows = trends.rolling_variance(spark, star_dir).collect()
    jan24 = [r for r in rows if r.year == 2024 and r.month == 1 and r.region_name == "North"][0]
    assert (jan24.rolling_budget, jan24.rolling_actual, jan24.months_in_frame) == (D("900.00"), D("999.00"), 1)


def test_revenue_bridge_splits_the_change(spark, tmp_path):
    fact = [sale(1, 20240105, 1, D("100.00"), ts("2024-01-06"), product=1, qty=10),
            sale(2, 20250105, 1, D("132.00"), ts("2025-01-06"), product=1, qty=12),
            sale(3, 20240105, 1, D("50.00"), ts("2024-01-06"), product=2, qty=10),
            sale(4, 20250105, 1, D("30.00"), ts("2025-01-06"), product=2, qty=6),
            sale(5, 20250105, 1, D("20.00"), ts("2025-01-06"), product=3, qty=2),
            sale(6, 20240105, 1, D("40.00"), ts("2024-01-06"), product=4, qty=4)]
    root = write_star(spark, str(tmp_path), fact_sales=fact)
    row = sales.price_volume_mix(spark, root).first()
    assert (row.region_name, row.revenue_prior, row.revenue_current, row.change) == (
        "North", D("190.00"), D("182.00"), D("-8.00"))
    assert (row.price_effect, row.volume_effect, row.mix_effect, row.new_lost_effect) == pytest.approx(
        (12.0, -15.0, 15.0, -20.0))


def test_revenue_bridge_effects_add_up(spark, sf001):
    for r in sales.price_volume_mix(spark, sf001).collect():
        total = r.price_effect + r.volume_effect + r.mix_effect + r.new_lost_effect
        assert total == pytest.approx(float(r.change), abs=0.01)
