"""Reports worked out by hand on one small star.

January 2025 revenue: North 120 of 100 planned, South 95 of 100; February: North 50 of 50.
January 2025 OpEx: Admin 106 of 100 planned, Sales 180 of 200.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from frames import sale, ts, write_star
from ledgerlens.plans import grids, trends


@pytest.fixture(scope="module")
def star_dir(spark, tmp_path_factory):
    fact = [sale(1, 20250105, 1, D("120.00"), ts("2025-01-06"), cost=D("40.00")), sale(2, 20250105, 2, D("95.00"), ts("2025-01-06"), cost=D("50.00")),
            sale(3, 20250205, 1, D("50.00"), ts("2025-02-06"), cost=D("10.00")), sale(4, 20240105, 1, D("100.00"), ts("2024-01-06"), cost=D("60.00")),
            sale(5, 20240205, 2, D("80.00"), ts("2024-02-06"), cost=D("20.00"))]
    return write_star(
        spark, str(tmp_path_factory.mktemp("reports")), fact_sales=fact,
        budget_revenue=[(1, 1, 2025, 1, D("100.00")), (2, 2, 2025, 1, D("100.00")), (3, 1, 2025, 2, D("50.00")), (4, 1, 2024, 1, D("90.00"))],
        budget_opex=[(1, 10, 2025, 1, D("100.00")), (2, 11, 2025, 1, D("200.00"))],
        actual_opex=[(1, 10, 2025, 1, D("106.00")), (2, 11, 2025, 1, D("180.00"))])


def table(df, keys):
    """Rows by their first `keys` columns, other columns rounded where they are doubles."""
    rows = [tuple(round(v, 2) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return {r[:keys]: r[keys:] for r in rows}


def test_revenue_cells_are_flagged_beyond_a_tenth(spark, star_dir):
    assert table(grids.revenue_grid_flags(spark, star_dir), 2) == {
        ("North", 1): (D("100.00"), D("120.00"), D("20.00"), 0.2, "FLAG"), ("South", 1): (D("100.00"), D("95.00"), D("-5.00"), -0.05, ""),
        ("North", 2): (D("50.00"), D("50.00"), D("0.00"), 0.0, "")}


def test_headline_figures(spark, star_dir):
    # 265 of 250; 286 of 300; one revenue cell beyond 10 % and both cost cells beyond 5 %
    assert table(grids.kpi_summary(spark, star_dir), 0) == {(): (D("15.00"), 6.0, D("14.00"), -4.67, 3, 5)}


def test_lights_have_opposite_polarity_for_costs(spark, star_dir):
    assert table(grids.traffic_light(spark, star_dir), 3) == {
        ("Revenue", "North", 1): (0.2, "green"), ("Revenue", "South", 1): (-0.05, "yellow"), ("Revenue", "North", 2): (0.0, "yellow"),
        ("OpEx", "Admin", 1): (0.06, "red"), ("OpEx", "Sales", 1): (-0.1, "green")}


def test_months_behind_a_territory(spark, star_dir):
    assert table(grids.drill_through(spark, star_dir, region_name="North"), 1) == {
        (1,): (D("100.00"), D("120.00"), D("20.00"), 20.0), (2,): (D("50.00"), D("50.00"), D("0.00"), 0.0)}


def test_thresholds_widen_with_detail(spark, star_dir):
    # North is 170 of 150 for the year, beyond 10 %; its January is 20 % off, within the 25 % of a single cell
    assert table(grids.grain_aware_flags(spark, star_dir), 3) == {
        ("company", None, None): (6.0, 0.1, ""), ("region", "North", None): (13.33, 0.1, "FLAG"), ("region", "South", None): (-5.0, 0.1, ""),
        ("cell", "North", 1): (20.0, 0.25, ""), ("cell", "North", 2): (0.0, 0.25, ""), ("cell", "South", 1): (-5.0, 0.25, "")}


def test_growth_planned_and_delivered(spark, star_dir):
    assert table(trends.yoy_growth_vs_plan(spark, star_dir), 1) == {
        ("North",): (D("100.00"), D("170.00"), D("150.00"), 50.0, 70.0), ("South",): (D("80.00"), D("95.00"), D("100.00"), 25.0, 18.75)}


def test_margin_and_growth_by_month(spark, star_dir):
    # January 2025 follows no December, so it has no monthly growth
    assert table(trends.sales_margin_growth(spark, star_dir), 2) == {
        (2024, 1): (D("100.00"), D("40.00"), 40.0, None, None), (2024, 2): (D("80.00"), D("60.00"), 75.0, -20.0, None),
        (2025, 1): (D("215.00"), D("125.00"), 58.14, None, 115.0), (2025, 2): (D("50.00"), D("40.00"), 80.0, -76.74, -37.5)}
