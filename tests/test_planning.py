"""Planning operators: buckets, seeded assignment, calendar, drivers, scenarios, repricing."""

from __future__ import annotations

from decimal import Decimal as D

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frames import sale, ts, write_star
from ledgerlens.operators.planning import (
    budget_from_prior_year, calendar_dimension, cumulative_buckets, driver_budget, driver_table,
    line_economics, scenario_overlay, weighted_assignment,
)
from ledgerlens.plans.jobs import (
    CHANNEL_DISCOUNT_RATES, OPEX_DRIVERS, SCENARIO_FACTORS, channel_buckets, driver_opex_plan,
)


def test_buckets_are_adjacent_with_empty_ranges(spark):
    w = spark.createDataFrame([(1, 2), (2, 0), (3, 3)], "k int, weight bigint")
    got = [(r.k, r.lower_bound, r.upper_bound) for r in cumulative_buckets(w, "weight", ["k"]).orderBy("k").collect()]
    assert got == [(1, 0, 2), (2, 2, 2), (3, 2, 5)]
    rows = spark.createDataFrame([(0,)], "id bigint").withColumn("draw", F.lit(2))
    b = cumulative_buckets(w, "weight", ["k"])
    hit = rows.join(b, (rows.draw >= b.lower_bound) & (rows.draw < b.upper_bound)).select("k").collect()
    assert [r.k for r in hit] == [3]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=8))
def test_every_draw_falls_in_exactly_one_bucket(spark, weights):
    if sum(weights) == 0:
        return
    w = spark.createDataFrame(list(enumerate(weights)), "k int, weight bigint")
    b = cumulative_buckets(w, "weight", ["k"]).collect()
    for draw in range(sum(weights)):
        assert sum(1 for r in b if r.lower_bound <= draw < r.upper_bound) == 1


def test_assignment_is_exact_and_independent_of_partitioning(spark):
    ids = [1000000001, 1000000002, 1000000500, 7, 123456789012]
    rows = spark.createDataFrame([(i,) for i in ids], "customer_id bigint")
    buckets = channel_buckets(spark)
    a = {r.customer_id: (r.draw, r.channel_id) for r in
         weighted_assignment(rows, "customer_id", buckets, "channel_id", 42, 100).collect()}
    b = {r.customer_id: (r.draw, r.channel_id) for r in
         weighted_assignment(rows.repartition(3), "customer_id", buckets, "channel_id", 42, 100).collect()}
    assert a == b
    for cid, (draw, channel) in a.items():
        assert draw == (cid * 2654435761 + 42) % 100
        assert channel == (1 if draw < 45 else 2 if draw < 78 else 3)


def test_calendar_covers_two_years(spark):
    cal = calendar_dimension(spark, "2024-01-01", "2025-12-31")
    assert cal.count() == 731
    ends = [r.date_key for r in cal.filter("is_month_end = 1").collect()]
    assert len(ends) == 24 and 20240229 in ends


def test_driver_budget_values(spark, tmp_path):
    plan = {(r.department_id, r.month): r.budgeted_amount
            for r in driver_budget(driver_table(spark, OPEX_DRIVERS), 2025).collect()}
    assert len(plan) == 60
    assert plan[(10, 7)] == D("90000.00")
    assert plan[(11, 9)] == D("210500.00") and plan[(11, 10)] == D("240000.00")
    assert plan[(13, 12)] == D("161600.00")
    root = write_star(spark, str(tmp_path))
    named = driver_opex_plan(spark, root).filter("department_id = 11").first()
    assert named.department_name == "Sales"


def test_scenario_factors(spark):
    cells = spark.createDataFrame([(10, 5, D("1000.00")), (11, 10, D("1000.00")), (11, 12, D("1000.00")),
                                   (13, 3, D("1000.00")), (15, 1, D("1000.05")), (99, 1, D("1000.00"))],
                                  "department_id bigint, month int, budget decimal(18,2)")
    got = {(r.department_id, r.month): (r.factor, r.scenario_amount)
           for r in scenario_overlay(cells, SCENARIO_FACTORS).collect()}
    assert got[(10, 5)] == (D("1.0900"), D("1090.00"))
    assert got[(11, 10)] == (D("1.1200"), D("1120.00"))
    assert got[(11, 12)] == (D("1.3200"), D("1320.00"))
    assert got[(13, 3)] == (D("0.9400"), D("940.00"))
    assert got[(15, 1)] == (D("0.9000"), D("900.05"))  # 900.045 rounds half up
    assert got[(99, 1)] == (D("1.0000"), D("1000.00"))


def test_line_economics_exact_in_cents(spark):
    lines = spark.createDataFrame([(1, 1, 3, 3), (2, 2, 1, -2), (3, 9, 1, 1)],
                                  "transaction_id bigint, product_id bigint, channel_id bigint, quantity bigint")
    products = spark.createDataFrame([(1, D("10.05"), D("6.00")), (2, D("5.00"), D("3.00"))],
                                     "product_id bigint, unit_price decimal(18,2), unit_cost decimal(18,2)")
    got = {r.transaction_id: r for r in line_economics(lines, products, CHANNEL_DISCOUNT_RATES).collect()}
    assert set(got) == {1, 2}
    one = got[1]  # 3 x 10.05 = 30.15; 13 % = 3.9195 -> 3.92
    assert (one.gross_revenue, one.discount_amt, one.net_revenue, one.total_cost, one.gross_profit) == (
        D("30.15"), D("3.92"), D("26.23"), D("18.00"), D("8.23"))
    two = got[2]  # a return: -10.00 gross, 3 % = -0.30
    assert (two.gross_revenue, two.discount_amt, two.net_revenue) == (D("-10.00"), D("-0.30"), D("-9.70"))


def test_budget_from_prior_year_rounds_and_skips_empty_cells(spark, tmp_path):
    fact = [sale(1, 20240105, 1, D("100.05"), ts("2024-01-06")), sale(2, 20240110, 1, D("0.00"), ts("2024-01-11")),
            sale(3, 20240301, 2, D("10.00"), ts("2024-03-02")), sale(3, 20240301, 2, D("20.00"), ts("2024-03-09"))]
    root = write_star(spark, str(tmp_path), fact_sales=fact)
    from ledgerlens.sources.star import star_scan
    got = {(r.region_id, r.month): (r.year, r.budgeted_revenue, r.budget_id)
           for r in budget_from_prior_year(star_scan(spark, root).fact_sales, 2024).collect()}
    assert got == {(1, 1): (2025, D("110.06"), 1202501), (2, 3): (2025, D("22.00"), 2202503)}
