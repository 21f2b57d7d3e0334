"""Known answers, worked out by hand, for the close, quotas, plan history, customer bridge, significance and the cube."""

from __future__ import annotations

from decimal import Decimal as D
from itertools import product

import pytest
from pyspark.sql import functions as F

from frames import sale, ts, write_star
from ledgerlens.operators.cube import DIMENSIONS, MeasuresCube, level_of
from ledgerlens.operators.planning import weighted_pick
from ledgerlens.plans import closing, customers, plan_versions, significance
from ledgerlens.sources.star import star_scan


def rows(df, *key):
    return {tuple(r[k] for k in key): tuple(v for k, v in r.asDict().items() if k not in key) for r in df.collect()}


CLOSE = [
    sale(1, 20250110, 1, D("100.00"), ts("2025-01-11")), sale(1, 20250110, 1, D("100.00"), ts("2025-01-11")),  # a copy
    sale(1, 20250110, 1, D("90.00"), ts("2025-03-01")),                                                     # restated after the close
    sale(2, 20250120, 1, D("40.00"), ts("2025-02-05", 23)),                                                 # an hour before the close
    sale(3, 20250121, 1, D("7.00"), ts("2025-02-06", 0)),                                                   # at the close: late
    sale(4, 20250131, 2, D("5.00"), ts("2025-02-01")), sale(4, 20250201, 2, D("6.00"), ts("2025-02-03")),   # moved on before the close
    sale(5, 20250230, 1, D("999.00"), ts("2025-02-03")),                                                    # no such day
]


def test_month_end_close(spark, tmp_path):
    root = write_star(spark, str(tmp_path / "star"), fact_sales=CLOSE)
    assert rows(closing.month_end_close(spark, root), "region_id", "year", "month") == {
        (1, 2025, 1): (D("140.00"), D("7.00"), D("-10.00"), D("137.00")),
        (2, 2025, 2): (D("6.00"), D("0.00"), D("0.00"), D("6.00"))}


def test_later_rows_never_change_a_closed_month(spark, tmp_path):
    closed = str(tmp_path / "closed")
    first = write_star(spark, str(tmp_path / "a"), fact_sales=CLOSE)
    closing.month_end_close(spark, first, closed).collect()
    more = [*CLOSE, sale(2, 20250120, 1, D("1.00"), ts("2025-05-01")), sale(9, 20250301, 1, D("3.00"), ts("2025-03-02"))]
    second = write_star(spark, str(tmp_path / "b"), fact_sales=more)
    assert rows(closing.month_end_close(spark, second, closed), "region_id", "year", "month") == {
        (1, 2025, 1): (D("140.00"), D("7.00"), D("-49.00"), D("98.00")), (1, 2025, 3): (D("3.00"), D("0.00"), D("0.00"), D("3.00")),
        (2, 2025, 2): (D("6.00"), D("0.00"), D("0.00"), D("6.00"))}
    assert spark.read.parquet(closed).count() == 3


def test_quotas_add_up_to_the_cent(spark, tmp_path):
    fact = [sale(i, 20240105, 1, D("10.00"), ts("2024-01-06"), customer=i) for i in (1, 2, 3)]
    fact += [sale(4, 20240105, 2, D("2.00"), ts("2024-01-06"), customer=1), sale(5, 20240105, 2, D("1.00"), ts("2024-01-06"), customer=2),
             sale(6, 20240105, 2, D("-5.00"), ts("2024-01-06"), customer=3)]
    plan = [(1, 1, 2025, 1, D("60.00")), (2, 1, 2025, 7, D("40.00")), (3, 2, 2025, 1, D("0.02")), (4, 3, 2025, 1, D("8.00")), (5, 4, 2025, 1, D("-8.00"))]
    root = write_star(spark, str(tmp_path), fact_sales=fact, budget_revenue=plan)
    assert rows(customers.customer_quota_allocation(spark, root), "region_id", "customer_id") == {
        (1, 1): (D("10.00"), D("33.34")), (1, 2): (D("10.00"), D("33.33")), (1, 3): (D("10.00"), D("33.33")),  # equal fractions: smallest id
        (2, 1): (D("2.00"), D("0.01")), (2, 2): (D("1.00"), D("0.01")),                                      # 1.33 and 0.67 cents
        (3, None): (D("0.00"), D("8.00"))}


def test_plan_history_and_quarantine(spark, tmp_path):
    first = [(1, 1, 2025, 1, D("100.00")), (2, 1, 2025, 1, D("-10.00")), (3, 1, 2025, 13, D("5.00")), (4, 9, 2025, 1, D("5.00")), (5, 2, 2025, 2, D("1.00"))]
    later = [(1, 2, 1, 2025, 1, D("80.00")), (2, 4, 1, 2025, 1, D("85.00")), (3, 1, 1, 2025, 1, D("5.00")), (4, 3, 3, 2025, 8, D("7.00"))]
    root = write_star(spark, str(tmp_path / "star"), budget_revenue=first, budget_revision=later)
    expected = {
        (1, 1, 1): (2025, D("90.00"), None, False), (1, 1, 2): (2025, D("80.00"), D("-10.00"), False), (1, 1, 4): (2025, D("85.00"), D("5.00"), True),
        (2, 2, 1): (2025, D("1.00"), None, True), (3, 8, 3): (2025, D("7.00"), None, True)}
    out = str(tmp_path / "out")
    for _ in range(2):  # loading again changes nothing
        assert rows(plan_versions.plan_version_load(spark, root, out, mode="overwrite"), "region_id", "month", "version") == expected
    bad = sorted((r.amount, r.region_id, r.month, r.reasons) for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert bad == [(D("5.00"), 1, 1, ["version"]), (D("5.00"), 1, 13, ["month"]), (D("5.00"), 9, 1, ["region_id"])]


def test_customer_bridge(spark, tmp_path):
    lines = [(1, 2024, 1, "10"), (1, 2025, 1, "15"),    # retained in territory 1
             (2, 2024, 1, "20"), (2, 2025, 2, "5"),     # moved from 1 to 2
             (3, 2024, 2, "7"), (4, 2025, 2, "-2"),     # lost; new, with a return only
             (5, 2023, 1, "99"), (5, 2025, 1, "1")]     # earlier years don't count
    fact = [sale(i, year * 10000 + 105, region, D(net), ts(f"{year}-01-06"), customer=c) for i, (c, year, region, net) in enumerate(lines)]
    root = write_star(spark, str(tmp_path), fact_sales=fact)
    assert rows(customers.customer_revenue_bridge(spark, root), "region_id", "movement") == {
        (1, "retained"): (1, D("10.00"), D("15.00"), D("5.00")), (1, "moved_out"): (1, D("20.00"), D("0.00"), D("-20.00")),
        (1, "new"): (1, D("0.00"), D("1.00"), D("1.00")), (2, "moved_in"): (1, D("0.00"), D("5.00"), D("5.00")),
        (2, "lost"): (1, D("7.00"), D("0.00"), D("-7.00")), (2, "new"): (1, D("0.00"), D("-2.00"), D("-2.00"))}


def test_significance(spark, tmp_path):
    fact = [sale(1, 20250105, 1, D("300.00"), ts("2025-01-06")), sale(2, 20250105, 1, D("400.00"), ts("2025-01-06"))]
    fact += [sale(10 + i, 20250205, 1, D("1.00"), ts("2025-02-06")) for i in range(100)]
    plan = [(1, 1, 2025, 1, D("100.00")), (2, 1, 2025, 2, D("130.00")), (3, 1, 2025, 3, D("10.00")), (4, 2, 2025, 1, D("0.00"))]
    root = write_star(spark, str(tmp_path), fact_sales=fact, budget_revenue=plan)
    assert rows(significance.exception_significance(spark, root), "month") == {
        (1,): (1, "North", D("100.00"), D("700.00"), D("600.00"), 2, 500.0, False),    # two large orders
        (2,): (1, "North", D("130.00"), D("100.00"), D("-30.00"), 100, 10.0, True),    # many small ones
        (3,): (1, "North", D("10.00"), D("0.00"), D("-10.00"), 0, 0.0, True)}


@pytest.fixture(scope="module")
def cube_star(spark, tmp_path_factory):
    fact = [sale(i, 20240100 + 100 * (i % 5) + 10000 * (i % 2) + 5, 1 + i % 3, D(i), ts("2025-12-01"), product=1 + i % 2, channel=1 + i % 4) for i in range(1, 90)]
    plans = {
        "budget_revenue": [(i, 1 + i % 4, 2025, 1 + i % 6, D(3 * i)) for i in range(20)],
        "budget_channel": [(i, 1 + i % 3, 1 + i % 4, 2025, 1 + i % 6, D(2 * i)) for i in range(20)],
        "budget_product": [(i, 1 + i % 3, 1 + i % 2, 2025, 1 + i % 6, i, D("1.50")) for i in range(20)]}
    return star_scan(spark, write_star(spark, str(tmp_path_factory.mktemp("cube")), fact_sales=fact, **plans))


def fresh(star, by, members):
    """The same figures straight from the lines."""
    names = {"region_id": 3, "channel_id": 4, "product_id": 2}
    used = {*by, *members}
    plan = None
    if "product_id" not in used:
        plan = ("budget_channel", "budgeted_revenue") if "channel_id" in used else ("budget_revenue", "budgeted_revenue")
    elif "channel_id" not in used:
        plan = ("budget_product", None)
    out = {}
    for r in star.fact_sales.collect():
        row = {"year": r.date_key // 10000, "month": r.date_key // 100 % 100, **{n: r[n] for n in names}}
        if all(row[d] in m for d, m in members.items()):
            cell = out.setdefault((row["year"], *(row[d] for d in by)), [D(0), D(0)])
            cell[1] += r.net_revenue
    for r in star.table(plan[0]).collect() if plan else []:
        if all(r[d] in m for d, m in members.items()):
            cell = out.setdefault((r.year, *(r[d] for d in by)), [D(0), D(0)])
            cell[0] += r[plan[1]] if plan[1] else r.planned_quantity * r.planned_price
    return {k: (v[0] if plan else None, v[1]) for k, v in out.items()}


def test_any_filter_gives_the_figures_of_a_fresh_scan(spark, cube_star, tmp_path):
    cube = MeasuresCube.build(cube_star, str(tmp_path / "cube"))
    choices = {"region_id": [1, 3], "channel_id": [2, 4], "product_id": [1], "month": [1, 2, 4]}
    for filtered in product([False, True], repeat=4):
        members = {d: choices[d] for d, f in zip(DIMENSIONS, filtered) if f}
        for by in ([], ["month"], ["region_id", "month"]):
            got = {(r.year, *(r[d] for d in by)): (r.budget, r.actual) for r in cube.measures(by, **members).collect()}
            assert got == fresh(cube_star, by, members), (by, members)


def test_a_request_reads_one_level_and_never_the_sales(spark, cube_star, tmp_path):
    cube = MeasuresCube.build(cube_star, str(tmp_path / "cube"))
    plan = cube.measures(["month"], years=[2025], region_id=[1])._jdf.queryExecution().executedPlan().toString()
    assert "fact_sales" not in plan and "(level" in plan and str(level_of(["month", "region_id"])) in plan


def test_a_smaller_store_answers_from_finer_levels(spark, cube_star, tmp_path):
    fine = [level_of(["region_id", "month"]), level_of(["region_id", "channel_id", "month"])]
    cube = MeasuresCube.build(cube_star, str(tmp_path / "cube"), fine)
    got = {(r.year,): (r.budget, r.actual) for r in cube.measures().collect()}
    assert cube.level_for([]) == fine[0] and got == fresh(cube_star, [], {})
    assert cube.level_for(["channel_id"]) == fine[1]  # its plan is by channel
    with pytest.raises(ValueError):
        cube.measures(product_id=[1])


def test_later_draws_follow_the_weights_of_earlier_ones(spark):
    years = spark.createDataFrame([(2024, 1), (2025, 3), (2026, 0)], "year int, weight bigint")
    channels = spark.createDataFrame([(2024, 1, 1), (2024, 2, 1), (2025, 2, 9), (2025, 3, 1)], "year int, channel int, weight bigint")
    ids = spark.range(4000).select("id", F.lit("kept").alias("other"))
    picked = weighted_pick(ids, F.col("id"), years, ["year"], slots=3)
    picked = weighted_pick(picked, F.floor(F.col("id") / 4), channels, ["channel"], given=["year"], slots=2)
    shares = {(r.year, r.channel): r["count"] for r in picked.groupBy("year", "channel").count().collect()}
    assert picked.columns == ["id", "other", "year", "channel"]
    assert shares == {(2024, 1): 500, (2024, 2): 500, (2025, 2): 2700, (2025, 3): 300}
