"""Physical plan checks and invariance properties."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators.current import current_sales
from ledgerlens.plans import grids, packs, sales
from ledgerlens.sources.star import SCHEMAS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_pick_is_one_hash_aggregation_with_pruned_columns(spark, sf001):
    fact = spark.read.schema(SCHEMAS["fact_sales"]).parquet(f"{sf001}/fact_sales.parquet")
    df = current_sales(fact, ["region_id", "net_revenue"])
    plan = _plan(df)
    assert "SortAggregate" not in plan and "Window" not in plan
    assert plan.count("HashAggregate") == 2  # partial and final
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "customer_id" not in scan and "gross_profit" not in scan


def test_active_customers_estimate_within_five_percent(spark, sf001):
    est = sales.active_customers_approx(spark, sf001)
    fact = spark.read.schema(SCHEMAS["fact_sales"]).parquet(f"{sf001}/fact_sales.parquet")
    exact = current_sales(fact, ["region_id", "customer_id"]).groupBy("region_id", "year", "month").agg(
        F.countDistinct("customer_id").alias("exact"))
    joined = exact.join(est, ["region_id", "year", "month"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r.exact is not None and r.customers_estimate is not None
        assert abs(r.customers_estimate - r.exact) <= 0.05 * r.exact


def test_dashboard_refresh_writes_every_dataset(spark, sf001, tmp_path):
    got = {r.dataset: r.rows for r in packs.variance_dashboard_refresh(spark, sf001, out_dir=str(tmp_path)).collect()}
    assert set(got) == set(packs.DASHBOARD_PARTS)
    assert got["top_exceptions"] == 10 and got["kpi_summary"] == 1
    assert got["region_heatmap"] == grids.variance_heatmap(spark, sf001).count()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 12), st.integers(-50000, 50000)), min_size=1,
                max_size=25))
def test_copies_of_lines_change_no_cell(spark, lines):
    import datetime as dt
    rows = []
    for i, (region, month, cents) in enumerate(lines):
        net = D(cents) / 100
        row = (i, 20250000 + month * 100 + 1, 1, region, 1, 1, 1, net, D(0), net, D(0), net, D(0), net,
               dt.datetime(2025, month, 2))
        rows.append(row)
    df = spark.createDataFrame(rows, SCHEMAS["fact_sales"])
    doubled = df.unionByName(df)
    from ledgerlens.operators.grid import revenue_actual_cells
    a = sorted(map(tuple, revenue_actual_cells(df, [2025]).collect()))
    b = sorted(map(tuple, revenue_actual_cells(doubled, [2025]).collect()))
    assert a == b


def test_mix_shares_sum_to_one(spark, sf001):
    by_group = {}
    for r in sales.sales_mix(spark, sf001).collect():
        by_group.setdefault((r.dimension, r.year), 0.0)
        by_group[(r.dimension, r.year)] += r.share
    assert by_group and all(v == pytest.approx(1.0) for v in by_group.values())
    seg = {}
    for r in sales.segment_mix(spark, sf001).collect():
        seg[r.year] = seg.get(r.year, 0.0) + r.share
    assert all(v == pytest.approx(1.0) for v in seg.values())


def test_company_measures_equal_the_sum_of_months(spark, sf001):
    months = grids.measures_at_grain(spark, sf001).collect()
    company = grids.measures_at_grain(spark, sf001, grain="company").first()
    assert company.net_variance == sum(r.net_variance for r in months)
    assert company.budget_revenue == sum(r.budget_revenue for r in months)
    with pytest.raises(ValueError):
        grids.measures_at_grain(spark, sf001, grain="region")


def test_hot_copy_group_is_collapsed_before_any_shuffle(spark, sf001):
    fact = spark.read.schema(SCHEMAS["fact_sales"]).parquet(f"{sf001}/fact_sales.parquet")
    for df in (sales.load_history(fact), current_sales(fact, ["net_revenue"])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        first_exchange = plan.rfind("Exchange")
        assert "RepartitionByExpression" not in plan and "repartition" not in plan.lower()
        assert "HashAggregate" in plan[first_exchange:]  # a partial aggregate sits below the first shuffle
