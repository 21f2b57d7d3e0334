"""Loads, quarantine, idempotent reruns, CSV extracts, audits and the batch upsert store."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frames import sale, ts, write_star
from ledgerlens.operators.current import latest_by_key
from ledgerlens.plans import jobs
from ledgerlens.sources.loads import classify_sales
from ledgerlens.sources.star import SCHEMAS, star_scan
from ledgerlens.sources.upsert import KeyedStore, apply_batches


@pytest.fixture(scope="module")
def dirty_star(spark, tmp_path_factory):
    # Made-up lines, customers and postings with the faults real loads meet.
    root = str(tmp_path_factory.mktemp("dirty"))
    fact = [
        sale(1, 20250105, 1, D("10.00"), ts("2025-01-06"), discount=None),
        sale(1, 20250105, 1, D("10.00"), ts("2025-01-06"), discount=None),      # exact copy
        sale(2, 20250231, 1, D("5.00"), ts("2025-03-01")),                      # no such date
        sale(3, 20250110, 1, D("7.00"), ts("2025-01-11"), product=99001),       # unknown product
        sale(4, 20250110, 1, D("7.00"), ts("2025-01-11"), customer=500),        # unknown customer
        sale(5, 20250110, 2, D("8.00"), ts("2025-01-11")),
        sale(5, 20250110, 2, D("9.00"), ts("2025-02-20")),                      # restated
        sale(6, 20250110, 8, D("1.00"), ts("2025-01-11"), channel=7),           # two unknown references
    ]
    customers = [(1, "  Acme   Trading  ", " smb", 1, ts("2023-01-01")),
                 (1, "Acme Trading Ltd", "ENTERPRISE", 1, ts("2024-06-01")),   # the later version wins
                 (2, "Bolt", None, 2, ts("2023-01-01")),
                 (3, "Çelik  Ütü", "Gov", 9, ts("2023-01-01"))]
    opex_plan = [(1, 10, 2025, 1, D("100.00")), (2, 10, 2025, 1, D("50.00")), (3, 99, 2025, 1, D("10.00"))]
    opex_post = [(1, 10, 2025, 1, D("80.00")), (1, 10, 2025, 1, D("80.00")), (2, 10, 2025, 1, D("-20.00")),
                 (3, 10, 2025, 13, D("5.00")), (4, 11, 2025, 2, D("30.00"))]
    return write_star(spark, root, fact_sales=fact, dim_customer=customers, budget_opex=opex_plan,
                      actual_opex=opex_post)


def test_sales_star_load_quarantines_with_reasons(spark, dirty_star, tmp_path):
    out = str(tmp_path / "load")
    loaded = {r.transaction_id: r for r in jobs.sales_star_load(spark, dirty_star, out).collect()}
    assert set(loaded) == {1, 5}
    assert loaded[1].discount_amt == D("0.00") and (loaded[1].year, loaded[1].month) == (2025, 1)
    assert loaded[5].net_revenue == D("9.00")
    bad = {r.transaction_id: r.reason for r in spark.read.parquet(f"{out}/fact_sales_quarantine").collect()}
    assert bad == {2: "invalid_date", 3: "unknown_product", 4: "unknown_customer",
                   6: "unknown_region,unknown_channel"}
    assert os.path.isdir(f"{out}/fact_sales/year=2025")


def test_sales_star_load_rerun_is_idempotent(spark, dirty_star, tmp_path):
    out = str(tmp_path / "load")
    first = sorted(map(tuple, jobs.sales_star_load(spark, dirty_star, out, mode="overwrite").collect()))
    second = sorted(map(tuple, jobs.sales_star_load(spark, dirty_star, out, mode="overwrite").collect()))
    assert first == second
    with pytest.raises(Exception):
        jobs.sales_star_load(spark, dirty_star, out)


def test_customer_dimension_cleans_and_keeps_latest(spark, dirty_star, tmp_path):
    got = {r.customer_id: (r.customer_name, r.segment, r.region_id)
           for r in jobs.customer_dimension_upsert(spark, dirty_star, str(tmp_path)).collect()}
    assert got == {1: ("Acme Trading Ltd", "Enterprise", 1), 2: ("Bolt", None, 2), 3: ("Çelik Ütü", None, 9)}


def test_opex_load_quarantines_month_13_and_unknown_departments(spark, dirty_star, tmp_path):
    out = str(tmp_path)
    got = {(r.department_id, r.year, r.month): (r.budget, r.actual)
           for r in jobs.opex_monthly_load(spark, dirty_star, out).collect()}
    assert got == {(10, 2025, 1): (D("150.00"), D("60.00")), (11, 2025, 2): (D("0.00"), D("30.00"))}
    bad = {(r.kind, r.line_id): r.reason for r in spark.read.parquet(f"{out}/opex_quarantine").collect()}
    assert bad == {("plan", 3): "unknown_department", ("posting", 3): "invalid_month"}


def test_constraint_audit_reports_every_check(spark, dirty_star):
    got = {(r.table_name, r.column_name, r.check): r.violations
           for r in jobs.star_constraint_audit(spark, dirty_star).collect()}
    assert got[("fact_sales", "transaction_id", "unique")] == 4   # ids 1 and 5 appear twice
    assert got[("fact_sales", "discount_amt", "not_null")] == 2
    assert got[("fact_sales", "product_id", "references")] == 1
    assert got[("fact_sales", "customer_id", "references")] == 1
    assert got[("fact_sales", "region_id", "references")] == 1
    assert got[("dim_customer", "customer_id", "unique")] == 2
    assert got[("dim_customer", "region_id", "references")] == 1
    assert got[("budget_opex", "department_id", "references")] == 1
    assert got[("actual_opex", "actual_id", "unique")] == 2
    assert got[("dim_region", "region_id", "unique")] == 0
    n_columns = sum(len(SCHEMAS[t].fields) for t in jobs.AUDITED_TABLES)
    assert len(got) == n_columns + len(jobs.AUDITED_TABLES) + len(jobs.STAR_REFERENCES)


def _batches(spark):
    rows = [sale(1, 20250101, 1, D("1.00"), ts("2025-01-02")), sale(2, 20250101, 1, D("2.00"), ts("2025-01-02")),
            sale(1, 20250101, 1, D("1.50"), ts("2025-01-05")), sale(2, 20250101, 1, D("2.00"), ts("2025-01-02")),
            sale(3, 20250103, 2, D("3.00"), ts("2025-01-05")), sale(1, 20250101, 1, D("1.25"), ts("2025-01-09")),
            sale(2, 20250101, 1, D("9.00"), ts("2025-01-01"))]  # an old version arriving last changes nothing
    df = spark.createDataFrame(rows, SCHEMAS["fact_sales"])
    return df.withColumn("batch", F.date_format("loaded_at", "yyyy-MM-dd"))


def _expected(df):
    latest = {}
    for r in df.collect():
        if r.transaction_id not in latest or r.loaded_at > latest[r.transaction_id].loaded_at:
            latest[r.transaction_id] = r
    return {k: v.net_revenue for k, v in latest.items()}


def test_upsert_stops_and_resumes_without_loss_or_double_apply(spark, tmp_path):
    batches = _batches(spark)
    store = KeyedStore(spark, str(tmp_path / "store"), SCHEMAS["fact_sales"])
    assert apply_batches(store, batches, "batch", batches_per_commit=1, max_commits=2) == 2
    assert apply_batches(store, batches, "batch", batches_per_commit=1) == 2
    assert apply_batches(store, batches, "batch", batches_per_commit=1) == 0
    got = {r.transaction_id: r.net_revenue for r in store.current().collect()}
    assert got == _expected(batches)
    version, paths, applied = store.head()
    assert len(paths) == 4  # a delta for each commit
    assert version == 4 and applied == ["2025-01-01", "2025-01-02", "2025-01-05", "2025-01-09"]


def test_upsert_in_one_commit_equals_one_by_one(spark, tmp_path):
    batches = _batches(spark)
    a = KeyedStore(spark, str(tmp_path / "a"), SCHEMAS["fact_sales"])
    b = KeyedStore(spark, str(tmp_path / "b"), SCHEMAS["fact_sales"])
    apply_batches(a, batches, "batch", batches_per_commit=1)
    apply_batches(b, batches, "batch", batches_per_commit=100)
    assert sorted(map(tuple, a.current().collect())) == sorted(map(tuple, b.current().collect()))


def test_compaction_keeps_the_table_and_one_version_of_each_key(spark, tmp_path):
    batches = _batches(spark)
    store = KeyedStore(spark, str(tmp_path / "store"), SCHEMAS["fact_sales"], compact_after=2)
    apply_batches(store, batches, "batch", batches_per_commit=1, max_commits=3)
    before = sorted(map(tuple, store.current().collect()))
    store.compact()
    _, paths, applied = store.head()
    assert len(paths) == 1 and applied == ["2025-01-01", "2025-01-02", "2025-01-05"]
    stored = spark.read.parquet(paths[0])
    assert stored.count() == stored.select("transaction_id").distinct().count() == 3
    assert sorted(map(tuple, store.current().collect())) == before
    again = KeyedStore(spark, str(tmp_path / "store"), SCHEMAS["fact_sales"], compact_after=2)
    assert apply_batches(again, batches, "batch", batches_per_commit=1) == 1
    assert {r.transaction_id: r.net_revenue for r in again.current().collect()} == _expected(batches)


def test_commits_write_only_their_own_rows(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "store"), SCHEMAS["fact_sales"])
    apply_batches(store, _batches(spark), "batch", batches_per_commit=1)
    assert [spark.read.parquet(p).count() for p in store.head()[1]] == [1, 2, 2, 1]


def test_posting_reversals_count_pairs_without_pairing(spark):
    rows = [(1, 10, 2025, 1, D("50.00")), (2, 10, 2025, 1, D("-50.00")),     # a reversal pair
            (3, 10, 2025, 1, D("50.00")),                                    # a second +50 without partner
            (4, 10, 2025, 1, D("-7.00")),                                    # a reversal with no original
            (2, 10, 2025, 1, D("-50.00")),                                   # an exact duplicate posting
            (5, 11, 2025, 1, D("-50.00")), (6, 10, 2025, 2, D("50.00"))]     # other cells do not pair
    df = spark.createDataFrame(rows, SCHEMAS["actual_opex"])
    got = {(r.department_id, r.month): (r.postings, r.reversal_pairs, r.reversed_amount, r.unmatched_reversals,
                                        r.net_amount) for r in jobs.posting_reversals(df).collect()}
    assert got == {(10, 1): (4, 1, D("50.00"), 1, D("43.00")), (11, 1): (1, 0, D("0.00"), 1, D("-50.00")),
                   (10, 2): (1, 0, D("0.00"), 0, D("50.00"))}


def test_table_load_modes(spark, tmp_path):
    from ledgerlens.sources.tables import table_load
    df = spark.createDataFrame([(2024, 1), (2025, 2)], "year int, v int")
    path = str(tmp_path / "t")
    table_load(df, path, partition_by=["year"])
    with pytest.raises(Exception):
        table_load(df, path)                       # an existing table is never replaced by default
    table_load(df, path, mode="append", partition_by=["year"])
    assert spark.read.parquet(path).count() == 4
    table_load(df, path, mode="overwrite", partition_by=["year"])
    assert spark.read.parquet(path).count() == 2
    with pytest.raises(ValueError):
        table_load(df, path, mode="replace")


def test_each_run_gets_its_own_folder(spark):
    from ledgerlens.sources.workspace import run_dir, shared_dir
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_whole_rows_are_picked_without_holding_a_task_in_a_hash_table(spark):
    names = SCHEMAS["fact_sales"].fieldNames()
    rows = [sale(1, 20250105, 1, D("10.00"), ts("2025-01-06")), sale(1, 20250105, 2, D("12.00"), ts("2025-03-01"), discount=None),
            sale(1, 20250105, 1, D("11.00"), ts("2025-02-01")), sale(2, 20250105, 1, D("3.00"), ts("2025-01-06")),
            sale(2, 20250105, 1, D("3.00"), ts("2025-01-06")), sale(None, 20250105, 3, D("4.00"), ts("2025-01-06"))]
    latest = latest_by_key(spark.createDataFrame(rows, SCHEMAS["fact_sales"]), "transaction_id", "loaded_at", names).select(*names)
    assert sorted(map(str, map(tuple, latest.collect()))) == sorted(map(str, [tuple(rows[1]), tuple(rows[3]), tuple(rows[5])]))
    assert "max_by" not in _plan(latest)

def test_the_sales_load_picks_whole_rows_the_same_way(spark, dirty_star):
    assert "max_by" not in _plan(classify_sales(star_scan(spark, dirty_star)))


def test_more_rows_are_sorted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("ledgerlens.operators.current.SORTED_ROWS", 2)
    names = SCHEMAS["fact_sales"].fieldNames()
    rows = [sale(i % 30, 20250105, 1, D(i), ts("2025-01-06") if i < 30 else ts("2025-01-07")) for i in range(60)]
    latest = latest_by_key(spark.createDataFrame(rows, SCHEMAS["fact_sales"]), "transaction_id", "loaded_at", names)
    assert latest.rdd.getNumPartitions() == 30
    assert sorted((r.transaction_id, r.net_revenue) for r in latest.collect()) == [(i, D(i + 30)) for i in range(30)]
