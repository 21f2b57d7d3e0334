"""Streaming actuals: late and restated lines, replayed batches, restarts from the checkpoint."""

from __future__ import annotations

from decimal import Decimal as D


from frames import sale, ts, write_star
from ledgerlens.operators.grid import report_inputs
from ledgerlens.sources.star import SCHEMAS, star_scan
from ledgerlens.streaming.actuals import (
    CurrentActualsState, ExceptionFeed, latest_snapshot, run_monthly_actuals, sales_stream,
)

LINES = [
    sale(1, 20250105, 1, D("100.00"), ts("2025-01-06")),
    sale(2, 20250110, 1, D("50.00"), ts("2025-01-11")),
    sale(2, 20250110, 1, D("50.00"), ts("2025-01-11")),    # exact copy
    sale(3, 20250201, 2, D("30.00"), ts("2025-02-02")),
    sale(2, 20250110, 1, D("70.00"), ts("2025-03-01")),    # restated in a later batch
    sale(4, 20250115, 1, D("20.00"), ts("2025-04-20")),    # arrives months late
    sale(3, 20250201, 2, D("10.00"), ts("2025-01-15")),    # an older version arriving after the current one
]


def _batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["fact_sales"])


def _cells(df):
    return {(r.region_id, r.year, r.month): (r.actual, r.lines) for r in df.collect()}


def test_state_follows_current_versions(spark, tmp_path):
    state = CurrentActualsState(spark, str(tmp_path))
    state.apply(_batch(spark, LINES[:4]), 0)
    state.apply(_batch(spark, LINES[4:]), 1)
    assert _cells(state.monthly_actuals()) == {(1, 2025, 1): (D("190.00"), 3), (2, 2025, 2): (D("30.00"), 1)}
    assert _cells(state.monthly_actuals(0)) == {(1, 2025, 1): (D("150.00"), 2), (2, 2025, 2): (D("30.00"), 1)}


def test_replayed_batch_counts_once(spark, tmp_path):
    state = CurrentActualsState(spark, str(tmp_path))
    state.apply(_batch(spark, LINES[:4]), 0)
    state.apply(_batch(spark, LINES[4:]), 1)
    state.apply(_batch(spark, LINES[4:]), 1)   # the same batch again, as after a crash
    assert _cells(state.monthly_actuals()) == {(1, 2025, 1): (D("190.00"), 3), (2, 2025, 2): (D("30.00"), 1)}


def test_compaction_changes_no_result_and_replays_stay_right(spark, tmp_path):
    plain, merged = CurrentActualsState(spark, str(tmp_path / "a")), CurrentActualsState(spark, str(tmp_path / "b"), compact_every=2)
    for i, line in enumerate(LINES):
        for state in (plain, merged):
            state.apply(_batch(spark, [line]), i)
    assert _cells(merged.monthly_actuals()) == _cells(plain.monthly_actuals()) == {(1, 2025, 1): (D("190.00"), 3), (2, 2025, 2): (D("30.00"), 1)}
    restarted = CurrentActualsState(spark, str(tmp_path / "b"), compact_every=2)
    restarted.apply(_batch(spark, [LINES[6]]), 6)   # the last batch again, as after a crash
    assert _cells(restarted.monthly_actuals()) == _cells(plain.monthly_actuals())
    assert spark.read.parquet(str(tmp_path / "b" / "compactions")).count() >= 2
    assert plain.versions().count() == 5            # a copy and an outdated version change nothing and are not logged


def test_restated_line_moving_cells_leaves_the_old_cell(spark, tmp_path):
    state = CurrentActualsState(spark, str(tmp_path))
    state.apply(_batch(spark, [sale(9, 20250105, 1, D("5.00"), ts("2025-01-06"))]), 0)
    state.apply(_batch(spark, [sale(9, 20250205, 2, D("6.00"), ts("2025-02-07"))]), 1)
    assert _cells(state.monthly_actuals()) == {(2, 2025, 2): (D("6.00"), 1)}


def _land(spark, rows, path):
    spark.createDataFrame(rows, SCHEMAS["fact_sales"]).coalesce(1).write.mode("overwrite").parquet(path)


def test_stream_restarts_from_its_checkpoint(spark, tmp_path):
    work = str(tmp_path)
    _land(spark, LINES[:4], f"{work}/landing/a")
    state = CurrentActualsState(spark, f"{work}/state")
    stream = sales_stream(spark, f"{work}/landing/*", SCHEMAS["fact_sales"])
    run_monthly_actuals(stream, state, f"{work}/ck").awaitTermination()
    _land(spark, LINES[4:], f"{work}/landing/b")
    stream = sales_stream(spark, f"{work}/landing/*", SCHEMAS["fact_sales"])
    run_monthly_actuals(stream, state, f"{work}/ck").awaitTermination()
    snapshot = latest_snapshot(spark, state.cells_path).filter("lines > 0")
    assert _cells(snapshot) == {
        (1, 2025, 1): (D("190.00"), 3), (2, 2025, 2): (D("30.00"), 1)}


def test_exception_feed_reports_changed_and_cleared_cells(spark, tmp_path):
    work = str(tmp_path)
    plan = [(1, 1, 2025, 1, D("100.00"))]
    batches = [[sale(1, 20250105, 1, D("150.00"), ts("2025-01-06"))],     # +50 %: raised
               [sale(1, 20250105, 1, D("130.00"), ts("2025-02-06"))],     # restated to +30 %: changed
               [sale(1, 20250105, 1, D("101.00"), ts("2025-03-06"))]]     # restated to +1 %: cleared
    root = write_star(spark, f"{work}/star", fact_sales=[r for b in batches for r in b], budget_revenue=plan)
    feed = ExceptionFeed(spark, f"{work}/feed", report_inputs(star_scan(spark, root), [2025]), 2025)
    state = CurrentActualsState(spark, f"{work}/state")
    for i, rows in enumerate(batches):
        state.apply(_batch(spark, rows), i)
        feed.refresh(state.monthly_actuals(i), i)
    got = sorted((r.batch_id, r.change, r.variance_pct) for r in spark.read.parquet(f"{work}/feed/alerts").collect())
    assert got == [(0, "raised", 50.0), (1, "changed", 30.0), (2, "cleared", 30.0)]
    assert feed.current().count() == 0
