"""Streaming monthly actuals and exception alerts over arriving transaction lines.

Lines arrive late and restated, so a cell's actual must follow the *current*
version of each transaction. Each micro-batch is handled in ``foreachBatch``
with JVM-side DataFrame work only:

1. the latest version per transaction within the batch;
2. the previous current version of those transactions, looked up in an
   append-only versions log written by earlier batches: only the hash buckets
   the batch's transactions fall in are read (partition pruning), then a
   semi-join on the batch's transaction ids;
3. signed deltas per cell: +new where a version becomes current, -old where
   it replaces one; exact copies and older late versions change nothing;
4. the new monthly snapshot (the previous snapshot plus these deltas) and the
   batch's versions are written into partitions named by the batch id,
   overwriting only that partition.

A replayed batch (after a crash or restart from the checkpoint) reads only
earlier batches' versions and rewrites its own partitions with the same
content, so nothing is counted twice and nothing is lost. Late lines are never
dropped: no watermark discards them.

The monthly actuals table keeps one complete snapshot per batch: the previous
snapshot plus this batch's deltas, so each batch touches one row per cell, not
the whole history. The exception feed recomputes the exceptions from it and
the static plan cells after every batch and records each cell that entered
the exception set (raised), changed its percent (changed) or left it (cleared).

Cost: step 2 reads the touched buckets of the versions log, column-pruned. Only
lines that change something enter the log. Every ``compact_every`` batches, what
earlier batches wrote is merged into one version for each transaction; later
batches read that and the few batches since, so the cost of a batch doesn't grow
with the number of batches before it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.calendar import key_month, key_year
from ledgerlens.functions.money import money
from ledgerlens.operators.current import latest_by_key
from ledgerlens.operators.grid import REVENUE_CELL, ReportInputs
from ledgerlens.plans.standard import exceptions_report_from
from ledgerlens.sources.tables import read_or_empty

STREAM_COLUMNS = ("transaction_id", "loaded_at", "date_key", "region_id", "net_revenue")

_VERSION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("region_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("net_revenue", T.DecimalType(18, 2)),
    T.StructField("bucket", T.IntegerType()), T.StructField("batch_id", T.LongType())])

_CELLS_SCHEMA = T.StructType([
    T.StructField("region_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("actual", T.DecimalType(18, 2)),
    T.StructField("lines", T.LongType()), T.StructField("batch_id", T.LongType())])

_COMPACTED_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("batch_id", T.LongType())])

_REFRESH_SCHEMA = T.StructType([T.StructField("refreshed", T.BooleanType()), T.StructField("batch_id", T.LongType())])


def _write_partition(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions ``df`` holds (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or ("batch_id",))).parquet(path))


@dataclass
class CurrentActualsState:
    """Folders of the versions log and the per-batch monthly snapshots under ``root``.

    The versions log is partitioned by ``bucket`` (a hash of the transaction
    id, ``buckets`` values) and batch id, so a batch reads only the buckets
    its transactions fall in. A state folder belongs to one streaming
    checkpoint: batch ids order its contents, so restart a stream with the
    same checkpoint location and the same state folder.
    """

    spark: SparkSession
    root: str
    buckets: int = 16
    compact_every: int = 16
    _last_batch: int | None = field(default=None, init=False, repr=False)
    _compacted: list[tuple[int, str]] | None = field(default=None, init=False, repr=False)

    @property
    def versions_path(self) -> str:
        return f"{self.root}/versions"

    @property
    def cells_path(self) -> str:
        """The monthly actuals table: one complete snapshot per batch id."""
        return f"{self.root}/monthly_actuals"

    def versions(self) -> DataFrame:
        return read_or_empty(self.spark, self.versions_path, _VERSION_SCHEMA)

    def snapshots(self) -> DataFrame:
        return read_or_empty(self.spark, self.cells_path, _CELLS_SCHEMA)

    def _compaction_before(self, batch_id: int) -> tuple[int, str | None]:
        """The last batch whose versions are merged, among those before ``batch_id``, and where; (-1, None) if none are."""
        if self._compacted is None:
            log = read_or_empty(self.spark, f"{self.root}/compactions", _COMPACTED_SCHEMA)
            self._compacted = [(r["batch_id"], r["path"]) for r in log.collect()]
        return max((c for c in self._compacted if c[0] < batch_id), default=(-1, None))

    def versions_before(self, batch_id: int) -> DataFrame:
        """What batches before ``batch_id`` logged: the merged versions, then the batches since."""
        upto, path = self._compaction_before(batch_id)
        since = self.versions().filter((F.col("batch_id") < batch_id) & (F.col("batch_id") > upto)).drop("batch_id")
        if path is None:
            return since
        merged = T.StructType([f for f in _VERSION_SCHEMA if f.name != "batch_id"])
        return self.spark.read.schema(merged).parquet(path).unionByName(since)

    def compact(self, batch_id: int) -> None:
        """Merge what batches before ``batch_id`` logged into one version for each transaction.

        The merged table counts once it is recorded. A batch that is replayed later reads
        an earlier one, so results don't depend on when compaction ran.
        """
        path = f"{self.root}/merged/{batch_id - 1}-{uuid.uuid4().hex}"
        columns = [f.name for f in _VERSION_SCHEMA if f.name not in ("transaction_id", "loaded_at", "batch_id")]
        latest_by_key(self.versions_before(batch_id), "transaction_id", "loaded_at", columns).write.partitionBy("bucket").parquet(path)
        _write_partition(self.spark.createDataFrame([(path, batch_id - 1)], _COMPACTED_SCHEMA), f"{self.root}/compactions")
        self._compacted = [*(self._compacted or []), (batch_id - 1, path)]

    def _snapshot_before(self, batch_id: int) -> DataFrame:
        """The newest snapshot written by a batch earlier than ``batch_id`` (empty when none).

        The id of the batch this object wrote last is remembered, so only the
        first batch after a start asks storage.
        """
        earlier = self.snapshots().filter(F.col("batch_id") < batch_id)
        if self._last_batch is not None and self._last_batch < batch_id:
            last = self._last_batch
        else:
            last = earlier.agg(F.max("batch_id")).collect()[0][0]
        return earlier.filter(F.col("batch_id") == last) if last is not None else earlier.limit(0)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of raw lines into the monthly snapshot and the versions log."""
        new = latest_by_key(batch.select(*STREAM_COLUMNS), "transaction_id", "loaded_at",
                            ["date_key", "region_id", "net_revenue"])
        new = new.select("transaction_id", "loaded_at", "region_id", key_year("date_key").alias("year"),
                         key_month("date_key").alias("month"), "net_revenue",
                         F.pmod(F.xxhash64("transaction_id"), F.lit(self.buckets)).cast("int").alias("bucket"))
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._fold(new, batch_id)
        finally:
            new.unpersist()

    def _fold(self, new: DataFrame, batch_id: int) -> None:
        if batch_id - self._compaction_before(batch_id)[0] > self.compact_every:
            self.compact(batch_id)
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        earlier = self.versions_before(batch_id).filter(F.col("bucket").isin(touched)).drop("bucket")
        seen = earlier.join(new.select("transaction_id"), "transaction_id", "left_semi")
        old = latest_by_key(seen, "transaction_id", "loaded_at", ["region_id", "year", "month", "net_revenue"])
        old = old.select("transaction_id", *[F.col(c).alias(f"o_{c}") for c in
                                             ("loaded_at", "region_id", "year", "month", "net_revenue")])
        pair = new.join(old, "transaction_id", "left")
        changed = pair.filter(F.col("o_loaded_at").isNull() | (F.col("loaded_at") > F.col("o_loaded_at")))
        changed = changed.persist(StorageLevel.MEMORY_AND_DISK)  # both tables are written from it
        try:
            self._write(changed, new.columns, batch_id)
        finally:
            changed.unpersist()
        self._last_batch = batch_id

    def _write(self, changed: DataFrame, columns: list[str], batch_id: int) -> None:
        """The snapshot after a batch, and the batch's versions in few files for each bucket."""
        plus = changed.select(*REVENUE_CELL, F.col("net_revenue").alias("d"), F.lit(1).alias("n"))
        minus = changed.filter(F.col("o_loaded_at").isNotNull()).select(
            F.col("o_region_id").alias("region_id"), F.col("o_year").alias("year"),
            F.col("o_month").alias("month"), (-F.col("o_net_revenue")).alias("d"), F.lit(-1).alias("n"))
        these = plus.unionByName(minus).select(*REVENUE_CELL, F.col("d").alias("actual"), F.col("n").alias("lines"))
        base = self._snapshot_before(batch_id).select(*REVENUE_CELL, "actual", "lines")
        snapshot = (base.unionByName(these).groupBy(*REVENUE_CELL)
                    .agg(money(F.sum("actual")).alias("actual"), F.sum("lines").cast("bigint").alias("lines"))
                    .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        _write_partition(snapshot, self.cells_path)
        logged = changed.select(*columns, F.lit(batch_id).cast("bigint").alias("batch_id"))
        _write_partition(logged.hint("rebalance", F.col("bucket")), self.versions_path, "bucket", "batch_id")

    def monthly_actuals(self, up_to_batch: int | None = None) -> DataFrame:
        """(region_id, year, month, actual, lines) after ``up_to_batch`` (default: the last batch).

        Cells whose lines were all replaced elsewhere are absent.
        """
        snap = self._snapshot_before(up_to_batch + 1 if up_to_batch is not None else 2 ** 62)
        return snap.filter(F.col("lines") > 0).select(*REVENUE_CELL, "actual", "lines")


def sales_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files arriving under ``source`` as a stream, read under a fixed schema."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source).select(*STREAM_COLUMNS))


def run_monthly_actuals(stream: DataFrame, state: CurrentActualsState, checkpoint: str) -> StreamingQuery:
    """Start the monthly actuals stream; processes what is available, then stops.

    After every batch the monthly actuals table (``state.cells_path``) holds a
    complete snapshot as that batch's partition; ``state.monthly_actuals()``
    or ``latest_snapshot`` read the newest one.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_id)

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


_EXCEPTION_SCHEMA = T.StructType([
    T.StructField("area", T.StringType()), T.StructField("unit", T.StringType()),
    T.StructField("month", T.IntegerType()), T.StructField("variance_pct", T.DoubleType()),
    T.StructField("batch_id", T.LongType())])


@dataclass
class ExceptionFeed:
    """Exception snapshots and alert changes per batch, over streamed actuals and static plans."""

    spark: SparkSession
    root: str
    static: ReportInputs
    year: int
    _last_refresh_id: int | None = field(default=None, init=False, repr=False)

    @property
    def snapshots_path(self) -> str:
        return f"{self.root}/exceptions"

    @property
    def alerts_path(self) -> str:
        return f"{self.root}/alerts"

    @property
    def refreshes_path(self) -> str:
        """One row per refreshed batch, so a batch that left no exceptions is still known."""
        return f"{self.root}/refreshes"

    def _last_refresh(self, before_batch: int | None = None) -> int | None:
        if before_batch is not None and self._last_refresh_id is not None and self._last_refresh_id < before_batch:
            return self._last_refresh_id
        log = read_or_empty(self.spark, self.refreshes_path, _REFRESH_SCHEMA)
        if before_batch is not None:
            log = log.filter(F.col("batch_id") < before_batch)
        return log.agg(F.max("batch_id")).collect()[0][0]

    def _snapshot(self, batch_id: int | None) -> DataFrame:
        snaps = read_or_empty(self.spark, self.snapshots_path, _EXCEPTION_SCHEMA)
        if batch_id is None:
            return snaps.limit(0).drop("batch_id")
        return snaps.filter(F.col("batch_id") == batch_id).drop("batch_id")

    def exceptions(self, actuals: DataFrame) -> DataFrame:
        rev_actual = actuals.filter(F.col("year") == self.year)
        inputs = ReportInputs(self.static.rev_plan, rev_actual, self.static.opex_plan, self.static.opex_actual,
                              self.static.regions, self.static.departments)
        return exceptions_report_from(inputs)

    def refresh(self, actuals: DataFrame, batch_id: int) -> None:
        """Write the exception snapshot after ``batch_id`` and the cells that changed since the last one."""
        before = self._snapshot(self._last_refresh(batch_id))
        now = self.exceptions(actuals)
        _write_partition(now.withColumn("batch_id", F.lit(batch_id).cast("bigint")), self.snapshots_path)
        cell = ["area", "unit", "month"]
        was = before.select(*cell, F.col("variance_pct").alias("_was"))
        moved = now.join(was, cell, "left").filter(
            F.col("_was").isNull() | (F.col("_was") != F.col("variance_pct")))
        entered = moved.withColumn("change", F.when(F.col("_was").isNull(), F.lit("raised"))
                                   .otherwise(F.lit("changed"))).drop("_was")
        left = before.join(now.select(*cell), cell, "left_anti").withColumn("change", F.lit("cleared"))
        _write_partition(entered.unionByName(left).withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                         self.alerts_path)
        done = self.spark.createDataFrame([(True, batch_id)], _REFRESH_SCHEMA)
        _write_partition(done, self.refreshes_path)
        self._last_refresh_id = batch_id

    def current(self) -> DataFrame:
        """The exception snapshot of the last refreshed batch (empty when it left none)."""
        return self._snapshot(self._last_refresh())


def run_exception_feed(stream: DataFrame, state: CurrentActualsState, feed: ExceptionFeed,
                       checkpoint: str) -> StreamingQuery:
    """Start the exception feed: actuals deltas, then a fresh exception snapshot, per batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_id)
        feed.refresh(state.monthly_actuals(batch_id), batch_id)

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest batch partition of a per-batch snapshot table, without its batch id."""
    snaps = spark.read.parquet(path)
    last = snaps.agg(F.max("batch_id").alias("_last"))
    return snaps.join(last, snaps["batch_id"] == last["_last"], "left_semi").drop("batch_id")
