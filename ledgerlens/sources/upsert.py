"""A keyed fact table updated by arrival batches, restartable at any point.

Batches are merged by key: an incoming row replaces the stored one when its
``order`` value (``loaded_at``) is later, and is inserted when the key is new;
rows tied on the order value are exact copies and change nothing. That merge
is associative and commutative, so several pending batches can be merged in
one commit and give the same table as applying them one at a time.

A commit writes only its own rows, as a delta: the latest version of each key that
the batches bring. The current table is the base with all later deltas merged over
it. When ``compact_after`` deltas have gathered, they are merged into a new base
with one version for each key, so reads stay short and a commit costs what it
brings, not what is stored.

Every write goes to a folder of its own (named by version and a unique attempt id,
so nothing is ever overwritten) and counts from the moment when a manifest row
(version, path, base or delta, batch ids) is recorded with Spark's atomic job commit.
A run that stops before leaves only an unreferenced folder; a restart reads the
manifest, skips every batch already recorded there, and continues. No batch is lost
or applied twice. Superseded folders stay until an administrator removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.current import latest_by_key
from ledgerlens.sources.tables import read_or_empty

_MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("path", T.StringType()), T.StructField("base", T.BooleanType()),
    T.StructField("batches", T.ArrayType(T.StringType()))])


@dataclass
class KeyedStore:
    spark: SparkSession
    root: str
    schema: T.StructType
    key: str = "transaction_id"
    order: str = "loaded_at"
    compact_after: int = 8

    @property
    def _manifest(self) -> str:
        return f"{self.root}/_manifest"

    def _commits(self) -> list[T.Row]:
        """All manifest rows, oldest first: one small row for each commit and compaction."""
        rows = read_or_empty(self.spark, f"{self._manifest}/*", _MANIFEST_SCHEMA, "json").collect()
        return sorted(rows, key=lambda r: (r["version"], r["base"]))

    def head(self) -> tuple[int, list[str], list[str]]:
        """(version, paths of the base and its later deltas, applied batch ids); (0, [], []) when empty."""
        commits = self._commits()
        start = max((i for i, r in enumerate(commits) if r["base"]), default=0)
        applied = sorted({b for r in commits for b in r["batches"]})
        return (int(commits[-1]["version"]) if commits else 0), [r["path"] for r in commits[start:]], applied

    def _latest(self, rows: DataFrame) -> DataFrame:
        names = self.schema.fieldNames()
        return latest_by_key(rows, self.key, self.order, names).select(*names)

    def current(self) -> DataFrame:
        """One row for each key, the latest."""
        _, paths, _ = self.head()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        return rows if len(paths) == 1 else self._latest(rows)

    def _write(self, rows: DataFrame, version: int, base: bool, batch_ids: Sequence[str]) -> None:
        name = f"v{version:06d}-{'base' if base else 'delta'}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.root}/{name}")
        record = self.spark.createDataFrame([(version, f"{self.root}/{name}", base, list(batch_ids))], _MANIFEST_SCHEMA)
        record.coalesce(1).write.json(f"{self._manifest}/{name}")

    def commit(self, rows: DataFrame, batch_ids: Sequence[str]) -> int:
        """Add ``rows`` (the rows of ``batch_ids``) as one delta; compacts first if enough deltas have gathered."""
        version, paths, _ = self.head()
        if len(paths) > self.compact_after:
            self.compact()
        self._write(self._latest(rows.select(*self.schema.fieldNames())), version + 1, False, batch_ids)
        return version + 1

    def compact(self) -> None:
        """Merge the base and its deltas into a new base; the current table stays the same."""
        version, paths, _ = self.head()
        if len(paths) > 1:
            self._write(self.current(), version, True, [])


def pending_batches(batches: DataFrame, batch_column: str, applied: Sequence[str]) -> list[str]:
    """Batch ids present in ``batches`` and not yet applied, in ascending order.

    Only the distinct batch ids (one small string per batch) reach the driver.
    """
    done = set(applied)
    ids = [r[0] for r in batches.select(F.col(batch_column).cast("string")).distinct().collect()]
    return sorted(i for i in ids if i not in done)


def apply_batches(store: KeyedStore, batches: DataFrame, batch_column: str,
                  batches_per_commit: int = 64, max_commits: int | None = None,
                  within: Callable[[str, str], Column] | None = None) -> int:
    """Apply every pending batch of ``batches`` in batch order; returns the commits made.

    ``max_commits`` stops early (as a crash would); calling again resumes.
    ``within(first, last)`` may state the batches of a commit as a range of a stored
    column, so that each commit reads only its own part of the input.
    """
    _, _, applied = store.head()
    todo = pending_batches(batches, batch_column, applied)
    commits = 0
    for start in range(0, len(todo), batches_per_commit):
        if max_commits is not None and commits >= max_commits:
            break
        chunk = todo[start:start + batches_per_commit]
        rows = batches if within is None else batches.filter(within(chunk[0], chunk[-1]))
        rows = rows.filter(F.col(batch_column).cast("string").isin(chunk))
        store.commit(rows, chunk)
        commits += 1
    return commits
