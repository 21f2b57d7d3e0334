"""Data-quality audits: key, NULL and reference constraints as a violations table.

File sources enforce no constraints, so they become checks that count the
rows breaking them. Each check is one global aggregation and so yields one
row, with 0 when nothing breaks it.

Per table: all NULL counts come from one scan; the uniqueness check groups by
the key; all outgoing references of a table come from one scan that stacks
(column, value) pairs, counts each distinct value map-side, and anti-joins
the distinct values against the referenced keys — a hot value is counted in
the partial aggregate, never shipped line by line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reference:
    table: str
    column: str
    target: str
    target_column: str


def _rows(table: str, check: str, counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot a one-row frame of per-column counts into (table, column, check, violations)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("violations"))
                      for c in columns])
    return counts.select(F.lit(table).alias("table_name"), F.inline(pairs)).select(
        "table_name", "column_name", F.lit(check).alias("check"),
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def not_null_checks(table: str, df: DataFrame) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    return _rows(table, "not_null", counts, df.columns)


def unique_check(table: str, df: DataFrame, key: str) -> DataFrame:
    """Rows whose (non-NULL) key value occurs more than once; every such row counts."""
    dup = (df.filter(F.col(key).isNotNull()).groupBy(key).count()
           .filter(F.col("count") > 1).agg(F.sum("count").alias(key)))
    return _rows(table, "unique", dup, [key])


def reference_checks(table: str, df: DataFrame, refs: Sequence[Reference],
                     tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL values of each referencing column absent from its target's key."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(r.column).alias("column_name"), F.col(r.column).cast("bigint").alias("value"))
        for r in refs]))).filter(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").count()
    targets = reduce(DataFrame.unionByName, [
        tables[r.target].select(F.lit(r.column).alias("column_name"),
                                F.col(r.target_column).cast("bigint").alias("value")).distinct()
        for r in refs])
    missing = counts.join(targets, ["column_name", "value"], "left_anti")
    per_column = missing.agg(*[F.sum(F.when(F.col("column_name") == r.column, F.col("count"))).alias(r.column)
                               for r in refs])
    return _rows(table, "references", per_column, [r.column for r in refs])


def constraint_audit(tables: Mapping[str, DataFrame], references: Sequence[Reference]) -> DataFrame:
    """(table_name, column_name, check, violations) for every table, as stored (nothing de-duplicated).

    Checks: 'not_null' on every column, 'unique' on each table's first column,
    'references' for each given reference.
    """
    parts = []
    for name, df in tables.items():
        parts.append(not_null_checks(name, df))
        parts.append(unique_check(name, df, df.columns[0]))
        refs = [r for r in references if r.table == name]
        if refs:
            parts.append(reference_checks(name, df, refs, tables))
    return reduce(DataFrame.unionByName, parts)
