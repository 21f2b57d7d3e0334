"""Small helpers for jobs of several Spark steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.workspace import run_dir

#: Ids that a join may send to every executor; beyond it the join shuffles both sides.
BROADCAST_IDS = 2_000_000


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks, not the steps before.
    """
    path = run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def small(frame: DataFrame) -> DataFrame:
    """A stored table for a join: sent to every executor if it has few rows, else joined by a shuffle."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_IDS // 10 else frame


def with_ids(frame: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` is in the one-column table `ids`, without a shuffle of `frame` if there are few ids."""
    return frame.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, column, "left_semi")


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """Connected components of links `(a, b)`: each linked node with the smallest node it reaches.

    Alternating star contraction: links are moved to the smallest known neighbour
    until each component is one star. Rounds grow with the logarithm of the
    longest path; no step holds a component in one task.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").where("a <> b").distinct(), job)
