"""Top-k and places per group without sorting a whole group in one task.

A plain ``row_number()`` over ``partitionBy(group)`` sorts every member of a
group in a single task; with a few groups (years) and many members
(customers) that is one huge sort. Here members are first split into salt
buckets by a hash of a member key; the top k of each (group, bucket) is kept,
and the final ranking runs over at most k x buckets candidates per group. The
global top k is always among the bucket winners, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import table_load
from ledgerlens.sources.workspace import run_dir


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    member_key: str, buckets: int = 64, rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), plus a rank column."""
    group = list(group)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(member_key), F.lit(buckets)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    winners = (salted.withColumn("_local_rank", F.row_number().over(local))
               .filter(F.col("_local_rank") <= k).drop("_local_rank", "_salt"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (winners.withColumn(rank_name, F.row_number().over(final).cast("int"))
            .filter(F.col(rank_name) <= k))


def placed(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``df`` with the ``place`` of each row in its group, from 0, and the group's size ``n``; nulls come first.

    The rows are range-partitioned over all groups together, places are counted
    within each range and moved by what lies before it. A group with most of the
    rows is thus spread over all tasks. The ranges are stored in the session's
    shared folder, so a recomputed task sees the same ones; rows that tie on
    ``order`` take their places in any order.
    """
    path = run_dir(df.sparkSession, "ranges")
    ranges = df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id())
    table_load(ranges, path)
    rows = df.sparkSession.read.schema(ranges.schema).parquet(path)
    whole = Window.partitionBy("_group")
    sizes = rows.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_of")).agg(F.count(F.lit(1)).alias("_here"))
    sizes = sizes.select("_group", "_of", F.sum("_here").over(whole).alias("n"),
                         (F.sum("_here").over(whole.orderBy("_of")) - F.col("_here")).alias("_start"))
    own = Window.partitionBy("_range", group).orderBy(*order)
    counted = rows.withColumn("_place", F.row_number().over(own) - 1)
    joined = counted.join(sizes, (F.col("_range") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")))
    return joined.withColumn("place", F.col("_place") + F.col("_start")).drop("_range", "_group", "_of", "_here", "_place", "_start")
