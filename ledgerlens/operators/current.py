"""Current versions of loaded rows.

Transaction lines arrive more than once: exact re-sent copies, and restated
versions with a later ``loaded_at``. Every report reads the *current* line per
``transaction_id`` — the one with the latest ``loaded_at``.

The pick is one hash aggregation keyed by ``transaction_id`` with a
``max_by(column, loaded_at)`` per needed column. Its buffers are fixed-width,
so Spark plans a partial (map-side) and a final ``HashAggregate`` with a
single shuffle on the key and no sort; callers pass only the columns they
need, so the shuffle carries nothing else. Rows tied on ``loaded_at`` are
exact copies, so picking per column is consistent.

Loads keep whole rows. Few rows are copies, so the map-side aggregate would hold
nearly every row of a task, each with a ``loaded_at`` per column. Such picks
shuffle the rows as they are and sort them instead. The number of partitions follows
the number of rows, so that the memory of a task doesn't grow with the table.

Year filters are applied *after* the pick: a restated line could in principle
move to another date, and the current version decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import key_month, key_year

SALES_COLUMNS = (
    "date_key", "product_id", "region_id", "channel_id", "customer_id", "quantity",
    "unit_price", "unit_cost", "gross_revenue", "discount_amt", "net_revenue",
    "total_cost", "gross_profit",
)

# Columns up to which the latest values are picked by a hash aggregation.
AGGREGATED_COLUMNS = 8

# Whole rows that one task sorts, on average: about 100 MB of sales lines.
SORTED_ROWS = 500_000


def _dealt_by_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` in partitions of about SORTED_ROWS rows, if the session's number of partitions is too small for that."""
    needed = -(-df.count() // SORTED_ROWS)
    return df.repartition(needed, key) if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def latest_by_key(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the values of ``columns`` from the row with the largest ``order``.

    Rows without ``order`` give no values. Whole rows are counted first.
    """
    cols = [c for c in columns if c not in (key, order)]
    if len(cols) > AGGREGATED_COLUMNS:
        followed = F.lead(F.lit(True)).over(Window.partitionBy(key).orderBy(order))
        last = _dealt_by_key(df, key).select(key, order, *cols, followed.alias("_followed")).filter(F.col("_followed").isNull())
        return last.select(key, order, *[F.when(F.col(order).isNotNull(), F.col(c)).alias(c) for c in cols])
    return df.groupBy(key).agg(
        F.max(order).alias(order),
        *[F.max_by(c, order).alias(c) for c in cols],
    )


def current_sales(fact: DataFrame, columns: Sequence[str] = SALES_COLUMNS,
                  with_calendar: bool = True) -> DataFrame:
    """Current line per transaction_id with the requested columns.

    Adds INT ``year`` and ``month`` from ``date_key`` when ``with_calendar``.
    """
    need = list(dict.fromkeys(list(columns) + (["date_key"] if with_calendar else [])))
    cur = latest_by_key(fact, "transaction_id", "loaded_at", need)
    if with_calendar:
        cur = cur.withColumn("year", key_year("date_key")).withColumn("month", key_month("date_key"))
    return cur


def current_sales_in(fact: DataFrame, years: Sequence[int] | None, columns: Sequence[str]) -> DataFrame:
    """Current lines whose sale year is one of ``years`` (all years when None)."""
    cur = current_sales(fact, columns)
    return cur if years is None else cur.filter(F.col("year").isin(list(years)))


def distinct_postings(actual_opex: DataFrame) -> DataFrame:
    """OpEx postings once per actual_id (rows sharing an actual_id are copies)."""
    return actual_opex.dropDuplicates(["actual_id"])


def current_customers(dim_customer: DataFrame, columns: Sequence[str] = (
        "customer_name", "segment", "region_id")) -> DataFrame:
    """Current version per customer_id: the row with the latest updated_at."""
    return latest_by_key(dim_customer, "customer_id", "updated_at", columns)
