"""A stored table of current sales lines: load once, report many times.

Deriving the current version per transaction costs one shuffle of the fact.
When many reports run over the same data, write the current lines once —
every current line, valid or not, exactly as the reports count them —
partitioned by sale year and sorted by date within files. Reports then read
one year's partition and skip the de-duplication entirely:

    snap = write_current_sales(star, path)
    inputs = report_inputs(star, [2025], current=read_current_sales(spark, snap))
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.operators.current import SALES_COLUMNS, current_sales
from ledgerlens.sources.star import SCHEMAS, Star
from ledgerlens.sources.tables import table_load

SNAPSHOT_COLUMNS = ["transaction_id", "loaded_at", *SALES_COLUMNS, "month", "year"]

SNAPSHOT_SCHEMA = T.StructType(
    [f for f in SCHEMAS["fact_sales"].fields]
    + [T.StructField("month", T.IntegerType()), T.StructField("year", T.IntegerType())])


def write_current_sales(star: Star, path: str, mode: str = "errorifexists") -> str:
    """Write the current line of every transaction under ``path``, partitioned by year."""
    cur = current_sales(star.fact_sales, SALES_COLUMNS).select(*SNAPSHOT_COLUMNS)
    return table_load(cur, path, mode, partition_by=["year"], sort_within=["year", "date_key"])


def read_current_sales(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
