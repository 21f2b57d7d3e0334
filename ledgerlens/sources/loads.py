"""Load jobs: raw tables in, typed and validated tables out.

* ``load_sales_star``   — current transaction lines, defaults filled, invalid
  lines set aside with a reason, written partitioned by year.
* ``load_customer_dimension`` — the current version of each customer with a
  cleaned name and segment.
* ``load_opex_monthly`` — OpEx plan lines and distinct postings validated and
  summed to one department-month table, written partitioned by year.

Files are written by the tasks that hold the rows (no funnelling of a year
into one task); the sales fact is sorted by date within each file so later
date filters skip row groups. A writer refuses an existing output folder unless called with
``mode="overwrite"``; with it, running a job twice on the same input leaves
the same table. A classified intermediate that feeds two
outputs (valid rows and quarantine) is persisted for the two writes; lost
blocks are recomputed from lineage if an executor goes away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.calendar import key_date
from ledgerlens.functions.money import money, zero_money
from ledgerlens.functions.labels import clean_name, clean_segment
from ledgerlens.operators.current import SALES_COLUMNS, current_customers, current_sales, distinct_postings
from ledgerlens.sources.star import SCHEMAS, Star
from ledgerlens.sources.tables import table_load

FACT_COLUMNS = ["transaction_id", "date_key", "year", "month", "product_id", "region_id", "channel_id",
                "customer_id", "quantity", "unit_price", "unit_cost", "gross_revenue", "discount_amt",
                "net_revenue", "total_cost", "gross_profit", "loaded_at"]

# Ids of a dimension that a load may send to every executor.
BROADCAST_IDS = 2_000_000


@dataclass
class LoadResult:
    table: str
    quarantine: str | None


def _flag_membership(df: DataFrame, key: str, ids: DataFrame, flag: str) -> DataFrame:
    """Adds boolean ``flag``: whether df[key] occurs in ``ids`` (never for NULL).

    The lines are read once. Up to BROADCAST_IDS distinct ids are sent to every
    executor, so that the lines stay in the partitions they are in; beyond it, a
    sort-merge join splits the partitions of hot keys.
    """
    known = ids.groupBy(key).agg(F.count(F.lit(1)).alias("_known"))
    if known.count() <= BROADCAST_IDS:
        known = F.broadcast(known)
    return df.join(known, key, "left").withColumn(flag, F.col("_known").isNotNull()).drop("_known")


def classify_sales(star: Star) -> DataFrame:
    """Current lines with ``reasons`` (array of failed checks; empty when valid)."""
    checked = current_sales(star.fact_sales, SALES_COLUMNS).withColumn("_date", key_date())
    for key, dim, flag in (("product_id", star.dim_product, "_p"), ("region_id", star.dim_region, "_r"),
                           ("channel_id", star.dim_channel, "_c"),
                           ("customer_id", star.dim_customer, "_k")):
        checked = _flag_membership(checked, key, dim, flag)
    reasons = F.filter(F.array(
        F.when(F.col("_date").isNull(), F.lit("invalid_date")),
        F.when(~F.col("_p"), F.lit("unknown_product")),
        F.when(~F.col("_r"), F.lit("unknown_region")),
        F.when(~F.col("_c"), F.lit("unknown_channel")),
        F.when(~F.col("_k"), F.lit("unknown_customer"))), lambda x: x.isNotNull())
    return (checked.withColumn("reasons", reasons)
            .withColumn("discount_amt", F.coalesce(F.col("discount_amt"), zero_money()))
            .drop("_date", "_p", "_r", "_c", "_k"))


def load_sales_star(star: Star, out_dir: str, mode: str = "errorifexists") -> LoadResult:
    """Write valid current lines to ``out_dir/fact_sales`` (by year) and the rest to quarantine.

    ``mode="overwrite"`` replaces an earlier load in the same folder, so a rerun
    on the same input leaves the same table; the default refuses to touch an
    existing folder.
    """
    classified = classify_sales(star).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = classified.filter(F.size("reasons") == 0).select(*FACT_COLUMNS)
        table_load(valid, f"{out_dir}/fact_sales", mode, partition_by=["year"], sort_within=["year", "date_key"])
        bad = classified.filter(F.size("reasons") > 0).select(
            *[c for c in FACT_COLUMNS if c not in ("year", "month")],
            F.array_join("reasons", ",").alias("reason"))
        table_load(bad, f"{out_dir}/fact_sales_quarantine", mode)
    finally:
        classified.unpersist()
    return LoadResult(f"{out_dir}/fact_sales", f"{out_dir}/fact_sales_quarantine")


FACT_SCHEMA = T.StructType(
    [f for f in SCHEMAS["fact_sales"].fields if f.name not in ("year", "month")]
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])


def read_loaded_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read a loaded sales fact back in its column order."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def customer_dimension(dim_customer: DataFrame) -> DataFrame:
    """Current customers with cleaned name and segment (NULL segment when unrecognised)."""
    cur = current_customers(dim_customer, ["customer_name", "segment", "region_id"])
    return cur.select(
        "customer_id", clean_name(F.col("customer_name")).alias("customer_name"),
        clean_segment(F.col("segment"), F.lit(None).cast("string")).alias("segment"),
        "region_id", "updated_at")


def load_customer_dimension(star: Star, out_dir: str, mode: str = "errorifexists") -> str:
    path = f"{out_dir}/dim_customer"
    return table_load(customer_dimension(star.dim_customer), path, mode)


def classify_opex(star: Star) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows) of plan lines and distinct postings, stacked.

    Stacked columns: kind ('plan' or 'posting'), line_id, department_id, year,
    month, amount; the quarantine adds ``reason``.
    """
    depts = star.dim_department.select("department_id").distinct().withColumn("_known", F.lit(True))
    plan = star.budget_opex.select(F.lit("plan").alias("kind"), F.col("budget_id").alias("line_id"),
                                   "department_id", "year", "month", F.col("budgeted_amount").alias("amount"))
    post = distinct_postings(star.actual_opex).select(
        F.lit("posting").alias("kind"), F.col("actual_id").alias("line_id"), "department_id", "year", "month",
        F.col("actual_amount").alias("amount"))
    rows = plan.unionByName(post).join(depts, "department_id", "left")
    reason = F.concat_ws(",",
                         F.when(~F.col("month").between(1, 12) | F.col("month").isNull(), F.lit("invalid_month")),
                         F.when(F.col("_known").isNull(), F.lit("unknown_department")))
    marked = rows.withColumn("reason", reason).drop("_known")
    return marked.filter(F.col("reason") == "").drop("reason"), marked.filter(F.col("reason") != "")


def opex_monthly(valid: DataFrame) -> DataFrame:
    """One row per department-month with a valid plan line or posting; a missing side is 0."""
    plan, post = F.col("kind") == "plan", F.col("kind") == "posting"
    return valid.groupBy("department_id", "year", "month").agg(
        F.coalesce(money(F.sum(F.when(plan, F.col("amount")))), zero_money()).alias("budget"),
        F.coalesce(money(F.sum(F.when(post, F.col("amount")))), zero_money()).alias("actual"))


def load_opex_monthly(star: Star, out_dir: str, mode: str = "errorifexists") -> LoadResult:
    valid, bad = classify_opex(star)
    table = opex_monthly(valid)
    table_load(table, f"{out_dir}/opex_monthly", mode, partition_by=["year"])
    table_load(bad, f"{out_dir}/opex_quarantine", mode)
    return LoadResult(f"{out_dir}/opex_monthly", f"{out_dir}/opex_quarantine")


OPEX_MONTHLY_SCHEMA = T.StructType([
    T.StructField("department_id", T.LongType()), T.StructField("month", T.IntegerType()),
    T.StructField("budget", T.DecimalType(18, 2)), T.StructField("actual", T.DecimalType(18, 2)),
    T.StructField("year", T.IntegerType())])


def read_opex_monthly(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OPEX_MONTHLY_SCHEMA).parquet(path).select(
        "department_id", "year", "month", "budget", "actual")

