"""Load, planning and audit jobs over a star folder.

Jobs that store a table write it under a fresh folder in the session's shared
checkpoint directory (or under ``out_dir`` when given; an existing folder is
replaced only with ``mode="overwrite"``) and return the table read back from
storage, so the result is what a later reader would see.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.money import money
from ledgerlens.operators.audit import Reference, constraint_audit
from ledgerlens.operators.current import current_sales, distinct_postings
from ledgerlens.operators.grid import opex_plan_cells
from ledgerlens.operators.planning import (
    Driver, budget_from_prior_year, constant, cumulative_buckets, drift, driver_budget, driver_table,
    line_economics, scenario_overlay, seasonal, weighted_assignment,
)
from ledgerlens.plans import duckdb_sql as S
from ledgerlens.sources.loads import (
    load_customer_dimension, load_opex_monthly, load_sales_star, read_loaded_sales, read_opex_monthly,
)
from ledgerlens.sources.star import SCHEMAS, star_scan
from ledgerlens.sources.tables import table_load
from ledgerlens.sources.workspace import run_dir


def sales_star_load(spark: SparkSession, root: str, out_dir: str | None = None,
                    mode: str = "errorifexists") -> DataFrame:
    """Load current, valid transaction lines into a typed fact partitioned by year."""
    out = out_dir or run_dir(spark, "sales_star_load")
    result = load_sales_star(star_scan(spark, root), out, mode)
    return read_loaded_sales(spark, result.table)


def customer_dimension_upsert(spark: SparkSession, root: str, out_dir: str | None = None,
                              mode: str = "errorifexists") -> DataFrame:
    """Current version of each customer with cleaned name and segment, stored as the dimension."""
    out = out_dir or run_dir(spark, "customer_dimension_upsert")
    path = load_customer_dimension(star_scan(spark, root), out, mode)
    schema = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("customer_name", T.StringType()),
                           T.StructField("segment", T.StringType()), T.StructField("region_id", T.LongType()),
                           T.StructField("updated_at", T.TimestampNTZType())])
    return spark.read.schema(schema).parquet(path)


def opex_monthly_load(spark: SparkSession, root: str, out_dir: str | None = None,
                      mode: str = "errorifexists") -> DataFrame:
    """Validated OpEx plan lines and distinct postings as one department-month table."""
    out = out_dir or run_dir(spark, "opex_monthly_load")
    result = load_opex_monthly(star_scan(spark, root), out, mode)
    return read_opex_monthly(spark, result.table)


def budget_from_prior_year_store(spark: SparkSession, root: str, base_year: int = 2024,
                                 out_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Derive next year's revenue plan from last year's current net revenue +10 %, and store it."""
    out = out_dir or run_dir(spark, "budget_from_prior_year")
    plan = budget_from_prior_year(star_scan(spark, root).fact_sales, base_year, Decimal("0.10"))
    path = f"{out}/budget_revenue"
    table_load(plan, path, mode, partition_by=["year"])
    return spark.read.schema(SCHEMAS["budget_revenue"]).parquet(path).select(
        "budget_id", "region_id", "year", "month", "budgeted_revenue")


# Foreign keys of the star and plan tables.
STAR_REFERENCES = (
    Reference("fact_sales", "product_id", "dim_product", "product_id"),
    Reference("fact_sales", "region_id", "dim_region", "region_id"),
    Reference("fact_sales", "channel_id", "dim_channel", "channel_id"),
    Reference("fact_sales", "customer_id", "dim_customer", "customer_id"),
    Reference("budget_revenue", "region_id", "dim_region", "region_id"),
    Reference("dim_customer", "region_id", "dim_region", "region_id"),
    Reference("budget_opex", "department_id", "dim_department", "department_id"),
    Reference("actual_opex", "department_id", "dim_department", "department_id"),
)

AUDITED_TABLES = ("fact_sales", "dim_customer", "dim_product", "dim_region", "dim_channel",
                  "budget_revenue", "budget_opex", "actual_opex", "dim_department")


def star_constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every key, NULL and reference violation of the star and plan tables."""
    star = star_scan(spark, root)
    return constraint_audit({t: star.table(t) for t in AUDITED_TABLES}, STAR_REFERENCES)


def posting_reversals(actual_opex: DataFrame) -> DataFrame:
    """Reversal pairs per department-month: a posting of -a matched with one of +a.

    Distinct postings are counted per (cell, |amount|) and sign — a count, not
    a pairing — so no pairs are enumerated and a very common amount collapses
    in the partial aggregate. Per cell: postings, reversal_pairs (matched
    positive/negative pairs), reversed_amount (money they cancel),
    unmatched_reversals (negatives with no positive of the same size) and
    net_amount (what the cell's postings sum to).
    """
    post = distinct_postings(actual_opex)
    amount = F.col("actual_amount")
    by_size = post.groupBy("department_id", "year", "month", F.abs(amount).alias("size")).agg(
        F.count_if(amount > 0).alias("pos"), F.count_if(amount < 0).alias("neg"),
        F.count(F.lit(1)).alias("n"), money(F.sum(amount)).alias("net"))
    pairs = F.least("pos", "neg")
    return by_size.groupBy("department_id", "year", "month").agg(
        F.sum("n").cast("bigint").alias("postings"),
        F.sum(pairs).cast("bigint").alias("reversal_pairs"),
        money(F.sum(pairs * F.col("size"))).alias("reversed_amount"),
        F.sum(F.greatest(F.col("neg") - F.col("pos"), F.lit(0))).cast("bigint").alias("unmatched_reversals"),
        money(F.sum("net")).alias("net_amount"))


def opex_posting_reversals(spark: SparkSession, root: str) -> DataFrame:
    """Reversal pairs and unmatched reversals of OpEx postings per department-month."""
    return posting_reversals(star_scan(spark, root).actual_opex)


# Discount rate per channel for repricing (other channels: no discount).
CHANNEL_DISCOUNT_RATES = {1: "0.03", 2: "0.03", 3: "0.13", 4: "0.05"}


def line_economics_repriced(spark: SparkSession, root: str) -> DataFrame:
    """Current lines repriced from product list prices and the channel discount rates."""
    star = star_scan(spark, root)
    cur = current_sales(star.fact_sales, ["product_id", "channel_id", "quantity"], with_calendar=False)
    return line_economics(cur, star.dim_product, CHANNEL_DISCOUNT_RATES)


# Channel weights for assigning customers, in range order: Online 45, Retail 33, Wholesale 22.
CHANNEL_WEIGHTS = ((1, 45), (2, 33), (3, 22))


def channel_buckets(spark: SparkSession, weights=CHANNEL_WEIGHTS) -> DataFrame:
    table = spark.createDataFrame([(i, cid, w) for i, (cid, w) in enumerate(weights)],
                                  "position int, channel_id bigint, weight bigint")
    return cumulative_buckets(table, "weight", ["position"]).drop("position")


def weighted_channel_assignment(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Each distinct customer gets one channel in proportion to the channel weights."""
    customers = star_scan(spark, root).dim_customer.select("customer_id").distinct()
    buckets = channel_buckets(spark)
    total = sum(w for _, w in CHANNEL_WEIGHTS)
    return weighted_assignment(customers, "customer_id", buckets, "channel_id", seed, total).select(
        "customer_id", "draw", "channel_id")


# Scenario factors by department: drift, seasonal spikes, constant saving.
SCENARIO_FACTORS = {
    10: drift("0.018"),
    11: seasonal("1.015", "1.12", "1.32"),
    13: seasonal("0.94", "1.08", "1.28"),
    15: constant("0.90"),
}


def opex_scenario_overlay(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """The OpEx plan per department-month with its scenario factor and scenario amount."""
    cells = opex_plan_cells(star_scan(spark, root).budget_opex, [year], calendar=False)
    return scenario_overlay(cells, SCENARIO_FACTORS).select(
        "department_id", "month", "budget", "factor", "scenario_amount")


# OpEx drivers per department: base, monthly slope, optional step from a month on.
OPEX_DRIVERS = (
    Driver(10, Decimal("90000")),
    Driver(11, Decimal("170000"), Decimal("4500"), 10, Decimal("25000")),
    Driver(13, Decimal("125000"), Decimal("1800"), 10, Decimal("15000")),
    Driver(14, Decimal("120000"), Decimal("800")),
    Driver(15, Decimal("70000"), Decimal("500")),
)


def driver_opex_plan(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Monthly OpEx plan per driver department, named from the department dimension."""
    plan = driver_budget(driver_table(spark, OPEX_DRIVERS), year)
    depts = star_scan(spark, root).dim_department.select("department_id", "department_name")
    return plan.join(depts, "department_id", "left").select(
        "department_id", "department_name", "year", "month", "budgeted_amount")


_B = S.base("2024, 2025")

SALES_STAR_LOAD_SQL = _B + """,
ok AS (SELECT cur.* FROM cur
       WHERE try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL AND length(CAST(date_key AS VARCHAR)) = 8
         AND product_id IN (SELECT product_id FROM dim_product) AND region_id IN (SELECT region_id FROM dim_region)
         AND channel_id IN (SELECT channel_id FROM dim_channel)
         AND customer_id IN (SELECT customer_id FROM dim_customer))
SELECT transaction_id, date_key, year, month, product_id, region_id, channel_id, customer_id, quantity,
       unit_price, unit_cost, gross_revenue, CAST(coalesce(discount_amt, 0) AS DECIMAL(18,2)) AS discount_amt,
       net_revenue, total_cost, gross_profit, loaded_at FROM ok"""

CUSTOMER_DIMENSION_UPSERT_SQL = """
WITH c AS (SELECT * FROM dim_customer
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)
SELECT customer_id, regexp_replace(trim(customer_name), '\\s+', ' ', 'g') AS customer_name,
       CASE lower(trim(segment)) WHEN 'enterprise' THEN 'Enterprise' WHEN 'smb' THEN 'SMB'
            WHEN 'consumer' THEN 'Consumer' END AS segment, region_id, updated_at FROM c"""

OPEX_MONTHLY_LOAD_SQL = S.base("2024, 2025") + f""",
vp AS (SELECT department_id, year, month, budgeted_amount AS b, NULL::{S.M} AS a FROM budget_opex
       WHERE month BETWEEN 1 AND 12 AND department_id IN (SELECT department_id FROM dim_department)),
va AS (SELECT department_id, year, month, NULL::{S.M} AS b, actual_amount AS a FROM post
       WHERE month BETWEEN 1 AND 12 AND department_id IN (SELECT department_id FROM dim_department))
SELECT department_id, year, month, CAST(coalesce(sum(b), 0) AS {S.M}) AS budget,
       CAST(coalesce(sum(a), 0) AS {S.M}) AS actual
FROM (SELECT * FROM vp UNION ALL SELECT * FROM va) GROUP BY ALL"""

BUDGET_FROM_PRIOR_YEAR_STORE_SQL = _B + """
SELECT CAST(region_id * 1000000 + 2025 * 100 + month AS BIGINT) AS budget_id, region_id, 2025 AS year, month,
       CAST(round(sum(net_revenue) * 1.10, 2) AS DECIMAL(18,2)) AS budgeted_revenue
FROM cur WHERE year = 2024 GROUP BY region_id, month"""

LINE_ECONOMICS_REPRICED_SQL = _B + """,
r AS (SELECT cur.transaction_id, cur.quantity, p.unit_price, p.unit_cost,
             CASE cur.channel_id WHEN 1 THEN 0.03 WHEN 2 THEN 0.03 WHEN 3 THEN 0.13 WHEN 4 THEN 0.05
                  ELSE 0 END AS rate
      FROM cur JOIN dim_product p USING (product_id)),
g AS (SELECT *, CAST(quantity * unit_price AS DECIMAL(18,2)) AS gross_revenue,
             CAST(quantity * unit_cost AS DECIMAL(18,2)) AS total_cost FROM r),
d AS (SELECT *, CAST(round(gross_revenue * rate, 2) AS DECIMAL(18,2)) AS discount_amt FROM g)
SELECT transaction_id, quantity, unit_price, unit_cost, gross_revenue, discount_amt,
       CAST(gross_revenue - discount_amt AS DECIMAL(18,2)) AS net_revenue, total_cost,
       CAST(gross_revenue - discount_amt - total_cost AS DECIMAL(18,2)) AS gross_profit FROM d"""

WEIGHTED_CHANNEL_ASSIGNMENT_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM dim_customer),
d AS (SELECT customer_id, CAST((CAST(customer_id AS HUGEINT) * 2654435761 + 42) % 100 AS BIGINT) AS draw FROM c)
SELECT customer_id, draw, CAST(CASE WHEN draw < 45 THEN 1 WHEN draw < 78 THEN 2 ELSE 3 END AS BIGINT) AS channel_id
FROM d"""

OPEX_SCENARIO_OVERLAY_SQL = S.base("2025") + f""",
f AS (SELECT department_id, month, budget,
             CAST(CASE WHEN department_id = 10 THEN 1 + 0.018 * month
                       WHEN department_id = 11 THEN CASE WHEN month = 10 THEN 1.12 WHEN month IN (11, 12) THEN 1.32
                                                         ELSE 1.015 END
                       WHEN department_id = 13 THEN CASE WHEN month = 10 THEN 1.08 WHEN month IN (11, 12) THEN 1.28
                                                         ELSE 0.94 END
                       WHEN department_id = 15 THEN 0.90 ELSE 1 END AS DECIMAL(10,4)) AS factor
      FROM opex_plan)
SELECT department_id, month, budget, factor, CAST(round(budget * factor, 2) AS {S.M}) AS scenario_amount FROM f"""



def _constraint_audit_sql() -> str:
    parts = []
    for t in AUDITED_TABLES:
        cols = [f.name for f in SCHEMAS[t].fields]
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS \"check\", "
                         f"CAST(count(*) - count({c}) AS BIGINT) AS violations FROM {t}")
        k = cols[0]
        parts.append(f"SELECT '{t}', '{k}', 'unique', CAST(coalesce(sum(n), 0) AS BIGINT) FROM "
                     f"(SELECT count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)")
    for r in STAR_REFERENCES:
        parts.append(f"SELECT '{r.table}', '{r.column}', 'references', CAST(count(*) AS BIGINT) FROM {r.table} "
                     f"WHERE {r.column} IS NOT NULL AND {r.column} NOT IN "
                     f"(SELECT {r.target_column} FROM {r.target} WHERE {r.target_column} IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


STAR_CONSTRAINT_AUDIT_SQL = _constraint_audit_sql()

OPEX_POSTING_REVERSALS_SQL = """
WITH post AS (SELECT * FROM actual_opex QUALIFY row_number() OVER (PARTITION BY actual_id ORDER BY actual_id) = 1),
s AS (SELECT department_id, year, month, abs(actual_amount) AS size, count_if(actual_amount > 0) AS pos,
             count_if(actual_amount < 0) AS neg, count(*) AS n, sum(actual_amount) AS net
      FROM post GROUP BY ALL)
SELECT department_id, year, month, CAST(sum(n) AS BIGINT) AS postings,
       CAST(sum(least(pos, neg)) AS BIGINT) AS reversal_pairs,
       CAST(sum(least(pos, neg) * size) AS DECIMAL(18,2)) AS reversed_amount,
       CAST(sum(greatest(neg - pos, 0)) AS BIGINT) AS unmatched_reversals,
       CAST(sum(net) AS DECIMAL(18,2)) AS net_amount
FROM s GROUP BY ALL"""
