"""Month-end close: revenue as it was known when each month closed, and how it got to today's figure.

Two times matter here. A line belongs to the month of its ``date_key``; what was
known of it when that month closed follows from ``loaded_at``. A version of a
transaction is in the snapshot of its month if it was loaded before the close and
its next version was not. So one pass over each transaction's versions tells both
the snapshot and the current line, whatever the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import key_date, key_month, key_year
from ledgerlens.functions.money import MONEY, money, zero_money
from ledgerlens.operators.grid import REVENUE_CELL
from ledgerlens.sources.star import star_scan
from ledgerlens.sources.tables import read_or_empty, table_load
from ledgerlens.sources.workspace import run_dir

#: A month closes at 00:00 on this day of the next month.
CLOSING_DAY = 6
_CLOSED = "region_id bigint, closed_actual decimal(18,2), year int, month int"


def closing_cells(fact: DataFrame) -> DataFrame:
    """(region_id, year, month, closed_actual, late_sales, current_actual); a missing sum is NULL.

    Lines without a real date are left out first. Copies of a line share their
    ``loaded_at``; only the last of them has a later version or none behind it, so they count once.
    """
    lines = (fact.select("transaction_id", "date_key", "region_id", "net_revenue", "loaded_at")
             .withColumn("day", key_date()).filter(F.col("day").isNotNull()))
    close = (F.add_months(F.trunc("day", "month"), 1) + (CLOSING_DAY - 1)).cast("timestamp_ntz")
    after = F.lead("loaded_at").over(Window.partitionBy("transaction_id").orderBy("loaded_at"))
    known = lines.withColumns({"close": close, "after": after}).select(
        "transaction_id", "region_id", key_year().alias("year"), key_month().alias("month"), "net_revenue",
        ((F.col("loaded_at") < F.col("close")) & (F.col("after").isNull() | (F.col("after") >= F.col("close")))).alias("in_close"),
        F.col("after").isNull().alias("in_force"))
    sums = known.filter("in_close OR in_force").groupBy("transaction_id", *REVENUE_CELL).agg(
        F.sum(F.when(F.col("in_close"), F.col("net_revenue"))).alias("closed"), F.sum(F.when(F.col("in_force"), F.col("net_revenue"))).alias("now"))
    return sums.groupBy(*REVENUE_CELL).agg(
        money(F.sum("closed")).alias("closed_actual"), money(F.sum(F.when(F.col("closed").isNull(), F.col("now")))).alias("late_sales"),
        money(F.sum("now")).alias("current_actual"))


def freeze_closed_months(cells: DataFrame, path: str) -> DataFrame:
    """Add the months that ``path`` doesn't hold yet to the closed months there; returns all of them.

    A stored month is never written again, so that its figures stay as they were reported.
    """
    spark, month = cells.sparkSession, ["year", "month"]
    known = read_or_empty(spark, path, _CLOSED).select(*month).distinct()
    new = cells.filter(F.col("closed_actual").isNotNull()).join(known, month, "left_anti")
    table_load(new.select("region_id", "closed_actual", *month), path, mode="append", partition_by=month)
    return read_or_empty(spark, path, _CLOSED)


def month_end_close(spark: SparkSession, root: str, closed_path: str | None = None) -> DataFrame:
    """Each territory-month as closed, and the late sales and restatements that lead to its current figure."""
    work = run_dir(spark, "month_end_close")
    table_load(closing_cells(star_scan(spark, root).fact_sales), f"{work}/cells")
    cells = spark.read.parquet(f"{work}/cells")
    closed = freeze_closed_months(cells, closed_path or f"{work}/closed")
    both = cells.drop("closed_actual").join(closed, list(REVENUE_CELL), "full_outer")
    both = both.withColumns({c: F.coalesce(c, zero_money()) for c in ("closed_actual", "late_sales", "current_actual")})
    restated = F.col("current_actual") - F.col("closed_actual") - F.col("late_sales")
    return both.select(*REVENUE_CELL, "closed_actual", "late_sales", restated.cast(MONEY).alias("restatements"), "current_actual")


MONTH_END_CLOSE_SQL = """
WITH r AS (SELECT DISTINCT transaction_id, region_id, loaded_at, net_revenue, CAST(date_key // 10000 AS INTEGER) AS year,
                  CAST((date_key // 100) % 100 AS INTEGER) AS month
           FROM fact_sales WHERE try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') IS NOT NULL),
m AS (SELECT DISTINCT year, month, make_date(year, month, 1) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS close FROM r),
s AS (SELECT m.year, m.month, r.transaction_id, r.region_id, r.net_revenue, r.year AS own_year, r.month AS own_month
      FROM m JOIN r ON r.loaded_at < m.close
      QUALIFY row_number() OVER (PARTITION BY m.year, m.month, r.transaction_id ORDER BY r.loaded_at DESC) = 1),
z AS (SELECT year, month, transaction_id, region_id, net_revenue FROM s WHERE own_year = year AND own_month = month),
c AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1),
u AS (SELECT region_id, year, month, net_revenue AS closed, 0 AS late, 0 AS now FROM z
      UNION ALL
      SELECT c.region_id, c.year, c.month, 0, CASE WHEN z.transaction_id IS NULL THEN c.net_revenue ELSE 0 END, c.net_revenue
      FROM c LEFT JOIN z USING (transaction_id, region_id, year, month))
SELECT region_id, year, month, CAST(sum(closed) AS DECIMAL(18,2)) AS closed_actual, CAST(sum(late) AS DECIMAL(18,2)) AS late_sales,
       CAST(sum(now) - sum(closed) - sum(late) AS DECIMAL(18,2)) AS restatements, CAST(sum(now) AS DECIMAL(18,2)) AS current_actual
FROM u GROUP BY ALL"""
