"""Revenue exceptions that matter, told apart from those that a few large orders explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import money as M
from ledgerlens.functions.rules import EXCEPTION_FEED
from ledgerlens.operators.current import current_sales_in
from ledgerlens.operators.grid import align_plan_actual, revenue_plan_cells
from ledgerlens.plans import duckdb_sql as S
from ledgerlens.sources.star import star_scan

#: A variance matters beyond so many times the cell's noise.
NOISES = 2


def exception_significance(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Planned territory-months more than 10 % off, with their noise and whether the variance is beyond twice of it.

    The noise is what the sum of a cell's lines would scatter by if each order came by
    chance: the root of the sum of their squares. One large order makes a cell noisy,
    many small ones don't. The squares are summed exactly, so the order of rows doesn't matter.
    """
    star, cell = star_scan(spark, root), ["region_id", "month"]
    sold = current_sales_in(star.fact_sales, [year], ["region_id", "net_revenue"])
    net = F.col("net_revenue")
    actual = sold.groupBy(*cell).agg(M.money(F.sum(net)).alias("actual"), F.count(F.lit(1)).alias("lines"),
                                     F.sqrt(F.sum(M.cents(net) * M.cents(net)).cast("double")).alias("noise"))
    plan = revenue_plan_cells(star.budget_revenue, [year]).select(*cell, "budget")
    grid = align_plan_actual(plan, actual, cell).join(star.dim_region.select("region_id", "region_name"), "region_id")
    grid = grid.withColumn("variance", M.money(F.col("actual") - F.col("budget"))).filter(EXCEPTION_FEED.is_flagged("variance", "budget"))
    noise = F.coalesce(F.col("noise") / 100, F.lit(0.0))
    return grid.select("region_id", "region_name", "month", "budget", "actual", "variance", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                       noise.alias("noise"), (F.abs("variance").cast("double") > NOISES * noise).alias("significant"))


EXCEPTION_SIGNIFICANCE_SQL = S.base("2025") + f""",
q AS (SELECT region_id, month, count(*) AS lines, sqrt(CAST(sum(CAST(net_revenue AS DOUBLE) ** 2) AS DOUBLE)) AS noise
      FROM cur WHERE year = 2025 GROUP BY region_id, month)
SELECT g.region_id, region_name, g.month, budget, actual, CAST(actual - budget AS {S.M}) AS variance, coalesce(lines, 0) AS lines,
       coalesce(noise, 0) AS noise, abs(actual - budget) > 2 * coalesce(noise, 0) AS significant
FROM rev_grid g LEFT JOIN q ON q.region_id = g.region_id AND q.month = g.month
WHERE budget <> 0 AND abs(actual - budget) > 0.10 * abs(budget)"""
