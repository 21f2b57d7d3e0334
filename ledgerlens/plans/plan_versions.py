"""The other revenue plans: their version history, and actual revenue by channel and as revised during the year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import money as M
from ledgerlens.functions import rules as R
from ledgerlens.operators.current import current_sales_in
from ledgerlens.operators.grid import align_plan_actual, revenue_actual_cells, revenue_plan_cells
from ledgerlens.operators.variance import sum_by, with_unrounded_variance
from ledgerlens.plans import duckdb_sql as S
from ledgerlens.sources.star import Star, star_scan
from ledgerlens.sources.tables import table_load
from ledgerlens.sources.workspace import run_dir


def channel_variance(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Plan and actual revenue of each channel per month and for the year (month NULL), flagged beyond 10 %.

    Sales without a plan and plans without sales count; the missing side is 0.
    """
    star = star_scan(spark, root)
    cell = ["channel_id", "month"]
    plan = star.table("budget_channel").filter(F.col("year") == year).withColumnRenamed("budgeted_revenue", "budget")
    sold = current_sales_in(star.fact_sales, [year], ["channel_id", "net_revenue"]).withColumnRenamed("net_revenue", "actual")
    cells = align_plan_actual(sum_by(plan, cell, ["budget"]), sum_by(sold, cell, ["actual"]), cell, "outer")
    periods = F.explode(F.array("month", F.lit(None).cast("int"))).alias("month")
    sums = with_unrounded_variance(sum_by(cells.select("channel_id", periods, "budget", "actual"), cell))
    return sums.join(star.dim_channel, "channel_id", "left").select(
        "channel_id", "channel_name", "month", "budget", "actual", "variance", "variance_pct",
        R.ANNUAL_REVENUE.label("variance", "budget").alias("exception_flag"))


def revised_plan_variance(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Original plan, latest revision and actual revenue per territory and month.

    The highest version that plans a cell replaces the earlier ones there; a cell
    that no version plans anew keeps its original plan.
    """
    star = star_scan(spark, root)
    cell = ["region_id", "month"]
    original = revenue_plan_cells(star.budget_revenue, [year]).select(*cell, F.col("budget").alias("original"))
    versions = (star.table("budget_revision").filter(F.col("year") == year)
                .groupBy(*cell, "version").agg(M.money(F.sum("revised_revenue")).alias("amount")))
    latest = versions.groupBy(*cell).agg(F.max_by("amount", "version").alias("latest"))
    actual = revenue_actual_cells(star.fact_sales, [year]).select(*cell, "actual")
    plans = original.join(latest, cell, "full_outer").withColumn("revised", F.coalesce("latest", "original"))
    both = align_plan_actual(plans, actual, cell, "zero")
    return both.select(
        *cell, "original", "revised", "actual", M.money(F.col("revised") - F.col("original")).alias("revision"),
        M.money(F.col("actual") - F.col("original")).alias("variance_to_original"),
        M.money(F.col("actual") - F.col("revised")).alias("variance_to_revised"))


def checked_plan_lines(star: Star) -> DataFrame:
    """All lines of the plan and its revisions, with the ``reasons`` why a line can't be used (empty if it can).

    The original plan is version 1.
    """
    columns = ["line_id", "version", "region_id", "year", "month", "amount"]
    first = star.budget_revenue.select(F.col("budget_id").alias("line_id"), F.lit(1).alias("version"), "region_id", "year", "month",
                                       F.col("budgeted_revenue").alias("amount"), F.lit(False).alias("revision"))
    later = star.table("budget_revision").select(F.col("revision_id").alias("line_id"), "version", "region_id", "year", "month",
                                                 F.col("revised_revenue").alias("amount"), F.lit(True).alias("revision"))
    known = star.dim_region.select("region_id", F.lit(True).alias("known")).distinct()
    lines = first.unionByName(later).join(known, "region_id", "left")
    checks = {"month": F.coalesce(~F.col("month").between(1, 12), F.lit(True)), "region_id": F.col("known").isNull(),
              "version": F.col("revision") & F.coalesce(F.col("version") < 2, F.lit(True))}
    return lines.select(*columns, F.filter(F.array(*(F.when(bad, F.lit(name)) for name, bad in checks.items())), lambda r: r.isNotNull()).alias("reasons"))


def plan_version_load(spark: SparkSession, root: str, out_dir: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Store every version's plan per territory and month, its change from the version before, and which is in force.

    A version that leaves a cell out doesn't end the cell's last plan. Lines that can't
    be used are stored beside the history with their reasons. Loading the same input
    again with ``mode="overwrite"`` gives the same tables.
    """
    out, cell = out_dir or run_dir(spark, "plan_version_load"), ["region_id", "year", "month"]
    lines = checked_plan_lines(star_scan(spark, root))
    table_load(lines.filter(F.size("reasons") > 0), f"{out}/quarantine", mode)
    sums = lines.filter(F.size("reasons") == 0).groupBy(*cell, "version").agg(M.money(F.sum("amount")).alias("amount"))
    order = Window.partitionBy(*cell).orderBy("version")
    history = sums.select(*cell, "version", "amount", M.money(F.col("amount") - F.lag("amount").over(order)).alias("change"),
                          F.lead("version").over(order).isNull().alias("is_current"))
    return spark.read.parquet(table_load(history, f"{out}/history", mode))


_B = S.base("2025")

PLAN_VERSION_LOAD_SQL = f"""
WITH l AS (SELECT 1 AS version, region_id, year, month, budgeted_revenue AS amount FROM budget_revenue
           UNION ALL SELECT version, region_id, year, month, revised_revenue FROM budget_revision WHERE version >= 2),
v AS (SELECT region_id, year, month, version, CAST(sum(amount) AS {S.M}) AS amount FROM l
      WHERE month BETWEEN 1 AND 12 AND region_id IN (SELECT region_id FROM dim_region) GROUP BY region_id, year, month, version)
SELECT *, CAST(amount - lag(amount) OVER w AS {S.M}) AS change, version = max(version) OVER (PARTITION BY region_id, year, month) AS is_current
FROM v WINDOW w AS (PARTITION BY region_id, year, month ORDER BY version)"""

CHANNEL_VARIANCE_SQL = _B + f""",
u AS (SELECT channel_id, month, budgeted_revenue AS b, 0 AS a FROM budget_channel WHERE year = 2025
      UNION ALL SELECT channel_id, month, 0, net_revenue FROM cur WHERE year = 2025),
g AS (SELECT channel_id, month, CAST(sum(b) AS {S.M}) AS budget, CAST(sum(a) AS {S.M}) AS actual
      FROM u GROUP BY GROUPING SETS ((channel_id, month), (channel_id)))
SELECT channel_id, channel_name, month, budget, actual, CAST(actual - budget AS {S.M}) AS variance,
       {S.pct('actual - budget', 'budget')} AS variance_pct,
       CASE WHEN budget <> 0 AND abs(actual - budget) > 0.10 * abs(budget) THEN 'FLAG' ELSE 'OK' END AS exception_flag
FROM g LEFT JOIN dim_channel USING (channel_id)"""

REVISED_PLAN_VARIANCE_SQL = _B + f""",
v AS (SELECT region_id, month, CAST(sum(revised_revenue) AS {S.M}) AS latest
      FROM budget_revision WHERE year = 2025 GROUP BY region_id, month, version
      QUALIFY row_number() OVER (PARTITION BY region_id, month ORDER BY version DESC) = 1),
p AS (SELECT region_id, month, o.budget AS original, coalesce(v.latest, o.budget) AS revised
      FROM rev_plan o FULL JOIN v USING (region_id, month)),
r AS (SELECT p.*, CAST(coalesce(a.actual, 0) AS {S.M}) AS actual FROM p LEFT JOIN rev_act a USING (region_id, month))
SELECT region_id, month, original, revised, actual, CAST(revised - original AS {S.M}) AS revision,
       CAST(actual - original AS {S.M}) AS variance_to_original, CAST(actual - revised AS {S.M}) AS variance_to_revised
FROM r"""
