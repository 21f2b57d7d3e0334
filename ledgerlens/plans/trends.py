"""Trends over months and years: YTD, rolling frames, creep, growth and outlook.

Frames and "previous month" lookups use the period index year*12 + month with
RANGE frames, so a missing month shrinks a frame instead of silently pulling
in an older one. Windows are partitioned by unit and run over the monthly
grid, never over the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import money as M
from ledgerlens.functions.calendar import period, year_month_label
from ledgerlens.operators.current import current_sales, current_sales_in, distinct_postings
from ledgerlens.operators.grid import opex_grid, report_inputs, revenue_grid, revenue_plan_cells
from ledgerlens.operators.variance import in_report_order, sum_by
from ledgerlens.plans import duckdb_sql as S
from ledgerlens.sources.star import star_scan


def ytd_variance(spark: SparkSession, root: str, years: tuple[int, ...] = (2024, 2025)) -> DataFrame:
    """Year-to-date OpEx budget, actual and percent per department-month, reset each year."""
    grid = opex_grid(report_inputs(star_scan(spark, root), list(years)))
    w = (Window.partitionBy("department_id", "year").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ytd = (grid.withColumn("ytd_budget", M.money(F.sum("budget").over(w)))
           .withColumn("ytd_actual", M.money(F.sum("actual").over(w))))
    return ytd.select("department_name", "year", "month", "budget", "actual", "ytd_budget", "ytd_actual",
                      M.pct(F.col("ytd_actual") - F.col("ytd_budget"), "ytd_budget").alias("ytd_pct"))


def _label(p: F.Column) -> F.Column:
    """'YYYY-MM' of a period index year*12 + month."""
    return year_month_label(F.floor((p - 1) / 12).cast("int"), (F.pmod(p - 1, F.lit(12)) + 1).cast("int"))


def creep_runs(grid: DataFrame, unit: str, min_months: int = 6, max_step: int = 3) -> DataFrame:
    """Runs of consecutive periods in which the variance percent rises by (0, max_step] each period.

    ``grid`` has unit, year, month, budget, actual, unique on (unit, year, month).
    Steps are compared exactly, by products of whole cents.
    """
    cells = (grid.withColumn("_p", period())
             .withColumn("_pct", M.pct(F.col("actual") - F.col("budget"), "budget"))
             .withColumn("_v", M.cents(F.col("actual") - F.col("budget")).cast("decimal(18,0)"))
             .withColumn("_b", M.cents("budget").cast("decimal(18,0)")))
    w = Window.partitionBy(unit).orderBy("_p")
    prev = (cells.withColumn("_prev_p", F.lag("_p").over(w))
            .withColumn("_prev_pct", F.lag("_pct").over(w))
            .withColumn("_prev_v", F.lag("_v").over(w)).withColumn("_prev_b", F.lag("_b").over(w)))
    # v/b - v'/b' = rise / area, with both multiplied by the sign of the area
    area = F.col("_b") * F.col("_prev_b")
    rise = (F.col("_v") * F.col("_prev_b") - F.col("_prev_v") * F.col("_b")) * F.signum(area).cast("int")
    creeping = prev.filter((F.col("_prev_p") == F.col("_p") - 1) & F.col("_pct").isNotNull()
                           & F.col("_prev_pct").isNotNull() & (rise > 0) & (rise * 100 <= F.abs(area) * max_step))
    island = creeping.withColumn("_island", F.col("_p") - F.row_number().over(w))
    runs = island.groupBy(unit, "_island").agg(
        F.min("_p").alias("_first"), F.max("_p").alias("_last"),
        F.min_by("_prev_pct", "_p").alias("_start_pct"), F.max_by("_pct", "_p").alias("_end_pct"))
    months = F.col("_last") - F.col("_first") + 2
    return (runs.filter(months >= min_months)
            .select(unit, _label(F.col("_first") - 1).alias("start_period"),
                    _label(F.col("_last")).alias("end_period"), months.cast("int").alias("months"),
                    (F.col("_end_pct") - F.col("_start_pct")).alias("drift")))


def creep_detection(spark: SparkSession, root: str, years: tuple[int, ...] = (2024, 2025),
                    min_months: int = 6) -> DataFrame:
    """Departments whose overspend worsens by a small step for at least ``min_months`` periods."""
    grid = opex_grid(report_inputs(star_scan(spark, root), list(years))).select(
        "department_name", "year", "month", "budget", "actual")
    return creep_runs(grid, "department_name", min_months)


def rolling_variance(spark: SparkSession, root: str, years: tuple[int, ...] = (2024, 2025),
                     months: int = 3) -> DataFrame:
    """Trailing three-month revenue variance per territory over calendar periods."""
    grid = revenue_grid(report_inputs(star_scan(spark, root), list(years))).withColumn("_p", period())
    w = Window.partitionBy("region_id").orderBy("_p").rangeBetween(-(months - 1), 0)
    rolled = (grid.withColumn("rolling_budget", M.money(F.sum("budget").over(w)))
              .withColumn("rolling_actual", M.money(F.sum("actual").over(w)))
              .withColumn("months_in_frame", F.count(F.lit(1)).over(w).cast("int")))
    return rolled.select(
        "region_name", "year", "month", "rolling_budget", "rolling_actual",
        M.pct(F.col("rolling_actual") - F.col("rolling_budget"), "rolling_budget").alias("rolling_pct"),
        "months_in_frame")


def yoy_growth_vs_plan(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Growth each territory delivered over the prior year, beside the growth its plan assumed."""
    star = star_scan(spark, root)
    cur = current_sales_in(star.fact_sales, [year - 1, year], ["region_id", "net_revenue"])
    nul = F.lit(None).cast("decimal(18,2)")
    sales = cur.select("region_id",
                       F.when(F.col("year") == year - 1, F.col("net_revenue")).alias("prior"),
                       F.when(F.col("year") == year, F.col("net_revenue")).alias("current"),
                       nul.alias("plan"))
    plan = star.budget_revenue.filter(F.col("year") == year).select(
        "region_id", nul.alias("prior"), nul.alias("current"), F.col("budgeted_revenue").alias("plan"))
    zero = M.zero_money()
    per_region = sales.unionByName(plan).groupBy("region_id").agg(
        *[F.coalesce(M.money(F.sum(c)), zero).alias(c) for c in ("prior", "current", "plan")])
    named = per_region.join(star.dim_region.select("region_id", "region_name"), "region_id")
    return named.select(
        "region_name", F.col("prior").alias("actual_prior"), F.col("current").alias("actual_current"),
        F.col("plan").alias("plan_current"),
        M.pct(F.col("plan") - F.col("prior"), "prior").alias("planned_growth"),
        M.pct(F.col("current") - F.col("prior"), "prior").alias("actual_growth"))


def variance_contribution(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Each territory's variance as points of the total plan and as share of gross variance.

    Totals are taken over the per-territory rows (one per territory) with an
    unpartitioned window; the input is already aggregated to territories.
    """
    star = star_scan(spark, root)
    plan = sum_by(revenue_plan_cells(star.budget_revenue, [year]), ["region_id"], ["budget"])
    cur = current_sales_in(star.fact_sales, [year], ["region_id", "net_revenue"])
    actual = cur.groupBy("region_id").agg(M.money(F.sum("net_revenue")).alias("actual"))
    regions = star.dim_region.select("region_id", "region_name")
    per = plan.join(actual, "region_id").join(regions, "region_id").withColumn(
        "variance", M.money(F.col("actual") - F.col("budget")))
    everyone = Window.partitionBy()
    total_budget = F.sum("budget").over(everyone)
    gross = F.sum(F.abs(F.col("variance"))).over(everyone)
    return per.select("region_name", "variance",
                      M.pct("variance", total_budget).alias("points_of_total"),
                      M.share("variance", gross).alias("share_of_gross"))


def outlook_by_unit(actual: DataFrame, plan: DataFrame, unit: str, cutoff_month: int) -> DataFrame:
    """Per unit: actuals to the cut-off month, plan for the months after it, and the full-year plan.

    ``actual`` and ``plan`` hold (unit, month, amount) lines of one year; they
    are stacked and summed in one aggregation. Absent sums are 0.
    """
    nul = F.lit(None).cast("decimal(18,2)")
    a = actual.select(unit, F.when(F.col("month") <= cutoff_month, F.col("amount")).alias("atd"),
                      nul.alias("rest"), nul.alias("full"))
    p = plan.select(unit, nul.alias("atd"), F.when(F.col("month") > cutoff_month, F.col("amount")).alias("rest"),
                    F.col("amount").alias("full"))
    zero = M.zero_money()
    per = a.unionByName(p).groupBy(unit).agg(
        *[F.coalesce(M.money(F.sum(c)), zero).alias(c) for c in ("atd", "rest", "full")])
    outlook = M.money(F.col("atd") + F.col("rest"))
    return per.select(unit, F.col("atd").alias("actual_to_date"), F.col("rest").alias("remaining_plan"),
                      outlook.alias("outlook"), F.col("full").alias("full_year_plan"),
                      M.pct(outlook - F.col("full"), "full").alias("outlook_pct"))


def year_end_outlook(spark: SparkSession, root: str, year: int = 2025, cutoff_month: int = 9) -> DataFrame:
    """Revenue actuals to the cut-off month plus the remaining plan, against the full-year plan."""
    star = star_scan(spark, root)
    cur = current_sales_in(star.fact_sales, [year], ["region_id", "net_revenue"])
    actual = cur.select("region_id", "month", F.col("net_revenue").alias("amount"))
    plan = star.budget_revenue.filter(F.col("year") == year).select(
        "region_id", "month", F.col("budgeted_revenue").alias("amount"))
    per = outlook_by_unit(actual, plan, "region_id", cutoff_month)
    return per.join(star.dim_region.select("region_id", "region_name"), "region_id").select(
        "region_name", "actual_to_date", "remaining_plan", "outlook", "full_year_plan", "outlook_pct")


def opex_year_end_outlook(spark: SparkSession, root: str, year: int = 2025, cutoff_month: int = 9) -> DataFrame:
    """OpEx spent to the cut-off month plus the remaining plan, against the full-year plan (positive = overspend).

    Postings count once per actual_id; months outside 1-12 are left out.
    """
    star = star_scan(spark, root)
    posts = distinct_postings(star.actual_opex.filter((F.col("year") == year) & F.col("month").between(1, 12)))
    actual = posts.select("department_id", "month", F.col("actual_amount").alias("amount"))
    plan = star.budget_opex.filter((F.col("year") == year) & F.col("month").between(1, 12)).select(
        "department_id", "month", F.col("budgeted_amount").alias("amount"))
    per = outlook_by_unit(actual, plan, "department_id", cutoff_month)
    depts = star.dim_department.select("department_id", "department_name", "cost_center")
    return per.join(depts, "department_id").select(
        "department_name", "cost_center", "actual_to_date", "remaining_plan", "outlook", "full_year_plan",
        "outlook_pct")


def sales_margin_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, gross margin, month-over-month and year-over-year growth.

    The previous month and the same month a year before are read with RANGE
    frames on the period index over the monthly aggregate (one row per month).
    """
    cur = current_sales(star_scan(spark, root).fact_sales, ["net_revenue", "gross_profit"])
    monthly = cur.groupBy("year", "month").agg(
        M.money(F.sum("net_revenue")).alias("revenue"), M.money(F.sum("gross_profit")).alias("gross_profit"))
    p = monthly.withColumn("_p", period())
    by_p = Window.partitionBy().orderBy("_p")
    r1 = F.sum("revenue").over(by_p.rangeBetween(-1, -1))
    r12 = F.sum("revenue").over(by_p.rangeBetween(-12, -12))
    out = p.select("year", "month", "revenue", "gross_profit",
                   M.pct("gross_profit", "revenue").alias("gross_margin_pct"),
                   M.pct(F.col("revenue") - r1, r1).alias("mom_pct"),
                   M.pct(F.col("revenue") - r12, r12).alias("yoy_pct"))
    return in_report_order(out, "year", "month")


_B = S.base("2024, 2025")

YTD_VARIANCE_SQL = _B + f""",
y AS (SELECT *, CAST(sum(budget) OVER w AS {S.M}) AS ytd_budget, CAST(sum(actual) OVER w AS {S.M}) AS ytd_actual
      FROM opex_grid WINDOW w AS (PARTITION BY department_id, year ORDER BY month
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT department_name, year, month, budget, actual, ytd_budget, ytd_actual,
       {S.pct('ytd_actual - ytd_budget', 'ytd_budget')} AS ytd_pct FROM y"""

CREEP_DETECTION_SQL = _B + f""",
c AS (SELECT department_name, year * 12 + month AS p, {S.pct('actual - budget', 'budget')} AS pct,
             CAST((actual - budget) * 100 AS HUGEINT) AS v, CAST(budget * 100 AS HUGEINT) AS b FROM opex_grid),
l AS (SELECT *, lag(v) OVER (PARTITION BY department_name ORDER BY p) AS pv,
             lag(b) OVER (PARTITION BY department_name ORDER BY p) AS pb, lag(p) OVER (PARTITION BY department_name ORDER BY p) AS pp,
             lag(pct) OVER (PARTITION BY department_name ORDER BY p) AS ppct FROM c),
k AS (SELECT *, p - row_number() OVER (PARTITION BY department_name ORDER BY p) AS isl FROM l
      WHERE pp = p - 1 AND pct IS NOT NULL AND ppct IS NOT NULL AND (v * pb - pv * b) * sign(b * pb) > 0
            AND (v * pb - pv * b) * sign(b * pb) * 100 <= 3 * abs(b * pb)),
r AS (SELECT department_name, min(p) AS f, max(p) AS la, arg_min(ppct, p) AS sp, arg_max(pct, p) AS ep
      FROM k GROUP BY department_name, isl)
SELECT department_name,
       printf('%04d-%02d', (f - 2) // 12, (f - 2) % 12 + 1) AS start_period,
       printf('%04d-%02d', (la - 1) // 12, (la - 1) % 12 + 1) AS end_period,
       CAST(la - f + 2 AS INTEGER) AS months, ep - sp AS drift
FROM r WHERE la - f + 2 >= 6"""

ROLLING_VARIANCE_SQL = _B + f""",
g AS (SELECT *, year * 12 + month AS p FROM rev_grid),
r AS (SELECT region_name, year, month,
             CAST(sum(budget) OVER w AS {S.M}) AS rolling_budget, CAST(sum(actual) OVER w AS {S.M}) AS rolling_actual,
             CAST(count(*) OVER w AS INTEGER) AS months_in_frame
      FROM g WINDOW w AS (PARTITION BY region_id ORDER BY p RANGE BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT region_name, year, month, rolling_budget, rolling_actual,
       {S.pct('rolling_actual - rolling_budget', 'rolling_budget')} AS rolling_pct, months_in_frame FROM r"""

YOY_GROWTH_VS_PLAN_SQL = _B + f""",
u AS (SELECT region_id, CASE WHEN year = 2024 THEN net_revenue END AS pr,
             CASE WHEN year = 2025 THEN net_revenue END AS cu, NULL::{S.M} AS pl FROM cur WHERE year IN (2024, 2025)
      UNION ALL SELECT region_id, NULL, NULL, budgeted_revenue FROM budget_revenue WHERE year = 2025),
a AS (SELECT region_id, CAST(coalesce(sum(pr), 0) AS {S.M}) AS pr, CAST(coalesce(sum(cu), 0) AS {S.M}) AS cu,
             CAST(coalesce(sum(pl), 0) AS {S.M}) AS pl FROM u GROUP BY region_id)
SELECT region_name, pr AS actual_prior, cu AS actual_current, pl AS plan_current,
       {S.pct('pl - pr', 'pr')} AS planned_growth, {S.pct('cu - pr', 'pr')} AS actual_growth
FROM a JOIN dim_region USING (region_id)"""

_B25 = S.base("2025")

VARIANCE_CONTRIBUTION_SQL = _B25 + f""",
p AS (SELECT region_id, sum(budget) AS budget FROM rev_plan GROUP BY region_id),
a AS (SELECT region_id, sum(actual) AS actual FROM rev_act GROUP BY region_id),
j AS (SELECT region_name, budget, CAST(actual - budget AS {S.M}) AS variance
      FROM p JOIN a USING (region_id) JOIN dim_region USING (region_id))
SELECT region_name, variance, {S.pct('variance', 'sum(budget) OVER ()')} AS points_of_total,
       {S.dratio('variance', 'sum(abs(variance)) OVER ()')} AS share_of_gross FROM j"""

YEAR_END_OUTLOOK_SQL = _B25 + f""",
u AS (SELECT region_id, CASE WHEN month <= 9 THEN net_revenue END AS atd, NULL::{S.M} AS rest,
             NULL::{S.M} AS fu FROM cur WHERE year = 2025
      UNION ALL SELECT region_id, NULL, CASE WHEN month > 9 THEN budgeted_revenue END, budgeted_revenue
      FROM budget_revenue WHERE year = 2025),
a AS (SELECT region_id, CAST(coalesce(sum(atd), 0) AS {S.M}) AS atd, CAST(coalesce(sum(rest), 0) AS {S.M}) AS rest,
             CAST(coalesce(sum(fu), 0) AS {S.M}) AS fu FROM u GROUP BY region_id)
SELECT region_name, atd AS actual_to_date, rest AS remaining_plan, CAST(atd + rest AS {S.M}) AS outlook,
       fu AS full_year_plan, {S.pct('atd + rest - fu', 'fu')} AS outlook_pct
FROM a JOIN dim_region USING (region_id)"""

SALES_MARGIN_GROWTH_SQL = _B + f""",
m AS (SELECT year, month, year * 12 + month AS p, CAST(sum(net_revenue) AS {S.M}) AS revenue,
             CAST(sum(gross_profit) AS {S.M}) AS gross_profit FROM cur GROUP BY year, month)
SELECT m.year, m.month, m.revenue, m.gross_profit, {S.pct('m.gross_profit', 'm.revenue')} AS gross_margin_pct,
       {S.pct('m.revenue - a.revenue', 'a.revenue')} AS mom_pct,
       {S.pct('m.revenue - b.revenue', 'b.revenue')} AS yoy_pct
FROM m LEFT JOIN m a ON a.p = m.p - 1 LEFT JOIN m b ON b.p = m.p - 12 ORDER BY m.year, m.month"""

OPEX_YEAR_END_OUTLOOK_SQL = _B25 + f""",
u AS (SELECT department_id, CASE WHEN month <= 9 THEN actual_amount END AS atd, NULL::{S.M} AS rest,
             NULL::{S.M} AS fu FROM post WHERE year = 2025 AND month BETWEEN 1 AND 12
      UNION ALL SELECT department_id, NULL, CASE WHEN month > 9 THEN budgeted_amount END, budgeted_amount
      FROM budget_opex WHERE year = 2025 AND month BETWEEN 1 AND 12),
a AS (SELECT department_id, CAST(coalesce(sum(atd), 0) AS {S.M}) AS atd, CAST(coalesce(sum(rest), 0) AS {S.M}) AS rest,
             CAST(coalesce(sum(fu), 0) AS {S.M}) AS fu FROM u GROUP BY department_id)
SELECT department_name, cost_center, atd AS actual_to_date, rest AS remaining_plan,
       CAST(atd + rest AS {S.M}) AS outlook, fu AS full_year_plan, {S.pct('atd + rest - fu', 'fu')} AS outlook_pct
FROM a JOIN dim_department USING (department_id)"""
