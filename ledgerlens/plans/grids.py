"""Monthly grid reports: flags, KPIs, roll-ups, drill-downs, heatmaps and scores.

All of them start from the revenue grid (planned territory-months, missing
sales as 0) or the OpEx grid (department-months with both sides), a few
hundred rows whatever the size of the fact, so everything after the grid is
cheap; the fact itself is read once per report and reduced by partial
aggregation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import money as M
from ledgerlens.functions import rules as R
from ledgerlens.functions.calendar import quarter_of
from ledgerlens.operators.current import current_sales_in
from ledgerlens.operators.grid import (
    REVENUE_CELL, ReportInputs, align_plan_actual, opex_actual_cells, opex_grid, report_inputs,
    revenue_actual_cells, revenue_cells, revenue_grid, revenue_plan_cells, stacked_grids,
)
from ledgerlens.operators.scoring import fixed_heat_score, month_matrix, relative_heat_score
from ledgerlens.operators.variance import in_report_order, sum_by, variance, with_unrounded_variance
from ledgerlens.plans import duckdb_sql as S
from ledgerlens.sources.star import star_scan


def actuals_by_grain(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Current net revenue of one year per (region_id, month)."""
    cells = revenue_actual_cells(star_scan(spark, root).fact_sales, [year])
    return cells.select("region_id", "month", F.col("actual").alias("actual_revenue"))


def align_plan_actual_grid(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Every planned (region_id, month) of the year with its actual (0 when no sales)."""
    grid = revenue_cells(report_inputs(star_scan(spark, root), [year]), missing="zero")
    return grid.select("region_id", "month", "budget", "actual")


def revenue_grid_flags(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Each territory-month flagged when it misses plan by more than 10 % either way."""
    return revenue_grid_flags_from(report_inputs(star_scan(spark, root), [year]))


def revenue_grid_flags_from(inputs: ReportInputs) -> DataFrame:
    grid = revenue_grid(inputs)
    return grid.select(
        "region_name", "month", "budget", "actual", variance().alias("variance"),
        M.ratio_to_plan("actual", "budget").alias("ratio"),
        R.GRID_REVENUE.label(F.col("actual") - F.col("budget"), F.col("budget")).alias("exception"))


def opex_grid_flags(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Each department-month marked OVERSPEND / UNDERSPEND beyond ±5 %."""
    return opex_grid_flags_from(report_inputs(star_scan(spark, root), [year]))


def opex_grid_flags_from(inputs: ReportInputs) -> DataFrame:
    grid = opex_grid(inputs)
    return grid.select(
        "department_name", "month", "budget", "actual", variance().alias("variance"),
        M.ratio_to_plan("actual", "budget").alias("ratio"),
        R.GRID_OPEX.label(F.col("actual") - F.col("budget"), F.col("budget")).alias("exception"))


def kpi_summary_from(rev_flags: DataFrame, opex_flags: DataFrame) -> DataFrame:
    """One row of headline KPIs from the two flagged grids, in a single aggregation."""
    both = (rev_flags.select(F.lit(True).alias("rev"), "budget", "actual", "exception")
            .unionByName(opex_flags.select(F.lit(False).alias("rev"), "budget", "actual", "exception")))
    rev, opx = F.col("rev"), ~F.col("rev")
    sums = both.agg(
        M.money(F.sum(F.when(rev, F.col("budget")))).alias("rb"),
        M.money(F.sum(F.when(rev, F.col("actual")))).alias("ra"),
        M.money(F.sum(F.when(opx, F.col("budget")))).alias("ob"),
        M.money(F.sum(F.when(opx, F.col("actual")))).alias("oa"),
        F.count_if(F.col("exception") != "").alias("flagged_cells"),
        F.count(F.lit(1)).alias("total_cells"))
    zero = M.zero_money()
    rb, ra = F.coalesce("rb", zero), F.coalesce("ra", zero)
    ob, oa = F.coalesce("ob", zero), F.coalesce("oa", zero)
    return sums.select(
        M.money(ra - rb).alias("revenue_variance"),
        M.pct(ra - rb, rb).alias("revenue_variance_pct"),
        M.money(ob - oa).alias("opex_variance_favorable"),
        M.pct(oa - ob, ob).alias("opex_variance_pct"),
        "flagged_cells", "total_cells")


def kpi_summary(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Headline KPIs: revenue and OpEx variance in money and percent, flagged and total cells."""
    inputs = report_inputs(star_scan(spark, root), [year])
    return kpi_summary_from(revenue_grid_flags_from(inputs), opex_grid_flags_from(inputs))


def annual_from_monthly(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Full-year territory rows rolled up from the monthly grid (unplanned months excluded)."""
    yearly = sum_by(revenue_grid(report_inputs(star_scan(spark, root), [year])), ["region_name"])
    return yearly.withColumn("ratio", M.ratio_to_plan("actual", "budget"))


def opex_annual_from_monthly(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Full-year department rows rolled up from the monthly OpEx grid, with cost centre."""
    grid = opex_grid(report_inputs(star_scan(spark, root), [year]))
    yearly = sum_by(grid, ["department_name", "cost_center"])
    return yearly.withColumn("ratio", M.ratio_to_plan("actual", "budget"))


def top_exceptions_from(cells: DataFrame, k: int = 10) -> DataFrame:
    """The k cells with the largest |ratio|, ranked; a top-k report, so the limit is the feature."""
    v = F.col("actual") - F.col("budget")
    scored = (cells.filter(F.col("budget") != 0)
              .withColumn("_mag", M.severity(v, "budget")))
    order = [F.col("_mag").desc(), F.col("area"), F.col("unit"), F.col("month")]
    top = scored.orderBy(*order).limit(k)
    unfavourable = (((F.col("area") == "Revenue") & (F.col("actual") < F.col("budget")))
                    | ((F.col("area") == "OpEx") & (F.col("actual") > F.col("budget"))))
    ranked = top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "area", "unit", "month",
        M.pct_tenths(v, "budget").alias("variance_pct"),
        (~unfavourable).alias("favorable"))
    return in_report_order(ranked, "rank")


def top_exceptions(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """The ten largest monthly variances across territories and departments, no threshold."""
    return top_exceptions_from(stacked_grids(report_inputs(star_scan(spark, root), [year])))


def variance_heatmap(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Territory x month matrix of whole-number variance percent; absent cells NULL."""
    return variance_heatmap_from(report_inputs(star_scan(spark, root), [year]))


def variance_heatmap_from(inputs: ReportInputs) -> DataFrame:
    grid = revenue_grid(inputs)
    cells = grid.select("region_name", "month",
                        M.pct_whole(F.col("actual") - F.col("budget"), "budget").alias("pct"))
    return month_matrix(cells, "region_name", "pct")


def opex_variance_heatmap(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Department x month matrix of whole-number OpEx variance percent (positive = overspend)."""
    return opex_variance_heatmap_from(report_inputs(star_scan(spark, root), [year]))


def opex_variance_heatmap_from(inputs: ReportInputs) -> DataFrame:
    grid = opex_grid(inputs)
    cells = grid.select("department_name", "month",
                        M.pct_whole(F.col("actual") - F.col("budget"), "budget").alias("pct"))
    return month_matrix(cells, "department_name", "pct")


def heat_score_fixed_from(cells: DataFrame) -> DataFrame:
    is_rev = F.col("area") == "Revenue"
    base = cells.select("area", "unit", "month",
                        M.change_ratio(F.col("actual") - F.col("budget"), "budget").alias("ratio"))
    span = F.when(is_rev, F.lit(0.5)).otherwise(F.lit(0.3))
    return fixed_heat_score(base, "ratio", span, ~is_rev)


def heat_score_fixed(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Fixed-span colour score and RGB colour of every grid cell (reversed for costs)."""
    return heat_score_fixed_from(stacked_grids(report_inputs(star_scan(spark, root), [year])))


def heat_score_relative_from(cells: DataFrame) -> DataFrame:
    is_rev = F.col("area") == "Revenue"
    base = cells.select("area", "unit", "month", M.ratio_to_plan("actual", "budget").alias("ratio"))
    return relative_heat_score(base, "area", "ratio", zero_mid=~is_rev, reverse=~is_rev).select(
        "area", "unit", "month", "ratio", "score")


def heat_score_relative(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Data-driven colour score: revenue between min/median/max, costs around zero, reversed."""
    return heat_score_relative_from(stacked_grids(report_inputs(star_scan(spark, root), [year])))


def traffic_light(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Red / yellow / green per monthly cell, opposite polarity for revenue and costs."""
    cells = stacked_grids(report_inputs(star_scan(spark, root), [year]))
    v, b = F.col("actual") - F.col("budget"), F.col("budget")
    status = F.when(F.col("area") == "Revenue", R.LIGHT_REVENUE.label(v, b)).otherwise(R.LIGHT_OPEX.label(v, b))
    return cells.select("area", "unit", "month", M.change_ratio(v, "budget").alias("ratio"),
                        F.when(b != 0, status).alias("status"))


def measures_at_grain(spark: SparkSession, root: str, year: int = 2025, grain: str = "month") -> DataFrame:
    """The eleven revenue and OpEx measures per month (or for the whole company), each side summed on its own.

    Revenue and OpEx share only the calendar, so the net figure is offered
    only at ``grain="month"`` or ``grain="company"``. The four sums are
    stacked and aggregated once, instead of three outer joins.
    """
    if grain not in ("month", "company"):
        raise ValueError("net variance is meaningful only by month or for the company")
    star = star_scan(spark, root)
    cur = current_sales_in(star.fact_sales, [year], ["net_revenue"])
    plan_rev = star.budget_revenue.filter(F.col("year") == year)
    plan_opx = star.budget_opex.filter((F.col("year") == year) & F.col("month").between(1, 12))
    act_opx = opex_actual_cells(star.actual_opex, [year])
    nul = F.lit(None).cast("decimal(18,2)")
    stacked = (plan_rev.select("month", F.col("budgeted_revenue").alias("br"), nul.alias("ar"),
                               nul.alias("bo"), nul.alias("ao"))
               .unionByName(cur.select("month", nul.alias("br"), F.col("net_revenue").alias("ar"),
                                       nul.alias("bo"), nul.alias("ao")))
               .unionByName(plan_opx.select("month", nul.alias("br"), nul.alias("ar"),
                                            F.col("budgeted_amount").alias("bo"), nul.alias("ao")))
               .unionByName(act_opx.select("month", nul.alias("br"), nul.alias("ar"),
                                           nul.alias("bo"), F.col("actual").alias("ao"))))
    zero = M.zero_money()
    keys = ["month"] if grain == "month" else []
    monthly = stacked.groupBy(*keys).agg(
        *[F.coalesce(M.money(F.sum(c)), zero).alias(c) for c in ("br", "ar", "bo", "ao")])
    rv, ov = F.col("ar") - F.col("br"), F.col("ao") - F.col("bo")
    measures = monthly.select(
        *keys,
        F.col("br").alias("budget_revenue"), F.col("ar").alias("actual_revenue"),
        M.money(rv).alias("revenue_variance"),
        F.coalesce(M.change_ratio(rv, "br"), F.lit(0.0)).alias("revenue_variance_ratio"),
        R.MEASURE_REVENUE.label(rv, F.col("br")).alias("revenue_flag"),
        F.col("bo").alias("budget_opex"), F.col("ao").alias("actual_opex"),
        M.money(ov).alias("opex_variance"),
        F.coalesce(M.change_ratio(ov, "bo"), F.lit(0.0)).alias("opex_variance_ratio"),
        R.MEASURE_OPEX.label(ov, F.col("bo")).alias("opex_flag"),
        M.money(rv - ov).alias("net_variance"))
    return in_report_order(measures, *keys) if keys else measures


def rollup_levels(grid: DataFrame) -> DataFrame:
    """Company, region and cell rows of a revenue grid from one ROLLUP aggregation."""
    rolled = (grid.rollup("region_name", "month")
              .agg(M.money(F.sum("budget")).alias("budget"), M.money(F.sum("actual")).alias("actual"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "cell").when(F.col("_gid") == 1, "region")
             .otherwise("company"))
    return with_unrounded_variance(rolled.withColumn("level", level)).select(
        "level", "region_name", "month", "budget", "actual", "variance", "variance_pct")


def variance_rollup(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Revenue variance at company, territory and territory-month level, percent recomputed per level."""
    return rollup_levels(revenue_grid(report_inputs(star_scan(spark, root), [year])))


# Grain-dependent thresholds: tight for totals, wide for single cells.
GRAIN_THRESHOLDS = {"company": Decimal("0.10"), "region": Decimal("0.10"), "cell": Decimal("0.25")}


def grain_aware_flags(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Revenue flags whose threshold depends on the level of aggregation."""
    levels = rollup_levels(revenue_grid(report_inputs(star_scan(spark, root), [year])))
    threshold = F.lit(None).cast("decimal(4,2)")
    for name, t in GRAIN_THRESHOLDS.items():
        threshold = F.when(F.col("level") == name, F.lit(t)).otherwise(threshold)
    v, b = F.col("variance"), F.col("budget")
    flagged = (b != 0) & (F.abs(v) > threshold * F.abs(b))
    return levels.select("level", "region_name", "month", "variance_pct",
                         threshold.cast("double").alias("threshold"),
                         F.when(flagged, "FLAG").otherwise("").alias("flag"))


def drill_through(spark: SparkSession, root: str, year: int = 2025,
                  region_name: str = "Northern Plains") -> DataFrame:
    """One territory's monthly plan-versus-actual rows, selected by exact name."""
    star = star_scan(spark, root)
    chosen = star.dim_region.filter(F.col("region_name") == region_name).select("region_id")
    plan = revenue_plan_cells(star.budget_revenue, [year]).drop("plan_lines").join(chosen, "region_id", "left_semi")
    cur = current_sales_in(star.fact_sales, [year], ["region_id", "net_revenue"]).join(
        chosen, "region_id", "left_semi")
    actual = cur.groupBy(*REVENUE_CELL).agg(M.money(F.sum("net_revenue")).alias("actual"))
    grid = align_plan_actual(plan, actual, REVENUE_CELL, "zero")
    return with_unrounded_variance(grid).select("month", "budget", "actual", "variance", "variance_pct")


def opex_drill_through(spark: SparkSession, root: str, year: int = 2025,
                       department_name: str = "Corporate Services") -> DataFrame:
    """One department's monthly plan-versus-actual rows, selected by exact name."""
    grid = opex_grid(report_inputs(star_scan(spark, root), [year]))
    grid = grid.filter(F.col("department_name") == department_name)
    return with_unrounded_variance(grid).select("month", "budget", "actual", "variance", "variance_pct")


def monthly_trend(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Company revenue plan and actual per month (all territories); a missing side is 0."""
    star = star_scan(spark, root)
    plan = revenue_plan_cells(star.budget_revenue, [year]).drop("plan_lines")
    actual = revenue_actual_cells(star.fact_sales, [year]).drop("lines")
    both = align_plan_actual(sum_by(plan, ["month"], ["budget"]), sum_by(actual, ["month"], ["actual"]),
                             ["month"], "outer")
    return in_report_order(both.select("month", "budget", "actual"), "month")


def quarterly_variance(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Revenue plan versus actual per territory and quarter."""
    grid = revenue_grid(report_inputs(star_scan(spark, root), [year]))
    grid = grid.withColumn("quarter", quarter_of("month"))
    return with_unrounded_variance(sum_by(grid, ["region_name", "quarter"])).select(
        "region_name", "quarter", "budget", "actual", "variance", "variance_pct")


_B = S.base("2025")
_V = "(actual - budget)"

ACTUALS_BY_GRAIN_SQL = _B + """
SELECT region_id, month, actual AS actual_revenue FROM rev_act"""

ALIGN_PLAN_ACTUAL_GRID_SQL = _B + f"""
SELECT p.region_id, p.month, p.budget, CAST(coalesce(a.actual, 0) AS {S.M}) AS actual
FROM rev_plan p LEFT JOIN rev_act a USING (region_id, year, month)"""

REVENUE_GRID_FLAGS_SQL = _B + f"""
SELECT region_name, month, budget, actual, CAST(actual - budget AS {S.M}) AS variance,
       {S.plan_ratio('actual', 'budget')} AS ratio,
       CASE WHEN budget <> 0 AND abs(actual - budget) > 0.10 * abs(budget) THEN 'FLAG' ELSE '' END AS exception
FROM rev_grid"""

OPEX_GRID_FLAGS_SQL = _B + f"""
SELECT department_name, month, budget, actual, CAST(actual - budget AS {S.M}) AS variance,
       {S.plan_ratio('actual', 'budget')} AS ratio,
       CASE WHEN budget = 0 THEN '' WHEN actual - budget > 0.05 * budget THEN 'OVERSPEND'
            WHEN actual - budget < -0.05 * budget THEN 'UNDERSPEND' ELSE '' END AS exception
FROM opex_grid"""

KPI_SUMMARY_SQL = _B + f""",
r AS (SELECT sum(budget) AS rb, sum(actual) AS ra,
             count_if(budget <> 0 AND abs(actual - budget) > 0.10 * abs(budget)) AS rf, count(*) AS rn
      FROM rev_grid),
o AS (SELECT sum(budget) AS ob, sum(actual) AS oa,
             count_if(actual - budget > 0.05 * budget OR actual - budget < -0.05 * budget) AS "of",
             count(*) AS n
      FROM opex_grid)
SELECT CAST(ra - rb AS {S.M}) AS revenue_variance, {S.pct('ra - rb', 'rb')} AS revenue_variance_pct,
       CAST(ob - oa AS {S.M}) AS opex_variance_favorable, {S.pct('oa - ob', 'ob')} AS opex_variance_pct,
       CAST(rf + "of" AS BIGINT) AS flagged_cells, CAST(rn + n AS BIGINT) AS total_cells
FROM r, o"""

ANNUAL_FROM_MONTHLY_SQL = _B + f"""
SELECT region_name, CAST(sum(budget) AS {S.M}) AS budget, CAST(sum(actual) AS {S.M}) AS actual,
       {S.plan_ratio('sum(actual)', 'sum(budget)')} AS ratio
FROM rev_grid GROUP BY region_name"""

OPEX_ANNUAL_FROM_MONTHLY_SQL = _B + f"""
SELECT department_name, cost_center, CAST(sum(budget) AS {S.M}) AS budget,
       CAST(sum(actual) AS {S.M}) AS actual, {S.plan_ratio('sum(actual)', 'sum(budget)')} AS ratio
FROM opex_grid GROUP BY department_name, cost_center"""

TOP_EXCEPTIONS_SQL = _B + f""",
s AS (SELECT *, abs(CAST((actual - budget) * 100 AS DOUBLE) / CAST(budget * 100 AS DOUBLE)) AS mag
      FROM cells WHERE budget <> 0)
SELECT CAST(row_number() OVER (ORDER BY mag DESC, area, unit, month) AS INTEGER) AS rank,
       area, unit, month, {S.pct1(_V, 'budget')} AS variance_pct,
       NOT ((area = 'Revenue' AND actual < budget) OR (area = 'OpEx' AND actual > budget)) AS favorable
FROM s ORDER BY mag DESC, area, unit, month LIMIT 10"""

_MONTHS = ", ".join(f"max(CASE WHEN month = {i} THEN p END) AS {n}" for i, n in enumerate(
    ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"], start=1))

VARIANCE_HEATMAP_SQL = _B + f""",
c AS (SELECT region_name, month, {S.pct0(_V, 'budget')} AS p FROM rev_grid)
SELECT region_name, {_MONTHS} FROM c GROUP BY region_name"""

OPEX_VARIANCE_HEATMAP_SQL = _B + f""",
c AS (SELECT department_name, month, {S.pct0(_V, 'budget')} AS p FROM opex_grid)
SELECT department_name, {_MONTHS} FROM c GROUP BY department_name"""


def _rgb(s: str) -> str:
    lo, mi, hi = (248, 105, 107), (255, 235, 132), (99, 190, 123)
    parts = []
    for name, a, m, h in zip("rgb", lo, mi, hi):
        parts.append(f"CAST(floor(CASE WHEN {s} < 0 THEN {a}.0 + {m - a}.0 * ({s} + 1) "
                     f"ELSE {m}.0 + {h - m}.0 * {s} END + 0.5) AS INTEGER) AS {name}")
    return ", ".join(parts)


HEAT_SCORE_FIXED_SQL = _B + f""",
c AS (SELECT area, unit, month, {S.dratio(_V, 'budget')} AS ratio FROM cells),
s AS (SELECT *, CASE WHEN ratio IS NULL THEN NULL
                     WHEN area = 'Revenue' THEN least(greatest(ratio / 0.5, -1.0), 1.0)
                     ELSE -least(greatest(ratio / 0.3, -1.0), 1.0) END AS score FROM c)
SELECT area, unit, month, ratio, score, {_rgb('score')} FROM s"""

HEAT_SCORE_RELATIVE_SQL = _B + f""",
c AS (SELECT area, unit, month, {S.plan_ratio('actual', 'budget')} AS ratio FROM cells),
st AS (SELECT area, min(ratio) AS lo, max(ratio) AS hi,
              CASE WHEN area = 'Revenue' THEN quantile_cont(ratio, 0.5) ELSE 0.0 END AS mid
       FROM c GROUP BY area),
s AS (SELECT c.*, CASE WHEN ratio < mid THEN (ratio - mid) / (mid - lo)
                       WHEN ratio > mid THEN (ratio - mid) / (hi - mid)
                       WHEN ratio IS NOT NULL THEN 0.0 END AS raw
      FROM c JOIN st USING (area))
SELECT area, unit, month, ratio, CASE WHEN area = 'Revenue' THEN raw ELSE -raw END AS score FROM s"""

TRAFFIC_LIGHT_SQL = _B + f"""
SELECT area, unit, month, {S.dratio(_V, 'budget')} AS ratio,
       CASE WHEN budget = 0 THEN NULL
            WHEN area = 'Revenue' THEN CASE WHEN actual - budget < -0.10 * budget THEN 'red'
                                            WHEN actual - budget > 0.10 * budget THEN 'green' ELSE 'yellow' END
            ELSE CASE WHEN actual - budget > 0.05 * budget THEN 'red'
                      WHEN actual - budget < -0.05 * budget THEN 'green' ELSE 'yellow' END END AS status
FROM cells"""

MEASURES_AT_GRAIN_SQL = _B + f""",
u AS (SELECT month, budgeted_revenue AS br, NULL::{S.M} AS ar, NULL::{S.M} AS bo, NULL::{S.M} AS ao
      FROM budget_revenue WHERE year = 2025
      UNION ALL SELECT month, NULL, net_revenue, NULL, NULL FROM cur WHERE year = 2025
      UNION ALL SELECT month, NULL, NULL, budget, NULL FROM opex_plan
      UNION ALL SELECT month, NULL, NULL, NULL, actual FROM opex_act),
m AS (SELECT month, CAST(coalesce(sum(br), 0) AS {S.M}) AS br, CAST(coalesce(sum(ar), 0) AS {S.M}) AS ar,
             CAST(coalesce(sum(bo), 0) AS {S.M}) AS bo, CAST(coalesce(sum(ao), 0) AS {S.M}) AS ao
      FROM u GROUP BY month)
SELECT month, br AS budget_revenue, ar AS actual_revenue, CAST(ar - br AS {S.M}) AS revenue_variance,
       coalesce({S.dratio('ar - br', 'br')}, 0.0) AS revenue_variance_ratio,
       CASE WHEN br <> 0 AND abs(ar - br) > 0.10 * abs(br) THEN 'FLAG' ELSE '' END AS revenue_flag,
       bo AS budget_opex, ao AS actual_opex, CAST(ao - bo AS {S.M}) AS opex_variance,
       coalesce({S.dratio('ao - bo', 'bo')}, 0.0) AS opex_variance_ratio,
       CASE WHEN (bo > 0 AND ao - bo > 0.05 * bo) OR (bo < 0 AND ao - bo < 0.05 * bo) THEN 'OVERSPEND'
            WHEN (bo > 0 AND ao - bo < -0.05 * bo) OR (bo < 0 AND ao - bo > -0.05 * bo) THEN 'UNDERSPEND'
            ELSE '' END AS opex_flag,
       CAST((ar - br) - (ao - bo) AS {S.M}) AS net_variance
FROM m ORDER BY month"""

_LEVELS = f""",
lv AS (
  SELECT 'company' AS level, NULL::VARCHAR AS region_name, NULL::INTEGER AS month,
         CAST(sum(budget) AS {S.M}) AS budget, CAST(sum(actual) AS {S.M}) AS actual FROM rev_grid
  UNION ALL
  SELECT 'region', region_name, NULL, CAST(sum(budget) AS {S.M}), CAST(sum(actual) AS {S.M})
  FROM rev_grid GROUP BY region_name
  UNION ALL
  SELECT 'cell', region_name, month, budget, actual FROM rev_grid)"""

VARIANCE_ROLLUP_SQL = _B + _LEVELS + f"""
SELECT level, region_name, month, budget, actual, CAST(actual - budget AS {S.M}) AS variance,
       {S.pct(_V, 'budget')} AS variance_pct
FROM lv"""

GRAIN_AWARE_FLAGS_SQL = _B + _LEVELS + f""",
t AS (SELECT *, CASE WHEN level = 'cell' THEN 0.25 ELSE 0.10 END AS th FROM lv)
SELECT level, region_name, month, {S.pct(_V, 'budget')} AS variance_pct, CAST(th AS DOUBLE) AS threshold,
       CASE WHEN budget <> 0 AND abs(actual - budget) > th * abs(budget) THEN 'FLAG' ELSE '' END AS flag
FROM t"""

DRILL_THROUGH_SQL = _B + f"""
SELECT month, budget, actual, CAST(actual - budget AS {S.M}) AS variance, {S.pct(_V, 'budget')} AS variance_pct
FROM rev_grid WHERE region_name = 'Northern Plains'"""

OPEX_DRILL_THROUGH_SQL = _B + f"""
SELECT month, budget, actual, CAST(actual - budget AS {S.M}) AS variance, {S.pct(_V, 'budget')} AS variance_pct
FROM opex_grid WHERE department_name = 'Corporate Services'"""

MONTHLY_TREND_SQL = _B + f""",
p AS (SELECT month, sum(budget) AS b FROM rev_plan GROUP BY month),
a AS (SELECT month, sum(actual) AS a FROM rev_act GROUP BY month)
SELECT month, CAST(coalesce(b, 0) AS {S.M}) AS budget, CAST(coalesce(a, 0) AS {S.M}) AS actual
FROM p FULL OUTER JOIN a USING (month) ORDER BY month"""

QUARTERLY_VARIANCE_SQL = _B + f""",
q AS (SELECT region_name, CAST((month + 2) // 3 AS INTEGER) AS quarter,
             CAST(sum(budget) AS {S.M}) AS budget, CAST(sum(actual) AS {S.M}) AS actual
      FROM rev_grid GROUP BY ALL)
SELECT region_name, quarter, budget, actual, CAST(actual - budget AS {S.M}) AS variance,
       {S.pct(_V, 'budget')} AS variance_pct FROM q"""
