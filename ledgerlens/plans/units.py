"""Reports by territory and department: measures per quarter, OpEx roll-up, annual colour scores.

Revenue and OpEx share the calendar but no other dimension, so each area keeps
its own sums here and no net figure is formed. All of them start from the
per-cell tables of plan and actuals, a few hundred rows whatever the size of the
facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import money as M
from ledgerlens.functions import rules as R
from ledgerlens.functions.calendar import quarter_of
from ledgerlens.operators.grid import ReportInputs, opex_grid, report_inputs
from ledgerlens.operators.scoring import relative_heat_score
from ledgerlens.operators.variance import sum_by, with_unrounded_variance
from ledgerlens.plans import duckdb_sql as S
from ledgerlens.plans.grids import annual_from_monthly, opex_annual_from_monthly
from ledgerlens.sources.star import star_scan


def measures_by_unit_from(inputs: ReportInputs) -> DataFrame:
    """Plan, actual, variance and flag of each unit per quarter, and for the year (quarter NULL).

    A quarter has a row if either side has one; the missing side is 0.
    """
    nothing = F.lit(None).cast("decimal(18,2)")

    def side(cells: DataFrame, area: str, unit_id: str, budget: Column, actual: Column) -> DataFrame:
        return cells.select(F.lit(area).alias("area"), F.col(unit_id).alias("unit_id"), "month",
                            budget.alias("budget"), actual.alias("actual"))

    budget, actual = F.col("budget"), F.col("actual")
    cells = (side(inputs.rev_plan, "Revenue", "region_id", budget, nothing)
             .unionByName(side(inputs.rev_actual, "Revenue", "region_id", nothing, actual))
             .unionByName(side(inputs.opex_plan, "OpEx", "department_id", budget, nothing))
             .unionByName(side(inputs.opex_actual, "OpEx", "department_id", nothing, actual))
             .filter(F.col("month").between(1, 12)))
    periods = F.explode(F.array(quarter_of("month").cast("int"), F.lit(None).cast("int"))).alias("quarter")
    sums = sum_by(cells.select("area", "unit_id", periods, "budget", "actual"), ["area", "unit_id", "quarter"])
    names = (inputs.regions.select(F.lit("Revenue").alias("area"), F.col("region_id").alias("unit_id"),
                                   F.col("region_name").alias("unit"))
             .unionByName(inputs.departments.select(F.lit("OpEx").alias("area"), F.col("department_id").alias("unit_id"),
                                                    F.col("department_name").alias("unit"))))
    zero = M.zero_money()
    rows = (sums.join(names, ["area", "unit_id"], "left")
            .withColumns({"budget": F.coalesce("budget", zero), "actual": F.coalesce("actual", zero)}))
    v, b = F.col("actual") - F.col("budget"), F.col("budget")
    flag = F.when(F.col("area") == "Revenue", R.MEASURE_REVENUE.label(v, b)).otherwise(R.MEASURE_OPEX.label(v, b))
    return rows.select("area", "unit_id", "unit", "quarter", "budget", "actual", M.money(v).alias("variance"),
                       F.coalesce(M.change_ratio(v, "budget"), F.lit(0.0)).alias("ratio"), flag.alias("flag"))


def measures_by_unit(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Measures of every territory and department, for the year and for each of its quarters."""
    return measures_by_unit_from(report_inputs(star_scan(spark, root), [year]))


def opex_variance_rollup_from(grid: DataFrame) -> DataFrame:
    """Company, department and cell rows of an OpEx grid; percent and flag come from each level's own sums."""
    no_id, no_name, no_month = (F.lit(None).cast(t) for t in ("bigint", "string", "int"))

    def level(name: str, *labels: Column) -> Column:
        return F.struct(F.lit(name).alias("level"), *(c.alias(n) for c, n in zip(
            labels, ("department_id", "department_name", "month"), strict=True)))

    unit, name, month = F.col("department_id"), F.col("department_name"), F.col("month")
    levels = F.inline(F.array(level("company", no_id, no_name, no_month), level("department", unit, name, no_month),
                              level("cell", unit, name, month)))
    keys = ["level", "department_id", "department_name", "month"]
    sums = sum_by(grid.select(levels, "budget", "actual"), keys)
    return with_unrounded_variance(sums).select(
        *keys, "budget", "actual", "variance", "variance_pct", R.GRID_OPEX.label("variance", "budget").alias("flag"))


def opex_variance_rollup(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """OpEx variance at company, department and department-month level."""
    return opex_variance_rollup_from(opex_grid(report_inputs(star_scan(spark, root), [year])))


def annual_heat_scores(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Place each unit's full-year variance between the extremes of its area's annual table; -1 is worst."""
    revenue = annual_from_monthly(spark, root, year).select(
        F.lit("Revenue").alias("area"), F.col("region_name").alias("unit"), "ratio")
    opex = opex_annual_from_monthly(spark, root, year).select(
        F.lit("OpEx").alias("area"), F.col("department_name").alias("unit"), "ratio")
    is_cost = F.col("area") == "OpEx"
    return relative_heat_score(revenue.unionByName(opex), "area", "ratio", zero_mid=is_cost, reverse=is_cost).select(
        "area", "unit", "ratio", "score")


_B = S.base("2025")

MEASURES_BY_UNIT_SQL = _B + f""",
u AS (SELECT 'Revenue' AS area, region_id AS unit_id, month, budget AS b, NULL::{S.M} AS a FROM rev_plan
      UNION ALL SELECT 'Revenue', region_id, month, NULL, actual FROM rev_act
      UNION ALL SELECT 'OpEx', department_id, month, budget, NULL FROM opex_plan
      UNION ALL SELECT 'OpEx', department_id, month, NULL, actual FROM opex_act),
q AS (SELECT *, CAST((month + 2) // 3 AS INTEGER) AS quarter FROM u WHERE month BETWEEN 1 AND 12),
g AS (SELECT area, unit_id, quarter, CAST(coalesce(sum(b), 0) AS {S.M}) AS b, CAST(coalesce(sum(a), 0) AS {S.M}) AS a
      FROM q GROUP BY GROUPING SETS ((area, unit_id, quarter), (area, unit_id))),
n AS (SELECT 'Revenue' AS area, region_id AS unit_id, region_name AS unit FROM dim_region
      UNION ALL SELECT 'OpEx', department_id, department_name FROM dim_department)
SELECT area, unit_id, unit, quarter, b AS budget, a AS actual, CAST(a - b AS {S.M}) AS variance,
       coalesce({S.dratio('a - b', 'b')}, 0.0) AS ratio,
       CASE WHEN b = 0 THEN ''
            WHEN area = 'Revenue' THEN CASE WHEN abs(a - b) > 0.10 * abs(b) THEN 'FLAG' ELSE '' END
            WHEN (a - b) * sign(b) > 0.05 * abs(b) THEN 'OVERSPEND'
            WHEN (a - b) * sign(b) < -0.05 * abs(b) THEN 'UNDERSPEND' ELSE '' END AS flag
FROM g LEFT JOIN n USING (area, unit_id)"""

OPEX_VARIANCE_ROLLUP_SQL = _B + f""",
g AS (SELECT 'company' AS level, NULL::BIGINT AS department_id, NULL::VARCHAR AS department_name,
             NULL::INTEGER AS month, CAST(sum(budget) AS {S.M}) AS budget, CAST(sum(actual) AS {S.M}) AS actual
      FROM opex_grid
      UNION ALL
      SELECT 'department', department_id, department_name, NULL, CAST(sum(budget) AS {S.M}), CAST(sum(actual) AS {S.M})
      FROM opex_grid GROUP BY department_id, department_name
      UNION ALL
      SELECT 'cell', department_id, department_name, month, budget, actual FROM opex_grid)
SELECT *, CAST(actual - budget AS {S.M}) AS variance, {S.pct('actual - budget', 'budget')} AS variance_pct,
       CASE WHEN budget = 0 THEN '' WHEN actual - budget > 0.05 * budget THEN 'OVERSPEND'
            WHEN actual - budget < -0.05 * budget THEN 'UNDERSPEND' ELSE '' END AS flag
FROM g"""

ANNUAL_HEAT_SCORES_SQL = _B + f""",
c AS (SELECT 'Revenue' AS area, region_name AS unit, {S.plan_ratio('sum(actual)', 'sum(budget)')} AS ratio
      FROM rev_grid GROUP BY region_name
      UNION ALL
      SELECT 'OpEx', department_name, {S.plan_ratio('sum(actual)', 'sum(budget)')}
      FROM opex_grid GROUP BY department_name, cost_center),
st AS (SELECT area, min(ratio) AS lo, max(ratio) AS hi,
              CASE WHEN area = 'Revenue' THEN quantile_cont(ratio, 0.5) ELSE 0.0 END AS mid
       FROM c GROUP BY area),
s AS (SELECT c.*, CASE WHEN ratio < mid THEN (ratio - mid) / (mid - lo)
                       WHEN ratio > mid THEN (ratio - mid) / (hi - mid)
                       WHEN ratio IS NOT NULL THEN 0.0 END AS raw
      FROM c JOIN st USING (area))
SELECT area, unit, ratio, CASE WHEN area = 'Revenue' THEN raw ELSE -raw END AS score FROM s"""
