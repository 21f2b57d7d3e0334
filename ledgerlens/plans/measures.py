"""Plan-versus-actual revenue measures for every combination of report filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.cube import DIMENSIONS, MeasuresCube, with_measures
from ledgerlens.plans import duckdb_sql as S
from ledgerlens.sources.star import star_scan
from ledgerlens.sources.workspace import run_dir


def measures_cube(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the measures of every territory, channel, product and month, alone and together; NULL means all."""
    cube = MeasuresCube.build(star_scan(spark, root), path or run_dir(spark, "measures_cube"))
    rows = with_measures(cube.rows())
    return rows.select("year", *DIMENSIONS, "budget", "actual", "variance", "ratio", "flag")


MEASURES_CUBE_SQL = S.base("2024, 2025") + f""",
u AS (
  SELECT year, region_id, channel_id, product_id, month, net_revenue AS a, NULL::{S.M} AS b, g FROM (
    SELECT year, region_id, channel_id, product_id, month, sum(net_revenue) AS net_revenue,
           grouping(region_id, channel_id, product_id, month) AS g
    FROM cur GROUP BY year, CUBE (region_id, channel_id, product_id, month))
  UNION ALL
  SELECT year, region_id, NULL, NULL, month, NULL, sum(budgeted_revenue), 6 + 8 * grouping(region_id) + grouping(month)
  FROM budget_revenue GROUP BY year, CUBE (region_id, month)
  UNION ALL
  SELECT year, region_id, channel_id, NULL, month, NULL, sum(budgeted_revenue), 2 + 8 * grouping(region_id) + grouping(month)
  FROM budget_channel GROUP BY year, channel_id, CUBE (region_id, month)
  UNION ALL
  SELECT year, region_id, NULL, product_id, month, NULL, sum(planned_quantity * planned_price), 4 + 8 * grouping(region_id) + grouping(month)
  FROM budget_product GROUP BY year, product_id, CUBE (region_id, month)),
s AS (SELECT year, region_id, channel_id, product_id, month, g, CAST(coalesce(sum(a), 0) AS {S.M}) AS actual,
             CASE WHEN g & 6 <> 0 THEN CAST(coalesce(sum(b), 0) AS {S.M}) END AS budget
      FROM u GROUP BY year, region_id, channel_id, product_id, month, g)
SELECT year, region_id, channel_id, product_id, month, budget, actual, CAST(actual - budget AS {S.M}) AS variance,
       CASE WHEN budget IS NOT NULL THEN coalesce({S.dratio('actual - budget', 'budget')}, 0) END AS ratio,
       CASE WHEN budget IS NULL THEN NULL WHEN budget <> 0 AND abs(actual - budget) > 0.10 * abs(budget) THEN 'FLAG' ELSE '' END AS flag
FROM s"""
