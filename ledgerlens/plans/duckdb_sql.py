"""Shared DuckDB SQL fragments for the independent SQL statements of the reports.

Each report module keeps, beside its Spark code, a SQL statement that states
the same result over views named like the tables. The tests run those with
DuckDB and compare. The fragments here restate the common definitions once:
current sales, distinct postings, per-cell plans and actuals, the labelled
grids, and exact rounding.
"""

from __future__ import annotations


def cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def pct1(v: str, b: str) -> str:
    """100*v/b rounded half away from zero to one decimal, exactly, as DOUBLE."""
    vc, bc = cents(v), cents(b)
    return (f"(CASE WHEN ({b}) = 0 THEN NULL ELSE CAST(sign({vc}) * sign({bc}) * "
            f"((2000 * abs({vc}) + abs({bc})) // (2 * abs({bc}))) AS DOUBLE) / 10 END)")


def pct0(v: str, b: str) -> str:
    """100*v/b rounded half away from zero to a whole number, as INTEGER."""
    vc, bc = cents(v), cents(b)
    return (f"(CASE WHEN ({b}) = 0 THEN NULL ELSE CAST(sign({vc}) * sign({bc}) * "
            f"((200 * abs({vc}) + abs({bc})) // (2 * abs({bc}))) AS INTEGER) END)")


def dollars(x: str) -> str:
    return f"CAST(round({x}, 0) AS BIGINT)"


def pct(v: str, b: str) -> str:
    """Unrounded 100*v/b as DOUBLE, NULL on a zero base."""
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE 100.0 * CAST({v} AS DOUBLE) / CAST({b} AS DOUBLE) END)"


def dratio(v: str, b: str) -> str:
    """v/b as DOUBLE, NULL on a zero base."""
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE CAST({v} AS DOUBLE) / CAST({b} AS DOUBLE) END)"


def plan_ratio(a: str, b: str) -> str:
    """a/b - 1 as DOUBLE, NULL on a zero base."""
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) - 1 END)"


M = "DECIMAL(18,2)"


def base(years: str) -> str:
    """WITH clause of the common definitions, for plan/sales years in ``years`` (e.g. '2025')."""
    return f"""
WITH cur AS (
  SELECT *, CAST(date_key // 10000 AS INTEGER) AS year,
         CAST((date_key // 100) % 100 AS INTEGER) AS month
  FROM fact_sales
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
),
post AS (
  SELECT * FROM actual_opex
  QUALIFY row_number() OVER (PARTITION BY actual_id ORDER BY actual_id) = 1
),
rev_plan AS (
  SELECT region_id, year, month, CAST(sum(budgeted_revenue) AS {M}) AS budget, count(*) AS plan_lines
  FROM budget_revenue WHERE year IN ({years}) GROUP BY region_id, year, month
),
rev_act AS (
  SELECT region_id, year, month, CAST(sum(net_revenue) AS {M}) AS actual, count(*) AS lines
  FROM cur WHERE year IN ({years}) GROUP BY region_id, year, month
),
rev_grid AS (
  SELECT p.region_id, r.region_name, p.year, p.month, p.budget,
         CAST(coalesce(a.actual, 0) AS {M}) AS actual
  FROM rev_plan p LEFT JOIN rev_act a
    ON a.region_id = p.region_id AND a.year = p.year AND a.month = p.month
  JOIN dim_region r ON r.region_id = p.region_id
),
opex_plan AS (
  SELECT department_id, year, month, CAST(sum(budgeted_amount) AS {M}) AS budget
  FROM budget_opex WHERE month BETWEEN 1 AND 12 AND year IN ({years})
  GROUP BY department_id, year, month
),
opex_act AS (
  SELECT department_id, year, month, CAST(sum(actual_amount) AS {M}) AS actual
  FROM post WHERE month BETWEEN 1 AND 12 AND year IN ({years})
  GROUP BY department_id, year, month
),
opex_grid AS (
  SELECT p.department_id, d.department_name, d.cost_center, p.year, p.month, p.budget, a.actual
  FROM opex_plan p JOIN opex_act a
    ON a.department_id = p.department_id AND a.year = p.year AND a.month = p.month
  JOIN dim_department d ON d.department_id = p.department_id
),
cells AS (
  SELECT 'Revenue' AS area, region_name AS unit, year, month, budget, actual FROM rev_grid
  UNION ALL
  SELECT 'OpEx' AS area, department_name AS unit, year, month, budget, actual FROM opex_grid
)"""
