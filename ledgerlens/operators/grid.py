"""Plan-versus-actual grids: both sides aggregated to one grain, then paired.

Joining plan lines to transaction lines directly multiplies every plan line by
the number of sales in its cell. Here each side is summed to the common grain
first (partial aggregation shrinks the fact to cells before any shuffle) and
only the small per-cell results are joined, one to one.

A grid is ``(keys..., budget, actual)``, unique on its keys and unrounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import money, zero_money
from ledgerlens.operators.current import current_sales_in, distinct_postings
from ledgerlens.sources.star import Star

REVENUE_CELL = ("region_id", "year", "month")
OPEX_CELL = ("department_id", "year", "month")


def _years(df: DataFrame, years: Sequence[int] | None) -> DataFrame:
    return df if years is None else df.filter(F.col("year").isin(list(years)))


def revenue_plan_cells(budget_revenue: DataFrame, years: Sequence[int] | None) -> DataFrame:
    """(region_id, year, month, budget, plan_lines): plan lines summed per cell."""
    return (_years(budget_revenue, years)
            .groupBy(*REVENUE_CELL)
            .agg(money(F.sum("budgeted_revenue")).alias("budget"),
                 F.count(F.lit(1)).alias("plan_lines")))


def revenue_actual_cells(fact_sales: DataFrame, years: Sequence[int] | None) -> DataFrame:
    """(region_id, year, month, actual, lines): current net revenue per cell."""
    return actual_cells_of_current(current_sales_in(fact_sales, years, ["region_id", "net_revenue"]))


def actual_cells_of_current(current: DataFrame) -> DataFrame:
    """Sum lines that are already current (one row per transaction, with year and month) to cells."""
    return (current.groupBy(*REVENUE_CELL)
            .agg(money(F.sum("net_revenue")).alias("actual"),
                 F.count(F.lit(1)).alias("lines")))


def opex_plan_cells(budget_opex: DataFrame, years: Sequence[int] | None, calendar: bool = True) -> DataFrame:
    """(department_id, year, month, budget): OpEx plan lines per cell, months 1-12 unless ``calendar`` is off."""
    plan = _years(budget_opex, years)
    plan = plan.filter(F.col("month").between(1, 12)) if calendar else plan
    return plan.groupBy(*OPEX_CELL).agg(money(F.sum("budgeted_amount")).alias("budget"))


def opex_actual_cells(actual_opex: DataFrame, years: Sequence[int] | None) -> DataFrame:
    """(department_id, year, month, actual): postings once per actual_id, months 1-12.

    Rows sharing an actual_id are exact copies, so the year and month filters
    commute with the de-duplication and are applied first, at the scan.
    """
    post = _years(actual_opex, years).filter(F.col("month").between(1, 12))
    return (distinct_postings(post)
            .groupBy(*OPEX_CELL).agg(money(F.sum("actual_amount")).alias("actual")))


def align_plan_actual(plan: DataFrame, actual: DataFrame, keys: Sequence[str],
                      missing: str = "zero") -> DataFrame:
    """Pair per-cell plan and actual one to one.

    ``missing="zero"``: every plan cell, actual 0 where there are no sales.
    ``missing="drop"``: only cells with both sides.
    ``missing="outer"``: every cell of either side, a missing side 0.
    Both inputs must already be unique on ``keys``.
    """
    keys = list(keys)
    how = {"zero": "left", "drop": "inner", "outer": "full_outer"}[missing]
    grid = plan.join(actual, keys, how)
    if missing in ("zero", "outer"):
        grid = grid.withColumn("actual", F.coalesce(F.col("actual"), zero_money()))
    if missing == "outer":
        grid = grid.withColumn("budget", F.coalesce(F.col("budget"), zero_money()))
    return grid


@dataclass
class ReportInputs:
    """The four per-cell tables every variance report is computed from, plus labels.

    ``rev_plan``: region_id, year, month, budget, plan_lines.
    ``rev_actual``: region_id, year, month, actual, lines (current sales).
    ``opex_plan``: department_id, year, month, budget.
    ``opex_actual``: department_id, year, month, actual (distinct postings).
    All four are small (one row per unit-month) whatever the size of the
    facts, so several reports can share them after one reduction.
    """

    rev_plan: DataFrame
    rev_actual: DataFrame
    opex_plan: DataFrame
    opex_actual: DataFrame
    regions: DataFrame
    departments: DataFrame

    def materialized(self, path: str) -> "ReportInputs":
        """Write the four cell tables under ``path`` (which must not exist yet) and read them back.

        Several reports then share one consistent, reduced copy, each cell
        table computed once, and the lineage back to the facts is cut. The
        path should be in a folder every executor can reach (see
        ``ledgerlens.sources.workspace``).
        """
        spark = self.rev_plan.sparkSession

        def write(name: str) -> tuple[str, DataFrame]:
            df = getattr(self, name)
            df.write.parquet(f"{path}/{name}")
            return name, spark.read.schema(df.schema).parquet(f"{path}/{name}")

        names = ("rev_plan", "rev_actual", "opex_plan", "opex_actual")
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            out = dict(pool.map(write, names))
        return replace(self, **out)


def report_inputs(star: Star, years: Sequence[int] | None, current: DataFrame | None = None) -> ReportInputs:
    """Reduce the star to per-cell plans and actuals for ``years``.

    ``current`` may name a stored table of current lines (see
    ``ledgerlens.sources.snapshot``), partitioned by year: the year filter
    then prunes partitions and no de-duplication shuffle is needed.
    """
    if current is None:
        rev_actual = revenue_actual_cells(star.fact_sales, years)
    else:
        picked = current if years is None else current.filter(F.col("year").isin(list(years)))
        rev_actual = actual_cells_of_current(picked)
    return ReportInputs(
        rev_plan=revenue_plan_cells(star.budget_revenue, years),
        rev_actual=rev_actual,
        opex_plan=opex_plan_cells(star.budget_opex, years),
        opex_actual=opex_actual_cells(star.actual_opex, years),
        regions=star.dim_region.select("region_id", "region_name"),
        departments=star.dim_department.select("department_id", "department_name", "cost_center"),
    )


def revenue_cells(inputs: ReportInputs, missing: str = "zero") -> DataFrame:
    """Revenue grid by (region_id, year, month), unlabelled."""
    return align_plan_actual(inputs.rev_plan.drop("plan_lines"), inputs.rev_actual.drop("lines"),
                             REVENUE_CELL, missing)


def revenue_grid(inputs: ReportInputs, missing: str = "zero") -> DataFrame:
    """Revenue grid of planned territory-months with a dim_region row.

    Columns: region_id, year, month, budget, actual, region_name.
    """
    return revenue_cells(inputs, missing).join(inputs.regions, "region_id")


def opex_cells(inputs: ReportInputs) -> DataFrame:
    """OpEx grid by (department_id, year, month): cells with plan lines and postings."""
    return align_plan_actual(inputs.opex_plan, inputs.opex_actual, OPEX_CELL, "drop")


def opex_grid(inputs: ReportInputs) -> DataFrame:
    """OpEx grid with a dim_department row.

    Columns: department_id, year, month, budget, actual, department_name, cost_center.
    """
    return opex_cells(inputs).join(inputs.departments, "department_id")


def stacked_grids(inputs: ReportInputs) -> DataFrame:
    """Revenue and OpEx monthly grids as one list: area, unit, year, month, budget, actual."""
    rev = revenue_grid(inputs).select(
        F.lit("Revenue").alias("area"), F.col("region_name").alias("unit"),
        "year", "month", "budget", "actual")
    opx = opex_grid(inputs).select(
        F.lit("OpEx").alias("area"), F.col("department_name").alias("unit"),
        "year", "month", "budget", "actual")
    return rev.unionByName(opx)
