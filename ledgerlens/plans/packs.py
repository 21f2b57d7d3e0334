"""Multi-report runs: the standard report pack and the dashboard refresh.

Both reduce the facts once — current sales and distinct postings to per-cell
tables — and write that small result to the run's folder in the shared
checkpoint directory.
Every report of the run is then computed from the same consistent copy, and
the facts are scanned and shuffled once per run instead of once per report.
The outputs are independent, so their jobs are submitted concurrently.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.grid import ReportInputs, report_inputs, stacked_grids
from ledgerlens.plans import grids, standard
from ledgerlens.sources.csv import csv_export, csv_scan
from ledgerlens.sources.star import star_scan
from ledgerlens.sources.workspace import run_dir

STANDARD_REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "revenue_variance_annual": standard.revenue_variance_annual_report,
    "revenue_variance_monthly": standard.revenue_variance_monthly_report,
    "opex_variance_annual": standard.opex_variance_annual_report,
    "opex_variance_monthly": standard.opex_variance_monthly_report,
    "company_monthly_summary": standard.company_monthly_summary_report,
    "exceptions_report": standard.exceptions_report_from,
}


class ExtractMismatch(RuntimeError):
    """An extract read back does not hold the rows of its report."""


def verify_extract(report: DataFrame, back: DataFrame, name: str) -> None:
    """Both directions of the multiset difference must be empty (checked in one job)."""
    if back.exceptAll(report).unionByName(report.exceptAll(back)).limit(1).count():
        raise ExtractMismatch(f"extract of {name} differs from the report")


def _manifest_row(name: str, back: DataFrame) -> DataFrame:
    return back.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("report"), "rows", F.lit(len(back.columns)).alias("columns"))


def _run_all(tasks: dict[str, Callable[[], DataFrame]]) -> list[DataFrame]:
    """Run independent output jobs concurrently (Spark schedules jobs from several threads).

    Results keep the order of ``tasks``; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks.values()]
        return [f.result() for f in futures]


def variance_report_pack_from(spark: SparkSession, inputs: ReportInputs, out_dir: str) -> DataFrame:
    """Write each standard report as a headed CSV extract in its own folder; return the manifest."""
    def export(name: str, build: Callable[[ReportInputs], DataFrame]) -> Callable[[], DataFrame]:
        def run() -> DataFrame:
            report = build(inputs)
            path = f"{out_dir}/{name}"
            csv_export(report, path)
            back = csv_scan(spark, path, report.schema)
            verify_extract(report, back, name)
            return _manifest_row(name, back)
        return run

    rows = _run_all({name: export(name, build) for name, build in STANDARD_REPORTS.items()})
    return reduce(DataFrame.unionByName, rows)


def variance_report_pack(spark: SparkSession, root: str, year: int = 2025, out_dir: str | None = None) -> DataFrame:
    """The six standard reports for one plan year as verified CSV extracts, with a manifest."""
    out = out_dir or run_dir(spark, "variance_report_pack")
    inputs = report_inputs(star_scan(spark, root), [year]).materialized(f"{out}/_cells")
    return variance_report_pack_from(spark, inputs, out)


DASHBOARD_PARTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "region_heatmap": grids.variance_heatmap_from,
    "department_heatmap": grids.opex_variance_heatmap_from,
    "heat_score_fixed": lambda i: grids.heat_score_fixed_from(stacked_grids(i)),
    "heat_score_relative": lambda i: grids.heat_score_relative_from(stacked_grids(i)),
    "top_exceptions": lambda i: grids.top_exceptions_from(stacked_grids(i)),
    "kpi_summary": lambda i: grids.kpi_summary_from(grids.revenue_grid_flags_from(i),
                                                    grids.opex_grid_flags_from(i)),
}


def variance_dashboard_refresh(spark: SparkSession, root: str, year: int = 2025,
                               out_dir: str | None = None) -> DataFrame:
    """Refresh every dataset behind the dashboard in one run; returns (dataset, rows, path)."""
    out = out_dir or run_dir(spark, "variance_dashboard_refresh")
    inputs = report_inputs(star_scan(spark, root), [year]).materialized(f"{out}/_cells")

    def refresh(name: str, build: Callable[[ReportInputs], DataFrame]) -> Callable[[], DataFrame]:
        def run() -> DataFrame:
            path = f"{out}/{name}"
            build(inputs).write.parquet(path)
            return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("dataset"), "rows", F.lit(path).alias("path"))
        return run

    parts = _run_all({name: refresh(name, build) for name, build in DASHBOARD_PARTS.items()})
    return reduce(DataFrame.unionByName, parts)


def _pack_sql() -> str:
    parts = []
    sqls = {"revenue_variance_annual": (standard.REVENUE_VARIANCE_ANNUAL_SQL, 6),
            "revenue_variance_monthly": (standard.REVENUE_VARIANCE_MONTHLY_SQL, 6),
            "opex_variance_annual": (standard.OPEX_VARIANCE_ANNUAL_SQL, 7),
            "opex_variance_monthly": (standard.OPEX_VARIANCE_MONTHLY_SQL, 7),
            "company_monthly_summary": (standard.COMPANY_MONTHLY_SUMMARY_SQL, 8),
            "exceptions_report": (standard.EXCEPTIONS_REPORT_SQL, 4)}
    for name, (sql, ncols) in sqls.items():
        parts.append(f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS rows, {ncols} AS columns "
                     f"FROM ({sql})")
    return "\nUNION ALL\n".join(parts)


VARIANCE_REPORT_PACK_SQL = _pack_sql()
