"""Variance columns over a grid, and the rounded report projection.

Money is rounded to whole dollars and percent to one decimal as the very last
step, each column on its own from the unrounded values, so a rounded variance
can differ by one from rounded actual minus rounded budget — on purpose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import money as M
from ledgerlens.functions.rules import VarianceRule


def variance(actual: str = "actual", budget: str = "budget") -> Column:
    """actual - budget as money."""
    return M.money(F.col(actual) - F.col(budget))


def rounded_variance_report(grid: DataFrame, labels: Sequence[str],
                            rule: VarianceRule | None = None,
                            flag_name: str = "exception_flag") -> DataFrame:
    """labels..., budget, actual, variance_dollar (whole dollars), variance_pct (tenths) [, flag]."""
    v = F.col("actual") - F.col("budget")
    cols = [F.col(c) for c in labels] + [
        M.whole_dollars("budget").alias("budget"),
        M.whole_dollars("actual").alias("actual"),
        M.whole_dollars(v).alias("variance_dollar"),
        M.pct_tenths(v, "budget").alias("variance_pct"),
    ]
    if rule is not None:
        cols.append(rule.label(v, F.col("budget")).alias(flag_name))
    return grid.select(*cols)


def with_unrounded_variance(grid: DataFrame) -> DataFrame:
    """Adds variance (money) and variance_pct (double, NULL on a zero budget)."""
    return (grid.withColumn("variance", variance())
            .withColumn("variance_pct", M.pct("variance", "budget")))


def sum_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str] = ("budget", "actual")) -> DataFrame:
    """Sum money columns by keys, keeping DECIMAL(18,2)."""
    return df.groupBy(*keys).agg(*[M.money(F.sum(c)).alias(c) for c in cols])


def in_report_order(report: DataFrame, *order) -> DataFrame:
    """Sort a finished report whose size is bounded by its dimensions (units x months).

    Such a result is a few hundred rows after the last aggregation, so it is
    sorted in a single partition: a global sort would add a sampling job and a
    range shuffle for it. Everything upstream keeps its parallelism.
    """
    return report.coalesce(1).sortWithinPartitions(*order)
