"""Exact rounding and exact thresholds."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import money as M
from ledgerlens.functions import rules as R


def _one(spark, budget, actual, *exprs):
    df = spark.createDataFrame([(D(budget), D(actual))], "budget decimal(18,2), actual decimal(18,2)")
    return df.select(*exprs).first()


@pytest.mark.parametrize("budget,actual,tenths,whole", [
    ("100.00", "112.25", 12.3, 12),      # exact half rounds away from zero
    ("100.00", "87.75", -12.3, -12),
    ("10000.00", "11004.00", 10.0, 10),
    ("3.00", "4.00", 33.3, 33),
    ("-200.00", "-100.00", -50.0, -50),  # a negative budget divides by its sign
    ("0.00", "5.00", None, None),
    ("100.00", "100.50", 0.5, 1),
    ("100.00", "99.50", -0.5, -1),
])
def test_percent_rounding_is_exact(spark, budget, actual, tenths, whole):
    v = F.col("actual") - F.col("budget")
    row = _one(spark, budget, actual, M.pct_tenths(v, "budget").alias("t"), M.pct_whole(v, "budget").alias("w"))
    assert row.t == tenths and row.w == whole


def test_money_rounds_each_column_on_its_own(spark):
    row = _one(spark, "100.40", "100.60", M.whole_dollars("budget").alias("b"), M.whole_dollars("actual").alias("a"),
               M.whole_dollars(F.col("actual") - F.col("budget")).alias("v"))
    assert (row.b, row.a, row.v) == (100, 101, 0)


def test_half_dollar_rounds_up(spark):
    row = _one(spark, "0.00", "186252.50", M.whole_dollars("actual").alias("a"))
    assert row.a == 186253


@pytest.mark.parametrize("actual,annual,monthly_opex,grid_opex,light_rev", [
    ("110.00", "OK", "", "OVERSPEND", "yellow"),
    ("90.00", "OK", "", "UNDERSPEND", "yellow"),
    ("110.01", "FLAG", "FLAG", "OVERSPEND", "green"),
    ("89.99", "FLAG", "FLAG", "UNDERSPEND", "red"),
    ("107.00", "OK", "", "OVERSPEND", "yellow"),
    ("105.00", "OK", "", "", "yellow"),
    ("95.00", "OK", "", "", "yellow"),
])
def test_thresholds_are_strict(spark, actual, annual, monthly_opex, grid_opex, light_rev):
    v, b = F.col("actual") - F.col("budget"), F.col("budget")
    row = _one(spark, "100.00", actual, R.ANNUAL_REVENUE.label(v, b).alias("a"),
               R.MONTHLY_OPEX_ALERT.label(v, b).alias("m"), R.GRID_OPEX.label(v, b).alias("g"),
               R.LIGHT_REVENUE.label(v, b).alias("l"))
    assert (row.a, row.m, row.g, row.l) == (annual, monthly_opex, grid_opex, light_rev)


def test_zero_budget_never_flags(spark):
    v, b = F.col("actual") - F.col("budget"), F.col("budget")
    row = _one(spark, "0.00", "5.00", R.ANNUAL_REVENUE.label(v, b).alias("a"), R.MEASURE_OPEX.label(v, b).alias("m"),
               M.ratio_to_plan("actual", "budget").alias("r"))
    assert (row.a, row.m, row.r) == ("OK", "", None)


def test_ratio_rule_follows_the_sign_of_the_budget(spark):
    v, b = F.col("actual") - F.col("budget"), F.col("budget")
    row = _one(spark, "-100.00", "-120.00", R.MEASURE_OPEX.label(v, b).alias("m"))
    assert row.m == "OVERSPEND"  # ratio (-20)/(-100) = +0.20
