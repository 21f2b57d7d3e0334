"""Flags, ranks and steps that rounding must not touch, with results worked out by hand."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import rules as R
from ledgerlens.plans.grids import top_exceptions_from
from ledgerlens.plans.trends import creep_runs
from ledgerlens.sources.workspace import shared_dir

MONEY = "decimal(18,2)"


def test_spending_without_a_plan_is_no_overspend(spark):
    row = spark.createDataFrame([(D("0.00"), D("50.00"))], f"budget {MONEY}, actual {MONEY}").select(
        R.GRID_OPEX.label(F.col("actual") - F.col("budget"), "budget").alias("grid"),
        R.ANNUAL_OPEX.label(F.col("actual") - F.col("budget"), F.col("budget")).alias("annual")).first()
    assert tuple(row) == ("", "ON PLAN")


def test_steps_of_exactly_three_points_are_one_run(spark):
    rows = [(f"d{d}", 2025, m, D(100 * d + 100), D(100 * d + 100) * (100 + 3 * m) / 100) for d in range(100) for m in range(1, 13)]
    rows += [("steep", 2025, m, D(10000), D(10000) + D("300.01") * m) for m in range(1, 13)]
    runs = creep_runs(spark.createDataFrame(rows, f"unit string, year int, month int, budget {MONEY}, actual {MONEY}"), "unit").collect()
    assert len(runs) == 100 and {r.months for r in runs} == {12} and {round(r.drift, 6) for r in runs} == {33.0}


class _Session:
    """As much of a session as `shared_dir` looks at."""

    def __init__(self, master: str, path: str | None) -> None:
        self.sparkContext, self.conf, self.master, self.path = self, self, master, path

    def getCheckpointDir(self):
        return None

    def get(self, key, default):
        return self.path


def test_a_cluster_needs_a_shared_folder():
    assert shared_dir(_Session("yarn", "hdfs://x/y/")) == "hdfs://x/y"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(_Session("yarn", None))
