"""A stored cube of plan and actual revenue that answers any filter without reading the sales again.

A level of the cube holds the sums for one choice of dimensions: territory, channel,
product and month, each either told apart or summed over. The sales are read once,
summed to the finest cells, and every level is summed from those.

Each level has the plan that is made for it: the revenue plan where neither channel
nor product is told apart, the channel plan or the product plan where one of them is.
Where both are, there is no plan.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import money as M
from ledgerlens.functions.rules import MEASURE_REVENUE
from ledgerlens.operators.current import current_sales
from ledgerlens.sources.star import Star
from ledgerlens.sources.tables import table_load

#: A dimension's bit in the number of a level is set if the level tells its members apart.
DIMENSIONS = {"region_id": 8, "channel_id": 4, "product_id": 2, "month": 1}
_TYPES = {"region_id": "bigint", "channel_id": "bigint", "product_id": "bigint", "month": "int"}


def level_of(dimensions: Iterable[str]) -> int:
    """The number of the level that tells these dimensions apart."""
    return sum(DIMENSIONS[d] for d in set(dimensions))


def _family(level: int) -> int:
    """Levels with the same plan: channel and product are told apart in both or in neither."""
    return level & (DIMENSIONS["channel_id"] | DIMENSIONS["product_id"])


def _levels(lines: DataFrame, amount: str, free: Sequence[str], fixed: Sequence[str] = ()) -> DataFrame:
    """Sums of `amount` per year for every choice of the `free` dimensions, always with the `fixed` ones."""
    cells = lines.groupBy("year", *free, *fixed).agg(F.sum(amount).alias("sum"))
    chosen = [list(c) for n in range(len(free) + 1) for c in combinations(free, n)]
    sums = cells.groupingSets([["year", *fixed, *c] for c in chosen], "year", *free, *fixed).agg(
        M.money(F.sum("sum")).alias(amount), sum((F.when(F.grouping(d) == 0, DIMENSIONS[d]).otherwise(0) for d in free), F.lit(level_of(fixed))).alias("level"))
    return sums.withColumns({d: F.lit(None).cast(_TYPES[d]) for d in DIMENSIONS if d not in (*free, *fixed)})


def revenue_levels(star: Star) -> DataFrame:
    """Every row of the cube: `level`, `year`, the dimensions (NULL for all), `budget` and `actual`."""
    month, both = ["region_id", "month"], ["year", "level", *DIMENSIONS]
    product = star.table("budget_product").withColumn("budget", F.col("planned_quantity").cast("decimal(19,0)") * F.col("planned_price"))
    plans = [
        _levels(star.budget_revenue.withColumnRenamed("budgeted_revenue", "budget"), "budget", month),
        _levels(star.table("budget_channel").withColumnRenamed("budgeted_revenue", "budget"), "budget", month, ["channel_id"]),
        _levels(product, "budget", month, ["product_id"]),
    ]
    sold = current_sales(star.fact_sales, ["region_id", "channel_id", "product_id", "net_revenue"]).withColumnRenamed("net_revenue", "actual")
    rows = _levels(sold, "actual", list(DIMENSIONS)).withColumn("budget", F.lit(None).cast(M.MONEY)).select(*both, "budget", "actual")
    for plan in plans:
        rows = rows.unionByName(plan.withColumn("actual", F.lit(None).cast(M.MONEY)).select(*both, "budget", "actual"))
    sums = rows.groupBy(*both).agg(*(M.money(F.coalesce(F.sum(c), M.zero_money())).alias(c) for c in ("budget", "actual")))
    planned = F.col("level").bitwiseAND(_family(15)) != _family(15)
    return sums.withColumn("budget", F.when(planned, F.col("budget")))


def with_measures(sums: DataFrame) -> DataFrame:
    """Adds variance, ratio (0 on a zero plan) and flag; NULL where there is no plan."""
    variance: Column = M.money(F.col("actual") - F.col("budget"))
    ratio = F.coalesce(M.change_ratio(variance, "budget"), F.lit(0.0))
    planned = F.col("budget").isNotNull()
    return sums.withColumns({
        "variance": variance, "ratio": F.when(planned, ratio),
        "flag": F.when(planned, MEASURE_REVENUE.label(variance, F.col("budget")))})


@dataclass
class MeasuresCube:
    """The cube stored under `path`, one folder for each level."""

    spark: SparkSession
    path: str
    sizes: dict[int, int]  #: rows of each stored level

    @classmethod
    def build(cls, star: Star, path: str, levels: Collection[int] | None = None) -> "MeasuresCube":
        """Sum the sales and plans and store all levels, or only those given."""
        rows = revenue_levels(star)
        rows = rows if levels is None else rows.filter(F.col("level").isin(list(levels)))
        table_load(rows, path, partition_by=["level"])
        return cls.open(star.spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "MeasuresCube":
        return cls(spark, path, {r["level"]: r["count"] for r in spark.read.parquet(path).groupBy("level").count().collect()})

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def level_for(self, dimensions: Iterable[str]) -> int:
        """The smallest stored level that tells `dimensions` apart and has the plan made for them."""
        need = level_of(dimensions)
        fit = [n for n in self.sizes if n & need == need and _family(n) == _family(need)]
        if not fit:
            raise ValueError(f"no stored level tells {sorted(dimensions)} apart")
        return min(fit, key=lambda n: (self.sizes[n], n))

    def measures(self, by: Sequence[str] = (), years: Collection[int] | None = None, **members: Collection[int]) -> DataFrame:
        """Plan, actual, variance, ratio and flag per year and `by`, for the given `members` of any dimensions.

        `measures(by=["month"], region_id=[1, 2], channel_id=[3])` reads one small level, whose
        folder is the only one opened, and gives the figures of a fresh scan under these filters.
        """
        level = self.level_for([*by, *members])
        rows = self.rows().filter(F.col("level") == level)
        for column, wanted in {**members, **({} if years is None else {"year": years})}.items():
            rows = rows.filter(F.col(column).isin(list(wanted)))
        return with_measures(rows.groupBy("year", *by).agg(*(M.money(F.sum(c)).alias(c) for c in ("budget", "actual"))))
