"""Fixed schemas of the sales star and plan tables, and the readers for them.

Every table is read with a declared schema, never an inferred one, so a file
with a drifted type fails loudly instead of silently changing a report.
Tables live as ``<root>/<name>.parquet``; the root is always an argument.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MONEY = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "fact_sales": _schema(
        ("transaction_id", T.LongType()), ("date_key", T.IntegerType()),
        ("product_id", T.LongType()), ("region_id", T.LongType()),
        ("channel_id", T.LongType()), ("customer_id", T.LongType()),
        ("quantity", T.LongType()), ("unit_price", _MONEY), ("unit_cost", _MONEY),
        ("gross_revenue", _MONEY), ("discount_amt", _MONEY), ("net_revenue", _MONEY),
        ("total_cost", _MONEY), ("gross_profit", _MONEY),
        ("loaded_at", T.TimestampNTZType()),
    ),
    "dim_customer": _schema(
        ("customer_id", T.LongType()), ("customer_name", T.StringType()),
        ("segment", T.StringType()), ("region_id", T.LongType()),
        ("updated_at", T.TimestampNTZType()),
    ),
    "budget_revenue": _schema(
        ("budget_id", T.LongType()), ("region_id", T.LongType()),
        ("year", T.IntegerType()), ("month", T.IntegerType()),
        ("budgeted_revenue", _MONEY),
    ),
    "budget_opex": _schema(
        ("budget_id", T.LongType()), ("department_id", T.LongType()),
        ("year", T.IntegerType()), ("month", T.IntegerType()),
        ("budgeted_amount", _MONEY),
    ),
    "actual_opex": _schema(
        ("actual_id", T.LongType()), ("department_id", T.LongType()),
        ("year", T.IntegerType()), ("month", T.IntegerType()),
        ("actual_amount", _MONEY),
    ),
    "dim_region": _schema(
        ("region_id", T.LongType()), ("region_name", T.StringType()), ("country", T.StringType()),
    ),
    "dim_channel": _schema(("channel_id", T.LongType()), ("channel_name", T.StringType())),
    "dim_department": _schema(
        ("department_id", T.LongType()), ("department_name", T.StringType()),
        ("cost_center", T.StringType()),
    ),
    "dim_product": _schema(
        ("product_id", T.LongType()), ("product_name", T.StringType()),
        ("category", T.StringType()), ("unit_cost", _MONEY), ("unit_price", _MONEY),
    ),
    "budget_channel": _schema(
        ("budget_id", T.LongType()), ("region_id", T.LongType()), ("channel_id", T.LongType()),
        ("year", T.IntegerType()), ("month", T.IntegerType()), ("budgeted_revenue", _MONEY),
    ),
    "budget_product": _schema(
        ("budget_id", T.LongType()), ("region_id", T.LongType()), ("product_id", T.LongType()),
        ("year", T.IntegerType()), ("month", T.IntegerType()), ("planned_quantity", T.LongType()),
        ("planned_price", _MONEY),
    ),
    "budget_revision": _schema(
        ("revision_id", T.LongType()), ("version", T.IntegerType()), ("region_id", T.LongType()),
        ("year", T.IntegerType()), ("month", T.IntegerType()), ("revised_revenue", _MONEY),
    ),
}

# The dimension tables whose size does not grow with the facts.
FIXED_DIMENSIONS = ("dim_region", "dim_channel", "dim_department", "dim_product")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Star:
    """Lazy handles on every table of the star under one root folder."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def fact_sales(self) -> DataFrame:
        return self.table("fact_sales")

    @property
    def dim_customer(self) -> DataFrame:
        return self.table("dim_customer")

    @property
    def budget_revenue(self) -> DataFrame:
        return self.table("budget_revenue")

    @property
    def budget_opex(self) -> DataFrame:
        return self.table("budget_opex")

    @property
    def actual_opex(self) -> DataFrame:
        return self.table("actual_opex")

    @property
    def dim_region(self) -> DataFrame:
        return self.table("dim_region")

    @property
    def dim_channel(self) -> DataFrame:
        return self.table("dim_channel")

    @property
    def dim_department(self) -> DataFrame:
        return self.table("dim_department")

    @property
    def dim_product(self) -> DataFrame:
        return self.table("dim_product")


def star_scan(spark: SparkSession, root: str) -> Star:
    """Open the star under ``root``; nothing is read until a report needs it."""
    return Star(spark, root)
