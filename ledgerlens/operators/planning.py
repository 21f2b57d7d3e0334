"""Planning operators: derive plans, apply scenarios, assign by weight, reprice lines.

* ``budget_from_prior_year`` — next year's plan = base-year actual x (1 + growth).
* ``driver_budget``          — base + slope x month + a step from a given month on.
* ``scenario_overlay``       — multiply a plan by per-unit, per-month factors.
* ``cumulative_buckets``     — weights to adjacent half-open integer ranges.
* ``weighted_assignment``    — a repeatable seeded draw mapped onto those ranges.
* ``line_economics``         — gross, discount, net, cost and profit from list prices.
* ``calendar_dimension``     — one row per day with its calendar attributes.

Money is exact: amounts are decimals, rounding is half away from zero to cents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import MONEY, money
from ledgerlens.operators.current import current_sales_in

_FACTOR = "decimal(10,4)"


def budget_from_prior_year(fact: DataFrame, base_year: int, growth: Decimal = Decimal("0.10"),
                           unit: str = "region_id") -> DataFrame:
    """Plan rows for base_year + 1: round(base-year current net revenue x (1 + growth), 2).

    One row per (unit, month) with base-year sales; no sales, no plan row.
    ``budget_id`` is built from the cell key, so it is unique and the same on
    every run: unit * 1,000,000 + year * 100 + month.
    """
    cur = current_sales_in(fact, [base_year], [unit, "net_revenue"])
    factor = F.lit(Decimal(1) + Decimal(str(growth)))
    base = cur.groupBy(unit, "month").agg(F.sum("net_revenue").alias("_base"))
    year = base_year + 1
    return base.select(
        (F.col(unit) * F.lit(1_000_000) + F.lit(year * 100) + F.col("month")).cast("bigint").alias("budget_id"),
        F.col(unit), F.lit(year).cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.round(F.col("_base") * factor, 2).cast(MONEY).alias("budgeted_revenue"))


@dataclass(frozen=True)
class Driver:
    """A department's OpEx driver: base + slope x month, plus ``step`` from month ``step_from`` on."""

    department_id: int
    base: Decimal
    slope: Decimal = Decimal(0)
    step_from: int | None = None
    step: Decimal = Decimal(0)


def driver_table(spark: SparkSession, drivers: Sequence[Driver]) -> DataFrame:
    rows = [(d.department_id, d.base, d.slope, d.step_from, d.step) for d in drivers]
    return spark.createDataFrame(
        rows, "department_id bigint, base decimal(18,2), slope decimal(18,2), step_from int, step decimal(18,2)")


def driver_budget(drivers: DataFrame, year: int, months: Sequence[int] = range(1, 13)) -> DataFrame:
    """(department_id, year, month, budgeted_amount) for every driver and month."""
    grid = drivers.withColumn("month", F.explode(F.array(*[F.lit(int(m)) for m in months])))
    step = F.when(F.col("step_from").isNotNull() & (F.col("month") >= F.col("step_from")), F.col("step")) \
        .otherwise(F.lit(Decimal("0.00")))
    amount = F.col("base") + F.col("slope") * F.col("month") + step
    return grid.select("department_id", F.lit(year).cast("int").alias("year"), F.col("month").cast("int"),
                       F.round(amount, 2).cast(MONEY).alias("budgeted_amount"))


# Scenario factors: each is a function of the month column giving a DECIMAL factor.
Factor = Callable[[Column], Column]


def drift(rate: str) -> Factor:
    """1 + rate x month."""
    return lambda m: F.lit(Decimal(1)) + F.lit(Decimal(rate)) * m


def seasonal(otherwise: str, october: str, november_december: str) -> Factor:
    """A factor for October, another for November-December, else ``otherwise``."""
    return lambda m: (F.when(m == 10, F.lit(Decimal(october)))
                      .when(m.isin(11, 12), F.lit(Decimal(november_december)))
                      .otherwise(F.lit(Decimal(otherwise))))


def constant(value: str) -> Factor:
    return lambda m: F.lit(Decimal(value))


def scenario_overlay(plan_cells: DataFrame, factors: Mapping[int, Factor], unit: str = "department_id",
                     amount: str = "budget") -> DataFrame:
    """Adds factor (DECIMAL(10,4); 1 for units without one) and scenario_amount rounded to cents."""
    m = F.col("month")
    factor: Column = F.lit(Decimal(1))
    for unit_id, f in factors.items():
        factor = F.when(F.col(unit) == unit_id, f(m)).otherwise(factor)
    with_factor = plan_cells.withColumn("factor", factor.cast(_FACTOR))
    return with_factor.withColumn("scenario_amount",
                                  F.round(F.col(amount) * F.col("factor"), 2).cast(MONEY))


def cumulative_buckets(weights: DataFrame, weight: str, order_by: Sequence[str],
                       partition_by: Sequence[str] = ()) -> DataFrame:
    """Adds lower_bound (sum of earlier weights) and upper_bound (lower + weight).

    Ranges of one partition are adjacent and disjoint, start at 0 and end at
    the partition's total; a zero weight gives an empty range [b, b). The
    window runs over the weight table (one row per category), not over facts.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum(weight).over(w), F.lit(0)).cast("bigint")
    return (weights.withColumn("lower_bound", lower)
            .withColumn("upper_bound", (F.col("lower_bound") + F.col(weight)).cast("bigint")))


def seeded_draw(key: Column, seed: int, total: int, multiplier: int = 2654435761) -> Column:
    """(key x multiplier + seed) mod total, computed exactly in wide integers."""
    wide = "decimal(38,0)"
    x = key.cast(wide) * F.lit(multiplier).cast(wide) + F.lit(seed).cast(wide)
    return F.pmod(x, F.lit(total).cast(wide)).cast("bigint")


def weighted_assignment(rows: DataFrame, key: str, buckets: DataFrame, category: str,
                        seed: int, total: int) -> DataFrame:
    """Adds ``draw`` and the ``category`` whose [lower_bound, upper_bound) holds it.

    ``buckets`` is a parameter table (one row per category); it is broadcast
    for a range join, which the optimizer plans as a broadcast nested-loop
    join emitting one match per row.
    """
    drawn = rows.withColumn("draw", seeded_draw(F.col(key), seed, total))
    b = F.broadcast(buckets.select(category, "lower_bound", "upper_bound"))
    cond = (drawn["draw"] >= b["lower_bound"]) & (drawn["draw"] < b["upper_bound"])
    return drawn.join(b, cond, "inner").drop("lower_bound", "upper_bound")


def text_draw(name: str, key: Column) -> Column:
    """A repeatable draw for one purpose: the first 15 hex digits of MD5 of ``name:key``, as a BIGINT."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{name}:"), key.cast("string")).cast("binary")), 1, 15), 16, 10).cast("bigint")


def weighted_pick(rows: DataFrame, draw: Column, weights: DataFrame, members: Sequence[str],
                  given: Sequence[str] = (), weight: str = "weight", slots: int = 256) -> DataFrame:
    """Adds ``members``: those whose range of weights holds the row's draw modulo the total weight.

    With ``given``, both tables have these columns, and each of their values has weights
    of its own: a channel may be drawn with weights that depend on the year drawn
    before it. Rows whose given values have no weights are left out.

    The ranges of a group are cut at ``slots`` even marks. A row meets the few ranges
    that reach into its slot by equality of group and slot, so that no row is compared
    with every member. The tables joined have one row per member and slot; Spark
    broadcasts them if they are small and shuffles both sides if not.
    """
    given, members = list(given), list(members)
    known = weights.filter(F.col(weight) > 0)
    ranges = cumulative_buckets(known, weight, members, given)
    totals = known.groupBy(*given).agg(F.sum(weight).cast("bigint").alias("_total"))
    if given:
        drawn = rows.join(totals, given)
        ranges = ranges.join(totals, given)
    else:
        total = F.lit(totals.first()["_total"]).cast("bigint")
        drawn, ranges = rows.withColumn("_total", total), ranges.withColumn("_total", total)
    width = F.ceil(F.col("_total") / slots)
    reach = F.sequence(F.floor(F.col("lower_bound") / width), F.floor((F.col("upper_bound") - 1) / width))
    parts = ranges.select(*given, *members, "lower_bound", "upper_bound", F.explode(reach).alias("_slot"))
    drawn = drawn.withColumn("_draw", F.pmod(draw, F.col("_total"))).withColumn("_slot", F.floor(F.col("_draw") / width))
    met = drawn.join(parts, [*given, "_slot"]).filter((F.col("_draw") >= F.col("lower_bound")) & (F.col("_draw") < F.col("upper_bound")))
    return met.select(*rows.columns, *members)


def line_economics(current_lines: DataFrame, products: DataFrame, rates: Mapping[int, str],
                   channel: str = "channel_id", keep: Sequence[str] = ()) -> DataFrame:
    """Reprice lines from list prices and a discount rate per channel (0 for other channels).

    gross = quantity x unit_price; discount = round(gross x rate, 2);
    net = gross - discount; cost = quantity x unit_cost; profit = net - cost.
    Lines whose product is missing from ``products`` are left out. Columns named
    in ``keep`` come back after the id.
    """
    rate: Column = F.lit(Decimal("0"))
    for channel_id, r in rates.items():
        rate = F.when(F.col(channel) == channel_id, F.lit(Decimal(r))).otherwise(rate)
    priced = current_lines.join(products.select("product_id", "unit_price", "unit_cost"), "product_id")
    qty = F.col("quantity").cast("decimal(20,0)")
    gross = money(qty * F.col("unit_price"))
    discount = money(F.round(gross * rate, 2))
    cost = money(qty * F.col("unit_cost"))
    out = priced.select("transaction_id", *keep, "quantity", "unit_price", "unit_cost",
                        gross.alias("gross_revenue"), discount.alias("discount_amt"), cost.alias("total_cost"))
    out = out.withColumn("net_revenue", money(F.col("gross_revenue") - F.col("discount_amt")))
    return out.select("transaction_id", *keep, "quantity", "unit_price", "unit_cost", "gross_revenue", "discount_amt",
                      "net_revenue", "total_cost",
                      money(F.col("net_revenue") - F.col("total_cost")).alias("gross_profit"))


def calendar_dimension(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar attributes."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("d"))
    d = F.col("d")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), d.alias("full_date"),
        F.dayofmonth(d).alias("day"), F.month(d).alias("month"), F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"), F.year(d).alias("year"), F.year(d).alias("fiscal_year"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        (d == F.last_day(d)).cast("int").alias("is_month_end"))
