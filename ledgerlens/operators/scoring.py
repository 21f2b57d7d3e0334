"""Colour scores and month matrices for heatmaps.

``fixed_heat_score`` places a ratio on a fixed span (clamped to [-1, 1]) and
interpolates a red-yellow-green colour; ``relative_heat_score`` places it
between the grid's own extremes. ``month_matrix`` pivots a unit-month value
into twelve month columns, passing the month list so Spark needs no extra job
to discover pivot values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import MONTH_COLUMNS

# Colour stops of the red-yellow-green scale at scores -1, 0 and +1 (RGB).
LOW_RGB = (248, 105, 107)
MID_RGB = (255, 235, 132)
HIGH_RGB = (99, 190, 123)


def clamp(x: Column, lo: float = -1.0, hi: float = 1.0) -> Column:
    """Clamp to [lo, hi], keeping NULL as NULL."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def colour_channel(score: Column, low: int, mid: int, high: int) -> Column:
    """Linear interpolation low -> mid -> high over [-1, 0, 1], rounded half up to INT."""
    below = F.lit(float(low)) + F.lit(float(mid - low)) * (score + F.lit(1.0))
    above = F.lit(float(mid)) + F.lit(float(high - mid)) * score
    value = F.when(score < 0, below).otherwise(above)
    return F.when(score.isNotNull(), F.floor(value + F.lit(0.5)).cast("int"))


def fixed_heat_score(df: DataFrame, ratio: str, span: Column, reverse: Column) -> DataFrame:
    """Adds score = clamp(ratio / span), negated where ``reverse``, and its r, g, b colour."""
    raw = clamp(F.col(ratio) / span)
    df = df.withColumn("score", F.when(reverse, -raw).otherwise(raw))
    s = F.col("score")
    return df.select("*", *[colour_channel(s, lo, mi, hi).alias(name)
                            for name, lo, mi, hi in zip("rgb", LOW_RGB, MID_RGB, HIGH_RGB)])


def relative_heat_score(df: DataFrame, group: str, ratio: str, zero_mid: Column,
                        reverse: Column) -> DataFrame:
    """Adds a score placing ``ratio`` between its group's min, midpoint and max.

    The midpoint is the exact median of the group's ratios, or 0 where
    ``zero_mid`` holds. NULL ratios are ignored for the extremes and score NULL.
    Scale statistics are one row per group and are joined back by key.
    """
    stats = df.groupBy(group).agg(
        F.min(ratio).alias("_lo"), F.max(ratio).alias("_hi"),
        F.percentile(ratio, 0.5).alias("_median"))
    r = F.col(ratio)
    mid = F.when(zero_mid, F.lit(0.0)).otherwise(F.col("_median"))
    scored = (df.join(stats, group, "left")
              .withColumn("_mid", mid)
              .withColumn("_s", F.when(r < F.col("_mid"), (r - F.col("_mid")) / (F.col("_mid") - F.col("_lo")))
                          .when(r > F.col("_mid"), (r - F.col("_mid")) / (F.col("_hi") - F.col("_mid")))
                          .when(r.isNotNull(), F.lit(0.0))))
    return (scored.withColumn("score", F.when(reverse, -F.col("_s")).otherwise(F.col("_s")))
            .drop("_lo", "_hi", "_median", "_mid", "_s"))


def month_matrix(df: DataFrame, unit: str, value: str,
                 names: Sequence[str] = MONTH_COLUMNS) -> DataFrame:
    """unit x month matrix of ``value`` with columns jan..dec; absent cells NULL.

    ``df`` must be unique on (unit, month).
    """
    wide = df.groupBy(unit).pivot("month", list(range(1, 13))).agg(F.first(value))
    return wide.select(unit, *[F.col(str(m)).alias(n) for m, n in zip(range(1, 13), names)])
