"""Column expressions for money, percentages and ratios.

Money stays DECIMAL end to end. Percentages that are reported rounded are
computed with exact integer arithmetic on cents, so a value that lies exactly
on a rounding boundary (12.25 %) or a hair beside it is rounded the same way
on every engine. Every function returns a ``Column`` made of built-in
expressions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Cast to DECIMAL(18,2), the money type of every report."""
    return _col(c).cast(MONEY)


def cents(c: Column | str) -> Column:
    """A money value as a whole number of cents, exact (DECIMAL(38,0))."""
    return (_col(c) * F.lit(100)).cast(_WIDE)


def whole_dollars(c: Column | str) -> Column:
    """Round money to whole dollars, half away from zero, as BIGINT."""
    return F.round(_col(c), 0).cast("bigint")


def _rounded_quotient(num: Column, den: Column, scale: int) -> Column:
    """round_half_away(scale * num / den) for exact integers num, den (den != 0).

    floor((2*scale*|n| + |d|) / (2*|d|)) is computed as (N - pmod(N, D)) / D,
    which is an exact integer division, then signed.
    """
    n = F.abs(num)
    d = F.abs(den)
    big_n = (F.lit(2 * scale).cast(_WIDE) * n + d).cast(_WIDE)
    big_d = (F.lit(2).cast(_WIDE) * d).cast(_WIDE)
    magnitude = ((big_n - F.pmod(big_n, big_d)) / big_d).cast("bigint")
    negative = (num < 0) != (den < 0)
    return F.when(num == 0, F.lit(0).cast("bigint")).when(negative, -magnitude).otherwise(magnitude)


def pct_tenths(variance: Column | str, base: Column | str) -> Column:
    """100 * variance / base rounded to one decimal, half away from zero.

    Exact for DECIMAL(18,2) inputs; NULL when the base is 0 or NULL.
    """
    v, b = cents(variance), cents(base)
    return F.when(b != 0, _rounded_quotient(v, b, 1000).cast("double") / F.lit(10.0))


def pct_whole(variance: Column | str, base: Column | str) -> Column:
    """100 * variance / base rounded to a whole number, half away from zero, as INT."""
    v, b = cents(variance), cents(base)
    return F.when(b != 0, _rounded_quotient(v, b, 100).cast("int"))


def pct(variance: Column | str, base: Column | str) -> Column:
    """Unrounded 100 * variance / base as a double; NULL when the base is 0."""
    v, b = _col(variance).cast("double"), _col(base).cast("double")
    return F.when(b != 0, F.lit(100.0) * v / b)


def ratio_to_plan(actual: Column | str, budget: Column | str) -> Column:
    """actual / budget - 1 as a double; NULL when the budget is 0."""
    a, b = _col(actual).cast("double"), _col(budget).cast("double")
    return F.when(b != 0, a / b - F.lit(1.0))


def change_ratio(variance: Column | str, base: Column | str) -> Column:
    """variance / base as a double; NULL when the base is 0."""
    v, b = _col(variance).cast("double"), _col(base).cast("double")
    return F.when(b != 0, v / b)


def severity(variance: Column | str, base: Column | str) -> Column:
    """|variance / base| for ranking: equal ratios give equal numbers, as whole cents are divided."""
    v, b = cents(variance).cast("double"), cents(base).cast("double")
    return F.when(b != 0, F.abs(v / b))


def share(part: Column | str, whole: Column | str) -> Column:
    """part / whole as a double; NULL when the whole is 0."""
    return change_ratio(part, whole)


def beyond(variance: Column | str, base: Column | str, threshold: Decimal | str) -> Column:
    """|variance| > threshold * |base| and base != 0, compared exactly on decimals."""
    t = F.lit(Decimal(str(threshold)))
    v, b = _col(variance), _col(base)
    return (b != 0) & (F.abs(v) > t * F.abs(b))


def above(variance: Column | str, base: Column | str, threshold: Decimal | str) -> Column:
    """variance > threshold * base, exactly (the overspend test)."""
    t = F.lit(Decimal(str(threshold)))
    return _col(variance) > t * _col(base)


def below(variance: Column | str, base: Column | str, threshold: Decimal | str) -> Column:
    """variance < -threshold * base, exactly (the underspend test)."""
    t = F.lit(Decimal(str(threshold)))
    return _col(variance) < -(t * _col(base))


def ratio_above(variance: Column | str, base: Column | str, threshold: Decimal | str) -> Column:
    """variance / base > threshold, exactly, for a base of either sign (false when base is 0)."""
    t = F.lit(Decimal(str(threshold)))
    v, b = _col(variance), _col(base)
    return ((b > 0) & (v > t * b)) | ((b < 0) & (v < t * b))


def ratio_below(variance: Column | str, base: Column | str, threshold: Decimal | str) -> Column:
    """variance / base < -threshold, exactly, for a base of either sign (false when base is 0)."""
    t = F.lit(Decimal(str(threshold)))
    v, b = _col(variance), _col(base)
    return ((b > 0) & (v < -(t * b))) | ((b < 0) & (v > -(t * b)))


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)
