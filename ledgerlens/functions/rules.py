"""Exception rules: one small object expresses every flagging convention.

A rule has a threshold, a mode and labels:

* ``absolute``: flag when |actual - budget| > threshold * |budget|.
* ``directional``: ``over`` when actual - budget > threshold * budget,
  ``under`` when it is below -threshold * budget, else ``ok``.
* ``ratio``: like directional, but on the ratio variance / budget, so a
  negative budget flips the comparison (used by the measures, where a zero
  budget gives ratio 0).

Comparisons are exact on the unrounded decimals; exactly-at-threshold is never
flagged. A zero budget never flags in ``absolute`` mode.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions import money as M


@dataclass(frozen=True)
class VarianceRule:
    threshold: Decimal
    mode: str = "absolute"  # absolute | directional | ratio
    flag: str = "FLAG"
    over: str = "OVERSPEND"
    under: str = "UNDERSPEND"
    ok: str = ""

    def label(self, variance: Column | str, budget: Column | str) -> Column:
        t = self.threshold
        if self.mode == "absolute":
            return F.when(M.beyond(variance, budget, t), F.lit(self.flag)).otherwise(F.lit(self.ok))
        if self.mode == "directional":
            planned = (F.col(budget) if isinstance(budget, str) else budget) != 0
            return (F.when(planned & M.above(variance, budget, t), F.lit(self.over))
                    .when(planned & M.below(variance, budget, t), F.lit(self.under))
                    .otherwise(F.lit(self.ok)))
        if self.mode == "ratio":
            return (F.when(M.ratio_above(variance, budget, t), F.lit(self.over))
                    .when(M.ratio_below(variance, budget, t), F.lit(self.under))
                    .otherwise(F.lit(self.ok)))
        raise ValueError(f"unknown rule mode {self.mode!r}")

    def is_flagged(self, variance: Column | str, budget: Column | str) -> Column:
        return self.label(variance, budget) != F.lit(self.ok)


# Presets, one per reporting surface.
ANNUAL_REVENUE = VarianceRule(Decimal("0.10"), "absolute", flag="FLAG", ok="OK")
ANNUAL_OPEX = VarianceRule(Decimal("0.05"), "directional", over="OVERSPEND - FLAG",
                           under="UNDERSPEND", ok="ON PLAN")
MONTHLY_OPEX_ALERT = VarianceRule(Decimal("0.10"), "absolute", flag="FLAG", ok="")
EXCEPTION_FEED = VarianceRule(Decimal("0.10"), "absolute")
GRID_REVENUE = VarianceRule(Decimal("0.10"), "absolute", flag="FLAG", ok="")
GRID_OPEX = VarianceRule(Decimal("0.05"), "directional", over="OVERSPEND", under="UNDERSPEND", ok="")
MEASURE_REVENUE = VarianceRule(Decimal("0.10"), "absolute", flag="FLAG", ok="")
MEASURE_OPEX = VarianceRule(Decimal("0.05"), "ratio", over="OVERSPEND", under="UNDERSPEND", ok="")
# Traffic lights: revenue under plan is bad, cost over plan is bad.
LIGHT_REVENUE = VarianceRule(Decimal("0.10"), "directional", over="green", under="red", ok="yellow")
LIGHT_OPEX = VarianceRule(Decimal("0.05"), "directional", over="red", under="green", ok="yellow")
