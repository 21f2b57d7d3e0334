"""Cleaning of free-text labels coming from source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three customer segments, in their reporting spelling.
SEGMENTS = ("Enterprise", "SMB", "Consumer")


def clean_segment(raw: Column, other: Column) -> Column:
    """Trim and match a segment label without regard to case; anything else gives ``other``."""
    key = F.lower(F.trim(raw))
    out = other
    for name in reversed(SEGMENTS):
        out = F.when(key == name.lower(), F.lit(name)).otherwise(out)
    return out


def clean_name(c: Column) -> Column:
    """Trim surrounding white space and reduce inner runs to one space; case and letters kept."""
    return F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
