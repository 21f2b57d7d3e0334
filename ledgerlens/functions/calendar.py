"""Calendar expressions over the integer date key ``YYYYMMDD``.

A sale's year and month come from its ``date_key``; there is no calendar table
to join. A period index ``year * 12 + month`` orders months across years, so
frames and "previous month" lookups step over gaps correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_year(date_key: Column | str = "date_key") -> Column:
    """Year of a YYYYMMDD key (date_key div 10000) as INT."""
    return F.floor(_col(date_key) / F.lit(10000)).cast("int")


def key_month(date_key: Column | str = "date_key") -> Column:
    """Month of a YYYYMMDD key ((date_key div 100) mod 100) as INT."""
    return F.pmod(F.floor(_col(date_key) / F.lit(100)), F.lit(100)).cast("int")


def key_date(date_key: Column | str = "date_key") -> Column:
    """The calendar date of a key; NULL when the key is not a real date."""
    k = _col(date_key)
    return F.try_make_timestamp_ntz(
        key_year(k), key_month(k), F.pmod(k, F.lit(100)).cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    ).cast("date")


def period(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Month index year * 12 + month, contiguous across year ends."""
    return _col(year) * F.lit(12) + _col(month)


def quarter_of(month: Column | str = "month") -> Column:
    """Quarter 1-4 of a month 1-12: (month + 2) div 3."""
    return F.floor((_col(month) + F.lit(2)) / F.lit(3)).cast("int")


def year_month_label(year: Column | str = "year", month: Column | str = "month") -> Column:
    """'YYYY-MM' label of a year and month."""
    return F.format_string("%04d-%02d", _col(year), _col(month))


# Lower-case three-letter month names, January first: the column names of the
# month-by-unit matrices.
MONTH_COLUMNS = ["jan", "feb", "mar", "apr", "may", "jun",
                 "jul", "aug", "sep", "oct", "nov", "dec"]
