"""Date arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2011-12-11 00:00:00"

_MICROS_PER_DAY = 86_400_000_000


def as_of_literal(as_of: str | dt.datetime | dt.date | Column | None = None) -> Column:
    """The analysis date as a zone-less timestamp literal; a column stays as it is."""
    if isinstance(as_of, Column):
        return as_of
    value = DEFAULT_AS_OF if as_of is None else as_of
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def elapsed_whole_days(start: Column, end: Column) -> Column:
    """Complete 24-hour periods from ``start`` to ``end``, rounded down.

    12:50 on one day to midnight two days later is 1; the reverse is -2.
    ``datediff`` counts date changes and ``timestampdiff(DAY)`` truncates
    towards zero, so neither gives this.
    """
    micros = F.timestamp_diff("MICROSECOND", start, end)
    whole = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return (whole / F.lit(_MICROS_PER_DAY)).cast("long")


def utc_day(instant: str | Column) -> Column:
    """The calendar day of an instant in UTC, whatever the session's time zone."""
    col = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))
