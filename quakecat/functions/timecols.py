"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIX_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_ntz(ms: Column | str) -> Column:
    """Epoch milliseconds (UTC) as a zone-less timestamp; null stays null."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(UNIX_EPOCH_NTZ))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds as a double, fractions kept (zone-less or instant timestamps)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1e6)


def epoch_micros_ntz(ts: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(UNIX_EPOCH_NTZ), _col(ts))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant (TIMESTAMP), whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def round2_half_even(x: Column) -> Column:
    """Round to 2 decimals with halves to even on the scaled value, as NumPy does."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)
