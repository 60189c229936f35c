"""Local-time helpers.

The service keeps wall-clock times in India Standard Time, a fixed UTC+05:30
offset with no daylight saving.  All conversions here are plain microsecond
arithmetic, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# India Standard Time, UTC+05:30, in microseconds.
LOCAL_OFFSET_MICROS = (5 * 3600 + 30 * 60) * 1_000_000

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_wall_time(instant: Column | str) -> Column:
    """UTC instant (TIMESTAMP) -> local wall time (TIMESTAMP_NTZ)."""
    micros = F.unix_micros(_col(instant)) + F.lit(LOCAL_OFFSET_MICROS)
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def wall_micros(wall: Column | str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ, read as UTC wall time."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(wall))


def instant_from_local(wall: Column | str) -> Column:
    """Local wall time (TIMESTAMP_NTZ) -> the UTC instant it denotes (TIMESTAMP)."""
    return F.timestamp_micros(wall_micros(wall) - F.lit(LOCAL_OFFSET_MICROS))


def instant_micros_from_local(wall: Column | str) -> Column:
    """Microseconds since the epoch of the UTC instant a local wall time denotes."""
    return wall_micros(wall) - F.lit(LOCAL_OFFSET_MICROS)


def week_start(day: Column | str) -> Column:
    """Monday of the ISO week of a DATE."""
    d = _col(day)
    return F.date_sub(d, ((F.dayofweek(d) + F.lit(5)) % F.lit(7)).cast("int"))


def month_start(day: Column | str) -> Column:
    """First day of the month of a DATE."""
    return F.trunc(_col(day), "month")
