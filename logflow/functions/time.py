"""Time expressions that do not depend on the session time zone.

Truncation to minute, hour or day is done on epoch microseconds, so a job gives
the same UTC buckets whatever zone the session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_floor(ts, unit: str) -> Column:
    """Truncate a timestamp to the start of its UTC ``unit`` (second, minute, hour, day)."""
    step = F.lit(MICROS[unit])
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, step))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(MICROS["day"]))) / MICROS["day"]).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1_000_000.0


def format_in_zone(ts, pattern: str, zone: str, session_zone: str) -> Column:
    """Render ``ts`` with ``pattern`` as wall-clock time in ``zone``.

    ``date_format`` renders in the session zone; shifting the instant by the
    difference between the two zones makes the text show ``zone``'s clock.
    """
    shifted = _col(ts)
    if zone != session_zone:
        shifted = F.from_utc_timestamp(F.to_utc_timestamp(shifted, session_zone), zone)
    return F.date_format(shifted, pattern)
