"""Instant and wall-clock arithmetic.

Instants are Spark TIMESTAMP values; wall-clock times are TIMESTAMP_NTZ. The session time
zone is expected to be UTC (see ``wattlane.session``), under which these conversions are exact
on both clock changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch of an instant."""
    return F.unix_seconds(ts)


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed seconds from start to end divided by 3600; clock changes do not matter."""
    return (F.unix_seconds(end) - F.unix_seconds(start)) / F.lit(3600.0)


def wall_clock(ts: Column, zone: Column) -> Column:
    """The wall-clock time of an instant in a zone, with no zone attached."""
    return F.convert_timezone(F.current_timezone(), zone, ts.cast("timestamp_ntz"))


def local_midnight_utc(day: Column, zone: Column) -> Column:
    """The instant at which a local calendar day begins in a zone.

    Each midnight is converted on its own, so a day with a clock change lasts 23 or 25 hours.
    """
    return F.to_utc_timestamp(day.cast("timestamp"), zone)
