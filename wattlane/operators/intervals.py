"""Spreading session energy over fixed UTC buckets, and the site load curve built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.functions import round_half_away, wall_clock


def spread_intervals(staged: DataFrame, minutes: int = 15) -> DataFrame:
    """Split each session's energy over the buckets its charging interval overlaps.

    Only sessions that charged for a positive time and delivered energy are spread. With
    epoch seconds ``a`` (connection) and ``b`` (charging done), buckets run from
    ``floor(a / w)`` to ``floor((b - 1) / w)``; a piece gets ``kWh * overlap / (b - a)``.
    The 72-hour validity rule bounds the pieces per session, and unused columns are dropped
    before the explode so that the fan-out stays narrow.
    """
    width = minutes * 60
    a, b = F.unix_seconds("connected_at_utc"), F.unix_seconds("charging_done_at_utc")
    spreadable = staged.filter((F.col("charging_done_at_utc") > F.col("connected_at_utc"))
                               & (F.col("kwh_delivered") > 0))
    narrow = spreadable.select("session_id", "site", "kwh_delivered", a.alias("a"), b.alias("b"))
    first = F.floor(F.col("a") / width)
    last = F.floor((F.col("b") - 1) / width)
    exploded = narrow.select("*", F.explode(F.sequence(first, last)).alias("bucket"))
    start = F.col("bucket") * width
    overlap = F.least(F.col("b"), start + width) - F.greatest(F.col("a"), start)
    return exploded.select(
        "session_id",
        "site",
        F.timestamp_seconds(start).alias("interval_start_utc"),
        (F.col("kwh_delivered") * overlap / (F.col("b") - F.col("a"))).alias("energy_kwh"),
    )


def site_zones(staged: DataFrame) -> DataFrame:
    """One time zone per site: the least zone name found among its sessions."""
    return staged.groupBy("site").agg(F.min("timezone").alias("timezone"))


def site_load(pieces: DataFrame, zones: DataFrame, minutes: int = 15) -> DataFrame:
    """Each site's load curve: sessions touching the bucket, energy and mean power.

    Empty buckets are absent (0 kW). Grouping is on the UTC bucket, never on wall-clock time,
    because two buckets share a local time in the repeated autumn hour. The per-site zone
    table has one row per site; the planner broadcasts it when it is small.
    """
    hours = minutes / 60.0
    agg = pieces.groupBy("site", "interval_start_utc").agg(
        F.count(F.lit(1)).alias("charging_sessions"),
        F.sum("energy_kwh").alias("_kwh"),
    )
    return agg.join(zones, "site").select(
        "site",
        "interval_start_utc",
        wall_clock(F.col("interval_start_utc"), F.col("timezone")).alias("interval_start_local"),
        "charging_sessions",
        round_half_away(F.col("_kwh"), 6).alias("energy_kwh"),
        round_half_away(F.col("_kwh") / F.lit(hours), 4).alias("power_kw"),
    )
