"""Signs of chargers that need attention: falling power and unusual silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATION = ["station_id", "site"]


def power_drops(staged: DataFrame) -> DataFrame:
    """Per station: when its mean charging power fell most clearly, and how likely that is by chance.

    A rank test for one change point (Pettitt, 1979), so a few odd sessions can't pose as a fall. Ranks are
    doubled to keep the mean ranks of ties whole. A task holds the sessions of one station at a time, and a
    station can serve only so many.
    """
    station = Window.partitionBy(*STATION)
    in_time = station.orderBy("connected_at_utc", "session_id")
    power = F.col("avg_charging_kw")
    ranked = staged.filter(power.isNotNull()).select(
        *STATION, "session_id", "connected_at_utc", "avg_charging_kw",
        (2 * F.rank().over(station.orderBy("avg_charging_kw")) + F.count(F.lit(1)).over(Window.partitionBy(*STATION, "avg_charging_kw")) - 1)
        .alias("twice_rank"))
    k = F.row_number().over(in_time)
    summed = ranked.select("*", k.alias("k"), F.count(F.lit(1)).over(station).alias("n"),
                           F.sum("twice_rank").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("sum"))
    lead = summed.withColumn("u", F.when(F.col("k") < F.col("n"), F.col("sum") - F.col("k") * (F.col("n") + 1)))
    best = lead.withColumn("most", F.greatest(F.max("u").over(station), F.lit(0))) \
        .withColumn("cut", F.min(F.when((F.col("u") == F.col("most")) & (F.col("most") > 0), F.col("k"))).over(station))
    n, most = F.col("sessions").cast("double"), F.col("most").cast("double")
    return best.groupBy(*STATION).agg(
        F.count(F.lit(1)).alias("sessions"), F.max("most").alias("most"),
        F.max(F.when(F.col("k") == F.col("cut") + 1, F.col("connected_at_utc"))).alias("dropped_at"),
        F.avg(F.when(F.col("k") <= F.col("cut"), power)).alias("mean_before_kw"),
        F.avg(F.when(F.col("k") > F.col("cut"), power)).alias("mean_after_kw"),
    ).select(*STATION, "sessions", F.exp(-6 * most * most / (n * n * n + n * n)).alias("chance"), "dropped_at", "mean_before_kw", "mean_after_kw")


def silent_stations(staged: DataFrame) -> DataFrame:
    """Per station: the time since its last session while its site stayed in use, against its longest gap so far."""
    start, end = F.unix_seconds("connected_at_utc"), F.unix_seconds("disconnected_at_utc")
    before = Window.partitionBy(*STATION).orderBy("connected_at_utc").rowsBetween(Window.unboundedPreceding, -1)
    gap = start - F.max(end).over(before)
    per_station = staged.select(*STATION, "disconnected_at_utc", F.when(gap > 0, gap / 3600.0).alias("gap")).groupBy(*STATION).agg(
        F.count(F.lit(1)).alias("sessions"), F.max("disconnected_at_utc").alias("last_seen_utc"), F.max("gap").alias("longest_gap_hours"))
    last = staged.groupBy("site").agg(F.max("connected_at_utc").alias("site_last"))
    silence = F.greatest(F.unix_seconds("site_last") - F.unix_seconds("last_seen_utc"), F.lit(0)) / 3600.0
    return per_station.join(last, "site").select(
        *STATION, "sessions", "last_seen_utc", silence.alias("silent_hours"), "longest_gap_hours",
        (silence > F.col("longest_gap_hours")).alias("silent"))
