"""Forecast of each site's load for the coming days from its weekly pattern."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlane.functions import wall_clock

_WEEK_SLOTS = 7 * 96
_WEEK_SECONDS = 7 * 86400


def _week_slot(local: Column) -> Column:
    """Quarter hours since Monday 00:00, local time."""
    return (F.weekday(local) * 96 + F.hour(local) * 4 + F.floor(F.minute(local) / 15)).cast("int")


def forecast_load(load: DataFrame, catalog: DataFrame, cut: dt.datetime, days: int = 7, weeks: int = 12,
                  reach: int = 2, own_day: float = 0.4) -> DataFrame:
    """Mean power of every 15-minute bucket in the ``days`` from ``cut``, for sites with earlier load.

    The forecast is a site's mean power at that local time of the week over the last ``weeks``, with
    absent buckets as 0 kW and each slot averaged with ``reach`` neighbours on both sides. It counts
    for ``own_day``, and the mean over all weekdays, or over both weekend days, for the rest, as few
    weeks make one day's mean noisy. After the first aggregation a site has at most 672 rows.
    """
    end = F.lit(cut).cast("timestamp")
    recent = F.col("interval_start_utc") >= end - F.make_dt_interval(F.lit(7 * weeks))
    slots = load.filter(F.col("interval_start_utc") < end) \
        .groupBy("site", _week_slot(F.col("interval_start_local")).alias("slot")) \
        .agg(F.sum(F.when(recent, F.col("power_kw"))).alias("kw"), F.min("interval_start_utc").alias("first"))
    # A new site's pattern is not diluted by the time before it opened.
    age = (F.unix_seconds(end) - F.unix_seconds(F.min("first"))) / _WEEK_SECONDS
    sites = slots.groupBy("site").agg(F.greatest(F.lit(1.0), F.least(F.lit(float(weeks)), age)).alias("weeks"))

    near = F.explode(F.sequence(F.col("slot") - reach, F.col("slot") + reach))
    smooth = slots.select("site", "kw", near.alias("near")) \
        .groupBy("site", F.pmod("near", F.lit(_WEEK_SLOTS)).alias("slot")) \
        .agg((F.sum("kw") / (2 * reach + 1)).alias("day_kw"))
    day_type = [(F.col("slot") >= 5 * 96).alias("weekend"), (F.col("slot") % 96).alias("time")]
    by_type = smooth.groupBy("site", *day_type).agg(F.sum("day_kw").alias("type_kw"))

    seconds = F.sequence(F.unix_seconds(end), F.unix_seconds(end) + days * 86400 - 900, F.lit(900).cast("bigint"))
    ahead = sites.join(catalog.select("site", "timezone"), "site") \
        .select("site", "weeks", "timezone", F.explode(seconds).alias("second")) \
        .select("site", "weeks", "timezone", F.timestamp_seconds("second").alias("interval_start_utc")) \
        .select("*", _week_slot(wall_clock(F.col("interval_start_utc"), F.col("timezone"))).alias("slot")) \
        .select("*", *day_type)
    type_days = F.when(F.col("weekend"), 2).otherwise(5)
    summed = own_day * F.coalesce("day_kw", F.lit(0.0)) + (1 - own_day) * F.coalesce("type_kw", F.lit(0.0)) / type_days
    return ahead.join(smooth, ["site", "slot"], "left").join(by_type, ["site", "weekend", "time"], "left") \
        .select("site", "interval_start_utc", (summed / F.col("weeks")).alias("predicted_kw"))
