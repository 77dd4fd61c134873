"""Approximate distinct drivers of any range of days, from one small stored summary per site and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRECISION = 13  # base-2 logarithm of a summary's registers; the standard error is about 1 %


def driver_summaries(facts: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Per site and local date: a mergeable sketch of its identified drivers. Null where there are none."""
    return facts.groupBy("site", "local_date").agg(F.hll_sketch_agg("user_id", precision).alias("drivers"))


def rolling_active_drivers(summaries: DataFrame, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Per site and date, from its first to its last: the drivers of the last 7 and of the last 30 days.

    Each day's summary is sent to the days whose windows it lies in, and merged there; sessions aren't read.
    """
    span = summaries.groupBy("site").agg(F.min("local_date").alias("first"), F.max("local_date").alias("last"))
    days = span.select("site", F.explode(F.sequence("first", "last")).alias("local_date"))
    sent = summaries.filter("drivers is not null").select(
        "site", "drivers", F.posexplode(F.sequence("local_date", F.date_add("local_date", max(windows) - 1))).alias("age", "local_date"))
    merged = sent.groupBy("site", "local_date").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("drivers")))).alias(f"drivers_{n}d") for n in windows])
    return days.join(merged, ["site", "local_date"], "left").fillna(0, [f"drivers_{n}d" for n in windows])
