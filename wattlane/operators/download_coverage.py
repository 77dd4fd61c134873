"""Days that no complete download covers, as ranges that the next fetch can fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The first day and the day after the last, as file names start.
DAYS_IN_NAME = r"^(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)(?!\d)"


def missing_download_ranges(files: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per site, the longest runs of days without a complete download, and whether one was attempted.

    ``files`` are the raw files and ``fetches`` the status of each feed range. A site's days start with its
    first download and end with the last day of any site's. Interrupted files and ranges that did not land
    are attempts. Names without two valid dates, and ranges without a day, are ignored. Downloads are reduced
    to one row per site and first day, so that a site's rows are bounded by its days.
    """
    def day(group: int) -> F.Column:
        return F.regexp_extract("file_name", DAYS_IN_NAME, group).try_cast("date")

    downloads = files.select("site", day(1).alias("start"), day(2).alias("stop"),
                             F.col("file_name").endswith(".jsonl").alias("complete")) \
        .unionByName(fetches.select("site", F.to_date("range_start").alias("start"), F.to_date("range_end").alias("stop"),
                                    F.col("landed").alias("complete"))).filter("start < stop")
    starts = downloads.groupBy("site", "start").agg(
        F.max(F.when(F.col("complete"), F.col("stop"))).alias("done"),
        F.max(F.when(~F.col("complete"), F.col("stop"))).alias("tried"))
    end = downloads.agg(F.max("stop")).scalar()
    ends = downloads.select("site").distinct().select(
        "site", end.alias("start"), end.alias("done"), F.lit(None).cast("date").alias("tried"))
    before = Window.partitionBy("site").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # A complete download that starts after all earlier ones have ended leaves a gap before it.
    return starts.unionByName(ends).select(
        "site", F.coalesce(F.max("done").over(before), F.min("start").over(before)).alias("start_date"),
        F.col("start").alias("end_date"), "done", F.max("tried").over(before).alias("tried"),
    ).filter("done is not null and start_date < end_date").select(
        "site", "start_date", "end_date", F.date_diff("end_date", "start_date").alias("days"),
        F.coalesce(F.col("tried") > F.col("start_date"), F.lit(False)).alias("attempted"))
