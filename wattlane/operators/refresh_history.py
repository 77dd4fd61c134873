"""What every daily refresh since the first download loaded, counted in one pass over the lines.

A refresh ingests all that is in the raw folders at its time. So each line counts from the first refresh
after it landed until the refresh that finds it replaced, and the counters of a refresh are sums of what came
and went before it. No refresh is run again, however many there were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY, _HOUR = 86_400_000_000, 3_600_000_000  # microseconds
NEVER = 2**31 - 1


def refresh_day(at: Column, hour: int) -> Column:
    """The number of the first daily refresh at or after an instant: its UTC day since 1970."""
    return F.ceil((F.unix_micros(at) - hour * _HOUR) / _DAY).cast("int")


def _changes(spans: DataFrame, name: str, count: Column) -> DataFrame:
    """From spans [since, until): how much ``name`` changes at each refresh."""
    return spans.groupBy("since", "until").agg(count.alias("n")).select(F.inline(F.array(
        F.struct(F.col("since").alias("day"), F.lit(name).alias("name"), F.col("n")),
        F.struct(F.col("until").alias("day"), F.lit(name).alias("name"), (-F.col("n")).alias("n")))))


def _known_spans(valid: DataFrame) -> DataFrame:
    """When each session id had a valid line: its lines' spans, joined where they overlap or touch.

    Spans that begin together are merged before the shuffle by id, so an id has at most one row a refresh.
    """
    merged = valid.groupBy("session_id", "since").agg(F.max("until").alias("until"))
    before = Window.partitionBy("session_id").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest("since", F.coalesce(F.max("until").over(before), F.col("since")))
    return merged.select(fresh.alias("since"), "until").filter("since < until")


def refresh_history(files: DataFrame, file_lines: DataFrame, runs: DataFrame, run_lines: DataFrame, hour: int = 6) -> DataFrame:
    """One row per refresh that found something new, with the counters of everything it ingested.

    ``files`` lists the raw folders and ``runs`` the complete feed runs (``finished``, ``replaced``); the lines
    of both are parsed and checked ones with ``session_id`` and ``valid``. Lines of files that aren't listed
    are never seen.
    """
    landed = files.filter(F.col("file_name").endswith(".jsonl")) \
        .select("site", "file_name", refresh_day(F.col("landed_at"), hour).alias("since"), F.lit(NEVER).alias("until"))
    fetched = runs.select("site", "range_start", "range_end", "file_name", refresh_day(F.col("finished"), hour).alias("since"),
                          F.coalesce(refresh_day(F.col("replaced"), hour), F.lit(NEVER)).alias("until"))

    def dated(lines: DataFrame, spans: DataFrame) -> DataFrame:
        return lines.select("site", "file_name", "session_id", "valid") \
            .join(spans.select("site", "file_name", "since", "until").filter("since < until"), ["site", "file_name"])

    lines = dated(file_lines, landed).unionByName(dated(run_lines, fetched))
    valid = lines.filter("valid")
    changes = _changes(lines, "read", F.count(F.lit(1))) \
        .union(_changes(lines, "quarantined", F.count_if(~F.col("valid")))) \
        .union(_changes(_known_spans(valid), "loaded", F.count(F.lit(1))))
    seen = landed.select("since", F.lit(None).cast("string").alias("range")).union(
        fetched.select("since", F.to_json(F.struct("site", "range_start", "range_end")).alias("range"))) \
        .groupBy(F.col("since").alias("day")).agg(F.count_distinct("range").alias("landed_ranges"))
    names = ["read", "loaded", "quarantined"]
    days = changes.groupBy("day").agg(*[F.sum(F.when(F.col("name") == n, F.col("n"))).alias(n) for n in names]).filter(F.col("day") < NEVER)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a day
    totals = seen.join(days, "day", "full").select("day", "landed_ranges", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names])
    return totals.filter("landed_ranges is not null").select(
        F.timestamp_micros(F.col("day").cast("bigint") * _DAY + hour * _HOUR).alias("refresh_at"), "landed_ranges", "read", "loaded",
        (F.col("read") - F.col("loaded") - F.col("quarantined")).alias("duplicates"), "quarantined")
