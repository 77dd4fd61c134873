"""Deduplication of valid sessions and the ingest counters built on it.

The first valid copy of a session id in (site, file_name, line_no) order wins, across all files
and sites. This is an aggregation on ``session_id`` taking the minimum origin, so copies are
combined map-side before the shuffle and a heavily repeated id never gathers in one task the
way an ordered window over its copies would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.functions import is_blank
from wattlane.operators.parse import BRONZE_COLUMNS, LINE_KEY

_PAYLOAD = [c for c in BRONZE_COLUMNS if c not in ("session_id", "site")]


def kept_copies(classified: DataFrame) -> DataFrame:
    """One row per distinct valid session id: the earliest valid copy, with its origin.

    Columns are the 19 session columns plus ``file_name``, ``line_no`` of the kept copy and
    ``copies``, the number of valid copies.
    """
    valid = classified.filter(F.col("valid"))
    best = valid.groupBy("session_id").agg(
        F.min(F.struct(*LINE_KEY, *_PAYLOAD)).alias("w"),
        F.count(F.lit(1)).alias("copies"),
    )
    cols = [F.col("session_id")] + [F.col("w")[c].alias(c) for c in BRONZE_COLUMNS if c != "session_id"]
    return best.select(*cols, F.col("w.file_name").alias("file_name"), F.col("w.line_no").alias("line_no"),
                       "copies")


def bronze_sessions(kept: DataFrame) -> DataFrame:
    """The 19 bronze columns of the kept copies."""
    return kept.select(*BRONZE_COLUMNS)


def duplicate_sessions(classified: DataFrame) -> DataFrame:
    """Session ids with two or more valid copies: copies, distinct versions, kept origin, sites.

    Copies are first grouped by their full content, so the second stage sees one row per
    version of an id rather than one per copy.
    """
    valid = classified.filter(F.col("valid"))
    versions = valid.groupBy("session_id", "site", *_PAYLOAD).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(*LINE_KEY)).alias("first"),
    )
    per_id = versions.groupBy("session_id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first").alias("kept"),
        F.count_distinct("site").alias("sites"),
    )
    return per_id.filter(F.col("copies") >= 2).select(
        "session_id",
        "copies",
        "versions",
        F.concat(F.col("kept.site"), F.lit("/"), F.col("kept.file_name"), F.lit(":"),
                 F.col("kept.line_no").cast("string")).alias("kept_source"),
        "sites",
    )


def ingest_stats(files: DataFrame, classified: DataFrame) -> DataFrame:
    """One row of run counters: files, read, loaded, duplicates and quarantined.

    ``files`` counts listed ``.jsonl`` files, empty ones included; read = loaded + duplicates
    + quarantined always holds.
    """
    n_files = files.filter(F.col("file_name").endswith(".jsonl")).agg(F.count(F.lit(1)).alias("files"))
    lines = classified.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("valid")).alias("_valid"),
        F.count_distinct(F.when(F.col("valid"), F.col("session_id"))).alias("loaded"),
        F.count_if(~F.col("valid")).alias("quarantined"),
    )
    one_row = [F.lit(1).alias("_one")]
    return n_files.select("*", *one_row).join(lines.select("*", *one_row), "_one").select(
        F.col("files").cast("bigint"),
        F.col("read").cast("bigint"),
        F.col("loaded").cast("bigint"),
        (F.col("_valid") - F.col("loaded")).cast("bigint").alias("duplicates"),
        F.col("quarantined").cast("bigint"),
    )


def _count_or_zero(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint")


def file_quality(files: DataFrame, lines: DataFrame, classified: DataFrame, kept: DataFrame) -> DataFrame:
    """Per listed ``.jsonl`` file: blank, read, unparseable, invalid, loaded and repeated lines."""
    listed = files.filter(F.col("file_name").endswith(".jsonl")).select("site", "file_name", "landed_at")
    blanks = (
        lines.filter(F.col("file_name").endswith(".jsonl") & is_blank(F.col("body")))
        .groupBy("site", "file_name").agg(F.count(F.lit(1)).alias("blank"))
    )
    per_file = classified.groupBy("site", "file_name").agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("error").isNotNull()).alias("unparseable"),
        F.count_if(F.col("error").isNull() & ~F.col("valid")).alias("invalid"),
        F.count_if(F.col("valid")).alias("_valid"),
    )
    loaded = kept.groupBy("site", "file_name").agg(F.count(F.lit(1)).alias("loaded"))
    out = listed.join(blanks, ["site", "file_name"], "left").join(per_file, ["site", "file_name"], "left") \
        .join(loaded, ["site", "file_name"], "left")
    return out.select(
        "site", "file_name", "landed_at",
        _count_or_zero("blank").alias("blank"), _count_or_zero("read").alias("read"), _count_or_zero("unparseable").alias("unparseable"),
        _count_or_zero("invalid").alias("invalid"), _count_or_zero("loaded").alias("loaded"),
        (_count_or_zero("_valid") - _count_or_zero("loaded")).alias("repeated"),
    )


def reconcile(landed: DataFrame, fed: DataFrame) -> DataFrame:
    """Sessions present in both bronze tables: each side's energy, the difference, and whether
    every other column agrees (nulls equal to nulls)."""
    others = [c for c in BRONZE_COLUMNS if c != "session_id"]
    left = landed.select("session_id", *[F.col(c).alias(f"l_{c}") for c in others])
    right = fed.select("session_id", *[F.col(c).alias(f"r_{c}") for c in others])
    same = F.lit(True)
    for c in others:
        same = same & F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}"))
    return left.join(right, "session_id").select(
        "session_id",
        F.col("l_kwh_delivered").alias("landed_kwh"),
        F.col("r_kwh_delivered").alias("feed_kwh"),
        (F.col("r_kwh_delivered") - F.col("l_kwh_delivered")).alias("kwh_diff"),
        same.alias("same"),
    )
