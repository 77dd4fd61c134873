"""The paged session feed: from recorded HTTP responses to landed raw session lines.

Responses of one requested range (site, range_start, range_end), ordered by arrival, form
fetch runs; each response for page 1, attempt 1 starts a new run. A run is complete when every
page 1..N has a successful response whose body parses, each page before N links to a next
page and page N does not. Per range, the complete run that finished last lands; a range with
no complete run lands nothing.

Every step groups by range (a range holds a few dozen responses) or by run and page, so the
work spreads over ranges; items are numbered with a running offset over the pages of their
run, computed on the per-page counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANGE_KEY = ["site", "range_start", "range_end"]

# The parts of a successful response body the landing needs; items keep their JSON types.
PAGE_BODY = T.StructType([
    T.StructField("_items", T.ArrayType(T.VariantType())),
    T.StructField("_links", T.StructType([
        T.StructField("next", T.StructType([T.StructField("href", T.StringType())])),
    ])),
])
_RETRY_STATUSES = (429, 500, 502, 503, 504)


def fetch_runs(pages: DataFrame) -> DataFrame:
    """Distinct responses with their run number within the range and their parsed body."""
    responses = pages.distinct()
    order = Window.partitionBy(*RANGE_KEY).orderBy("fetched_at", "fetch_id", "page_no", "attempt") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = ((F.col("page_no") == 1) & (F.col("attempt") == 1)).cast("int")
    body = F.from_json(F.col("body"), PAGE_BODY, {"mode": "PERMISSIVE"})
    return responses.select(
        "*",
        F.sum(starts).over(order).alias("run"),
        F.when(F.col("http_status") == 200, body).alias("parsed"),
    )


def _run_pages(runs: DataFrame) -> DataFrame:
    """Per run and page: the last successful response (the winner) and its parse outcome."""
    ok = runs.filter(F.col("http_status") == 200)
    last = F.max_by(F.struct("parsed", "fetched_at", "fetch_id"),
                    F.struct("fetched_at", "fetch_id", "attempt"))
    pages = ok.groupBy(*RANGE_KEY, "run", "page_no").agg(last.alias("w"))
    items = F.col("w.parsed._items")
    return pages.select(
        *RANGE_KEY, "run", "page_no",
        (F.col("w.parsed").isNotNull() & items.isNotNull()).alias("parses"),
        F.col("w.parsed._links.next").isNotNull().alias("has_next"),
        F.transform(items, lambda item: F.coalesce(F.to_json(item), F.lit("null"))).alias("items"),
    )


def _run_status(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Per run: whether it is complete, when its last response arrived and its item count."""
    finished = runs.groupBy(*RANGE_KEY, "run").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("last"))
    per_run = pages.groupBy(*RANGE_KEY, "run").agg(
        F.max("page_no").alias("n_pages"),
        F.count(F.lit(1)).alias("ok_pages"),
        F.min(F.col("parses").cast("int")).alias("all_parse"),
        F.count_if(F.col("has_next")).alias("with_next"),
        F.max_by("has_next", "page_no").alias("last_has_next"),
        F.sum(F.coalesce(F.size("items"), F.lit(0))).alias("items"),
    )
    complete = (
        (F.col("ok_pages") == F.col("n_pages"))
        & (F.col("all_parse") == 1)
        & (F.col("with_next") == F.col("n_pages") - 1)
        & ~F.col("last_has_next")
    )
    return finished.join(per_run, [*RANGE_KEY, "run"], "left").select(
        *RANGE_KEY, "run", "last",
        F.coalesce(complete, F.lit(False)).alias("complete"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
    )


def _landed_runs(status: DataFrame) -> DataFrame:
    """Per range, the complete run whose last response arrived latest."""
    return status.filter("complete").groupBy(*RANGE_KEY).agg(
        F.max_by(F.struct("run", "items"), "last").alias("landed")
    ).select(*RANGE_KEY, F.col("landed.run").alias("run"), F.col("landed.items").alias("items"))


def landed_file_name(start, end) -> F.Column:
    """'<range_start UTC date>_<range_end UTC date>.jsonl' for a landed range."""
    return F.concat(F.date_format(start, "yyyy-MM-dd"), F.lit("_"), F.date_format(end, "yyyy-MM-dd"), F.lit(".jsonl"))


def _run_lines(page_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per item of each run, with its place across the run's pages (line_no)."""
    chosen = page_rows.join(runs.select(*RANGE_KEY, "run"), [*RANGE_KEY, "run"])
    before = Window.partitionBy(*RANGE_KEY, "run").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.size("items")).over(before), F.lit(0))
    with_offset = chosen.select(*RANGE_KEY, "run", "page_no", "items", offset.alias("offset"))
    return with_offset.select(*RANGE_KEY, "run", "offset", F.posexplode("items").alias("pos", "record")) \
        .select(*RANGE_KEY, "run", (F.col("offset") + F.col("pos") + 1).cast("bigint").alias("line_no"), "record")


def land_feed_pages(pages: DataFrame) -> DataFrame:
    """One raw line per item of each range's landed run, numbered across the run's pages."""
    runs = fetch_runs(pages)
    page_rows = _run_pages(runs)
    return _run_lines(page_rows, _landed_runs(_run_status(runs, page_rows))).select(
        "site", landed_file_name(F.col("range_start"), F.col("range_end")).alias("file_name"), "line_no", "record")


def complete_runs(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every complete run, and the raw lines of all of them, each run as a file of its own.

    The runs have their range, ``file_name``, the time ``finished`` and ``replaced``, the time at which a
    later complete run of the same range was there (null for the last one).
    """
    runs = fetch_runs(pages)
    page_rows = _run_pages(runs)
    found = _run_status(runs, page_rows).filter("complete")
    name = F.concat(F.date_format("range_start", "yyyy-MM-dd"), F.lit("_"), F.date_format("range_end", "yyyy-MM-dd"),
                    F.lit("_"), F.unix_micros("range_start").cast("string"), F.lit("_"), F.unix_micros("range_end").cast("string"),
                    F.lit("_run"), F.col("run").cast("string"), F.lit(".jsonl")).alias("file_name")
    later = Window.partitionBy(*RANGE_KEY).orderBy("last")
    spans = found.select(*RANGE_KEY, name, F.col("last.fetched_at").alias("finished"),
                         F.lead("last.fetched_at").over(later).alias("replaced"))
    return spans, _run_lines(page_rows, found).select("site", name, "line_no", F.col("record").alias("body"))


def feed_lines(pages: DataFrame) -> DataFrame:
    """Landed feed items as raw session lines (site, file_name, line_no, body)."""
    return land_feed_pages(pages).withColumnRenamed("record", "body")


def feed_fetch_status(pages: DataFrame) -> DataFrame:
    """Health of each range fetch: runs, responses, failures, retried pages, completeness."""
    runs = fetch_runs(pages)
    status = _run_status(runs, _run_pages(runs))
    landed = _landed_runs(status)
    retried = runs.groupBy(*RANGE_KEY, "run", "page_no").agg(F.count_distinct("attempt").alias("attempts")) \
        .groupBy(*RANGE_KEY).agg(F.count_if(F.col("attempts") > 1).alias("retried_pages"))
    per_range = runs.groupBy(*RANGE_KEY).agg(
        F.count_distinct("run").alias("runs"),
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("http_status") != 200).alias("failed"),
    )
    complete = status.groupBy(*RANGE_KEY).agg(F.count_if("complete").alias("complete_runs"))
    out = per_range.join(retried, RANGE_KEY, "left").join(complete, RANGE_KEY, "left").join(landed, RANGE_KEY, "left")
    return out.select(
        *RANGE_KEY,
        F.col("runs").cast("bigint"), F.col("responses").cast("bigint"), F.col("failed").cast("bigint"),
        F.coalesce(F.col("retried_pages"), F.lit(0)).cast("bigint").alias("retried_pages"),
        F.coalesce(F.col("complete_runs"), F.lit(0)).cast("bigint").alias("complete_runs"),
        F.col("run").isNotNull().alias("landed"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
    )
