"""Batch jobs that write tables: ingest, marts, checks, publishing and the daily refresh.

Folder layout below a job's output folder:

- ``bronze/site=<site>/``: kept sessions, range-partitioned on (site, connection time) so a
  big site is written by many tasks, each file sorted by connection time; also the origin
  (file_name, line_no) of each kept copy, which later merges compare against.
- ``quarantine/`` and ``ingest_stats/``: rejected lines with reasons, and the run counters.
- ``runs/<run>/ingest/``: the ingest of one gated build.
- ``snapshots/<version>/<table>/`` and ``snapshots/<version>/published/``: a published snapshot
  and its marker. Readers take the greatest version that has a marker, so a snapshot becomes
  visible in one step, and a failed build never hides the previous one.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlane.operators import checks, dedupe, intervals, marts, parse, report, staging, validity
from wattlane.operators.refresh_history import refresh_history
from wattlane.plans.stage import stage_table
from wattlane.sources import feed

MART_NAMES = ["session_facts", "station_dim", "daily_site", "station_utilization", "site_load"]
REPORT_NAMES = ["observed_load_profile", "station_time_split", "request_outcomes", "fleet_summary"]
# Keys a published table must carry without nulls or repeats.
PUBLISH_KEYS = {
    "session_facts": ["session_id"],
    "daily_site": ["site", "local_date"],
    "site_load": ["site", "interval_start_utc"],
    "station_utilization": ["station_id"],
    "station_dim": ["station_id"],
    "site_catalog": ["site"],
}
# Tables laid out by site and then time, for the site queries that read them.
SITE_TIME_LAYOUT = {"session_facts": "connected_at_utc", "site_load": "interval_start_utc",
                    "session_page_index": "connected_at_utc"}

COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


def write_site_time(df: DataFrame, path: str, time_col: str, mode: str = "overwrite",
                    dynamic: bool = False, monthly: bool = False) -> None:
    """Write a table split by site, each file sorted by ``time_col``.

    Range partitioning on (site, time) spreads one large site over many tasks instead of
    giving each site a single task; adaptive execution sizes the ranges from the data.
    ``monthly`` splits each site by the UTC month too, so that an update rewrites few months.
    """
    laid_out = df.withColumns({"month": month_of(time_col)} if monthly else {}) \
        .repartitionByRange("site", time_col).sortWithinPartitions("site", time_col)
    writer = laid_out.write.mode(mode).partitionBy("site", *(["month"] if monthly else []))
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def month_of(time_col: str) -> Column:
    return F.date_format(time_col, "yyyy-MM")


def read_site_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a site-partitioned table with its columns in their usual order."""
    return spark.read.parquet(path).select(*columns)


@dataclass
class IngestResult:
    bronze: DataFrame
    kept: DataFrame
    quarantine: DataFrame
    stats: DataFrame


def classify_lines(lines: DataFrame) -> DataFrame:
    """Scan, parse and check raw lines once, stored in the shared folder for every consumer."""
    return stage_table(validity.classify(parse.flatten_sessions(parse.scan_raw_lines(lines))), "classified")


def ingest(lines: DataFrame, files: DataFrame, out_dir: str, classified: DataFrame | None = None) -> IngestResult:
    """Full ingest of raw lines into bronze, quarantine and counters under ``out_dir``.

    Every run rebuilds from all lines and replaces the previous bronze completely, so a site
    with no valid rows leaves no folder behind and a rerun writes the same rows. The quarantine
    and the counters are written even when they are empty. ``classified`` may pass lines already
    parsed and checked from the same input, which saves parsing them again.
    """
    spark = lines.sparkSession
    if classified is None:
        classified = classify_lines(lines)
    kept = dedupe.kept_copies(classified)
    write_site_time(kept, os.path.join(out_dir, "bronze"), "connection_time")
    quarantine = validity.quarantine_rows(classified)
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    stats = dedupe.ingest_stats(files, classified)
    stats.write.mode("overwrite").json(os.path.join(out_dir, "ingest_stats"))
    kept_back = spark.read.schema(kept.schema).parquet(os.path.join(out_dir, "bronze"))
    return IngestResult(
        bronze=kept_back.select(*parse.BRONZE_COLUMNS),
        kept=kept_back,
        quarantine=spark.read.schema(quarantine.schema).parquet(os.path.join(out_dir, "quarantine")),
        stats=spark.read.json(os.path.join(out_dir, "ingest_stats"), schema=stats.schema),
    )


def merge_feed(bronze_dir: str, quarantine_dir: str, feed_lines: DataFrame) -> DataFrame:
    """The bronze sessions after ``merge_feed_changes``."""
    return merge_feed_changes(bronze_dir, quarantine_dir, feed_lines)[0]


def merge_feed_changes(bronze_dir: str, quarantine_dir: str, feed_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert sessions from landed feed lines into an existing bronze folder.

    A feed copy replaces the stored one of its session id only if its origin is earlier, so the
    result equals a full ingest over both sets of lines, and repeating the merge changes nothing.
    Only the sites that gain or lose a row are rewritten (dynamic partition overwrite). If a site
    loses its last row, the whole table is rewritten, as an empty partition can't be. Bad feed items
    are appended to the quarantine unless already there (keyed by origin). Returns the merged bronze and
    the ids of the sessions that it added or replaced.
    """
    spark = feed_lines.sparkSession
    classified = classify_lines(feed_lines)
    incoming = dedupe.kept_copies(classified)
    columns = incoming.columns
    stored = spark.read.schema(incoming.schema).parquet(bronze_dir).select(*columns)
    origin = F.struct("site", "file_name", "line_no")
    present = stored.select("session_id", origin.alias("stored"))
    winners = stage_table(incoming.join(present, "session_id", "left")
                          .filter(F.col("stored").isNull() | (origin < F.col("stored"))), "winners")
    left = winners.filter("stored is not null").select(F.col("stored.site").alias("site"))
    sites = winners.select("site").union(left).distinct()
    kept_rows = stored.join(winners, "session_id", "left_anti")
    merged = stage_table(kept_rows.join(sites, "site", "left_semi").select(*columns)
                         .unionByName(winners.select(*columns)), "merged")
    emptied = not left.distinct().join(merged, "site", "left_anti").isEmpty()
    if emptied:
        merged = stage_table(kept_rows.unionByName(winners.select(*columns)), "merged")
    if not winners.isEmpty():
        write_site_time(merged, bronze_dir, "connection_time", dynamic=not emptied)
    rejects = stage_table(validity.quarantine_rows(classified), "feed_rejects")
    existing = spark.read.schema(rejects.schema).parquet(quarantine_dir)
    fresh = stage_table(rejects.join(existing.select("site", "source"), ["site", "source"], "left_anti"), "fresh")
    fresh.write.mode("append").parquet(quarantine_dir)
    bronze = spark.read.schema(incoming.schema).parquet(bronze_dir).select(*parse.BRONZE_COLUMNS)
    return bronze, winners.select("session_id")


@dataclass
class Marts:
    staged: DataFrame
    facts: DataFrame
    stations: DataFrame
    daily: DataFrame
    utilization: DataFrame
    load: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "session_facts": self.facts, "station_dim": self.stations, "daily_site": self.daily,
            "station_utilization": self.utilization, "site_load": self.load,
        }


def derive_marts(bronze: DataFrame) -> Marts:
    """The marts as lazy frames over bronze; staged sessions stay a view."""
    staged = staging.stage_sessions(bronze)
    facts = staging.session_facts(staged)
    load = intervals.site_load(intervals.spread_intervals(staged), intervals.site_zones(staged))
    return Marts(staged, facts, marts.station_dim(staged), marts.daily_site(facts),
                 marts.station_utilization(staged), load)


def write_marts(m: Marts, marts_dir: str, monthly: bool = False) -> Marts:
    """Write the five marts (fully replaced) and return frames reading the written tables.

    Session facts are written first and the other four marts are derived from the written
    facts, so the deduplication and staging behind them run once rather than once per mart.
    """
    spark = m.facts.sparkSession
    facts_path = os.path.join(marts_dir, "session_facts")
    write_site_time(m.facts, facts_path, SITE_TIME_LAYOUT["session_facts"], monthly=monthly)
    facts = spark.read.schema(m.facts.schema).parquet(facts_path).select(*m.facts.columns)
    staged = facts.select(*staging.STAGED_COLUMNS)
    derived = {
        "station_dim": marts.station_dim(staged),
        "daily_site": marts.daily_site(facts),
        "station_utilization": marts.station_utilization(staged),
        "site_load": intervals.site_load(intervals.spread_intervals(staged), intervals.site_zones(staged)),
    }
    written = {"session_facts": facts}
    for name, df in derived.items():
        path = os.path.join(marts_dir, name)
        if name in SITE_TIME_LAYOUT:
            write_site_time(df, path, SITE_TIME_LAYOUT[name], monthly=monthly)
        else:
            df.write.mode("overwrite").parquet(path)
        written[name] = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    return Marts(staged, written["session_facts"], written["station_dim"], written["daily_site"],
                 written["station_utilization"], written["site_load"])


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count."""
    rows = [(name, int(df.count())) for name, df in tables.items()]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def build_marts(bronze: DataFrame, marts_dir: str) -> tuple[Marts, DataFrame]:
    """Stage, derive and write the five marts; returns them and their row counts."""
    written = write_marts(derive_marts(bronze), marts_dir)
    return written, table_counts(bronze.sparkSession, written.by_name())


def run_data_checks(bronze: DataFrame, m: Marts) -> DataFrame:
    return checks.run_checks(bronze, m.staged, m.facts, m.stations, m.daily, m.utilization, m.load)


def report_tables(m: Marts) -> dict[str, DataFrame]:
    return {
        "observed_load_profile": report.observed_load_profile(m.load),
        "station_time_split": report.station_time_split(m.utilization),
        "request_outcomes": report.request_outcomes(m.facts),
        "fleet_summary": report.fleet_summary(m.facts, m.load, m.utilization),
    }


def write_report_tables(m: Marts, report_dir: str) -> DataFrame:
    """Write the four report tables and return their row counts."""
    spark = m.facts.sparkSession
    written = {}
    for name, df in report_tables(m).items():
        path = os.path.join(report_dir, name)
        df.write.mode("overwrite").parquet(path)
        written[name] = spark.read.schema(df.schema).parquet(path)
    return table_counts(spark, written)


def build_report_tables(bronze: DataFrame, out_dir: str) -> DataFrame:
    """Build the marts, check them, and write the report tables only if every check passes.

    Returns the row count of each table written: none after a failed check, and the report of an
    earlier run stays as it was.
    """
    m, _ = build_marts(bronze, os.path.join(out_dir, "marts"))
    if run_data_checks(bronze, m).filter(~F.col("passed")).isEmpty():
        return write_report_tables(m, os.path.join(out_dir, "report"))
    return table_counts(bronze.sparkSession, {})


# --- Publishing -----------------------------------------------------------------------------

class PublishError(RuntimeError):
    """A table failed its key check; the previous snapshot stays current."""


def new_version() -> str:
    """A snapshot version name that sorts after every earlier one."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """The published snapshot readers should use: the greatest version with a marker."""
    try:
        markers = spark.read.text(os.path.join(root, "v*", "published"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no snapshot has been published yet
    row = markers.agg(F.max("value").alias("v")).first()
    return row["v"] if row else None


def read_snapshot_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    version = current_snapshot(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return spark.read.parquet(os.path.join(root, version, name))


def key_violations(df: DataFrame, key: list[str]) -> int:
    """Rows with a null key part plus key values occurring more than once."""
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    return int(df.filter(any_null).count()) + int(checks.check_unique(df, *key).count())


def check_keys(tables: dict[str, DataFrame], version: str, keys: dict[str, list[str]] = PUBLISH_KEYS) -> None:
    """Raise ``PublishError`` if a written table breaks its key."""
    for name, key in keys.items():
        if name in tables and key_violations(tables[name], key) > 0:
            raise PublishError(f"{name}: key {key} has null or repeated values; snapshot {version} not published")


def mark_published(spark: SparkSession, root: str, version: str) -> None:
    """Write the version's marker, which makes it current."""
    spark.createDataFrame([(version,)], "value string").coalesce(1).write.text(os.path.join(root, version, "published"))


def publish(tables: dict[str, DataFrame], root: str, keys: dict[str, list[str]] = PUBLISH_KEYS) -> DataFrame:
    """Copy tables into a new versioned snapshot, check their keys, then switch readers over.

    The copy goes to a version folder no reader looks at; each written table is read back and
    its key checked; only then is the version's marker written, which makes the whole snapshot
    current at once. A failed key check raises ``PublishError`` and leaves no marker.
    """
    spark = next(iter(tables.values())).sparkSession
    version = new_version()
    written = {}
    for name, df in tables.items():
        path = os.path.join(root, version, name)
        if name in SITE_TIME_LAYOUT:
            write_site_time(df, path, SITE_TIME_LAYOUT[name])
        else:
            df.write.mode("errorifexists").parquet(path)
        written[name] = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    check_keys(written, version, keys)
    counts = table_counts(spark, written)
    mark_published(spark, root, version)
    return counts


@dataclass
class GatedResult:
    status: str
    loaded: int
    failed_checks: int
    published: bool

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.status, self.loaded, self.failed_checks, self.published)],
            "status string, loaded bigint, failed_checks bigint, published boolean")


def build_gated_snapshot(lines: DataFrame, files: DataFrame, out_dir: str) -> GatedResult:
    """Ingest, build marts, run the checks, and publish only when every check passes.

    The marts are written once, into the folder of a new version, and checked as written there. The
    report tables lie in the same folder. The marker comes last and switches readers over to all of
    them at once; an empty load or a failed check stops before it, and the previous snapshot stays.
    """
    spark = lines.sparkSession
    run_dir = os.path.join(out_dir, "runs", new_version())
    result = ingest(lines, files, os.path.join(run_dir, "ingest"))
    loaded = int(result.bronze.count())
    if loaded == 0:
        return GatedResult("empty", 0, 0, False)
    root, version = os.path.join(out_dir, "snapshots"), new_version()
    folder = os.path.join(root, version)
    m, _ = build_marts(result.bronze, folder)
    marts.site_catalog(m.facts).write.parquet(os.path.join(folder, "site_catalog"))
    tables = m.by_name() | {"site_catalog": spark.read.parquet(os.path.join(folder, "site_catalog"))}
    failed = int(run_data_checks(result.bronze, m).filter(~F.col("passed")).count())
    if failed:
        return GatedResult("failed", loaded, failed, False)
    write_report_tables(m, os.path.join(folder, "report"))
    check_keys(tables, version)
    mark_published(spark, root, version)
    return GatedResult("ok", loaded, 0, True)


def land_feed(pages: DataFrame, raw_dir: str) -> DataFrame:
    """Write each landed feed range as one JSON-lines file in its site folder.

    A range's file appears only when its write commits, and landing the same range again
    replaces it (dynamic partition overwrite on site and file). Returns the landed lines.
    """
    lines = stage_table(feed.land_feed_pages(pages), "landed")
    per_range = lines.repartition("site", "file_name").sortWithinPartitions("site", "file_name", "line_no")
    per_range.select("site", "file_name", "record").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("site", "file_name").text(raw_dir)
    return lines.withColumnRenamed("record", "body")


def replay_daily_refreshes(lines: DataFrame, files: DataFrame, pages: DataFrame, raw_dir: str) -> DataFrame:
    """What each daily refresh loaded, with the feed ranges that were in place then.

    Every complete run is stored below ``raw_dir`` once, like a raw file, and read back from there.
    """
    spark = lines.sparkSession
    runs, run_lines = feed.complete_runs(pages)
    runs = stage_table(runs, "runs")
    run_lines.repartition("site", "file_name").sortWithinPartitions("site", "file_name", "line_no") \
        .write.mode("overwrite").partitionBy("site").parquet(raw_dir)
    landed = spark.read.schema(run_lines.schema).parquet(raw_dir).select(*lines.columns)
    return refresh_history(files, classify_lines(lines), runs, classify_lines(landed))


def daily_refresh(lines: DataFrame, files: DataFrame, pages: DataFrame, out_dir: str) -> DataFrame:
    """Land complete feed ranges, then run the gated build over all raw lines together."""
    spark = lines.sparkSession
    landed = land_feed(pages, os.path.join(out_dir, "raw_feed"))
    ranges = int(landed.select("site", "file_name").distinct().count())
    feed_files = landed.groupBy("site", "file_name").agg(F.lit(None).cast("timestamp").alias("landed_at"),
                                                          F.lit(None).cast("bigint").alias("size_bytes"))
    all_lines = lines.unionByName(landed.select(*lines.columns))
    all_files = files.unionByName(feed_files.select(*files.columns))
    result = build_gated_snapshot(all_lines, all_files, out_dir)
    return spark.createDataFrame(
        [(ranges, result.status, result.loaded, result.failed_checks, result.published)],
        "landed_ranges bigint, status string, loaded bigint, failed_checks bigint, published boolean")
