"""Every query as a function of (spark, data_dir), with its usual parameters as defaults.

``data_dir`` holds the raw input tables ``session_lines``, ``raw_files`` and ``feed_pages``
as Parquet. Each function derives what it needs from them lazily (see ``Derived``) and
returns a DataFrame; jobs that write tables put them below the cluster's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane.operators import (
    active_drivers, checks, dedupe, download_coverage, field_profile, parse, site_capacity,
    site_queries as sq, staging, station_health, stay_model, validity,
)
from wattlane.operators.load_forecast import forecast_load
from wattlane.plans import jobs
from wattlane.plans.derive import Derived
from wattlane.plans.serving import SnapshotReader
from wattlane.plans.stage import stage_table
from wattlane.session import configure, work_dir
from wattlane.sources import feed, tables

# The site the one-site queries look at unless told otherwise: the busiest site.
DEFAULT_SITE = "civic_main"


def _derived(spark: SparkSession, data_dir: str) -> Derived:
    configure(spark)
    return Derived(spark, data_dir)


def _out(spark: SparkSession, name: str) -> str:
    return work_dir(spark, "jobs", name, uuid.uuid4().hex)


# --- Raw lines, parsing and validity ----------------------------------------------------------

def scan_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir).scanned


def flatten_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir).flat


def latest_request(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse.latest_request(_derived(spark, data_dir).flat)


def flag_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir)
    return d.classified.filter(F.col("error").isNull()).select(*parse.LINE_KEY, "session_id", "reasons")


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field and value type of the raw records, and when each first landed."""
    d = _derived(spark, data_dir)
    return field_profile.raw_field_profile(d.scanned, d.files)


def bronze_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir).bronze


def duplicate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.duplicate_sessions(_derived(spark, data_dir).classified)


def file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir)
    return dedupe.file_quality(d.files, d.lines, d.classified, d.kept)


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validity.quarantine_reason_counts(_derived(spark, data_dir).quarantine)


# --- Ingest jobs ------------------------------------------------------------------------------

def _ingest(spark: SparkSession, data_dir: str) -> jobs.IngestResult:
    d = _derived(spark, data_dir)
    return jobs.ingest(d.lines, d.files, _out(spark, "ingest"), classified=d.classified)


def ingest_raw_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir).bronze


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir).quarantine


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir).stats


# --- The feed ---------------------------------------------------------------------------------

def feed_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_fetch_status(_derived(spark, data_dir).feed)


def missing_download_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of each site that neither a complete file nor a landed feed range covers."""
    d = _derived(spark, data_dir)
    return download_coverage.missing_download_ranges(d.files, feed.feed_fetch_status(d.feed))


def land_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir)
    landed = jobs.land_feed(d.feed, _out(spark, "raw_feed"))
    return landed.withColumnRenamed("body", "record")


def merge_feed_into_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir)
    out = _out(spark, "merge")
    jobs.ingest(d.lines, d.files, out, classified=d.classified)
    return jobs.merge_feed(f"{out}/bronze", f"{out}/quarantine", feed.feed_lines(d.feed))


def reconcile_feed_with_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir)
    from_feed = Derived(spark, data_dir, lines=feed.feed_lines(d.feed))
    return dedupe.reconcile(d.bronze, from_feed.bronze)


# --- Staging and marts ------------------------------------------------------------------------

def stage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir).staged


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir).facts


def station_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir).stations


def daily_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir).daily


def station_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir).utilization


def site_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir).catalog


def spread_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir).pieces


def site_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship query: each site's 15-minute load curve."""
    return _derived(spark, data_dir).load


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, counts = jobs.build_marts(_derived(spark, data_dir).bronze, _out(spark, "marts"))
    return counts


# --- Checks -----------------------------------------------------------------------------------

def check_energy_conserved(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir)
    return checks.check_energy_conserved(d.staged, d.load)


def run_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir)
    return jobs.run_data_checks(d.bronze, jobs.derive_marts(d.bronze))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_null(_derived(spark, data_dir).facts, "user_id", keep=["session_id", "site"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique(_derived(spark, data_dir).valid, "session_id")


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_non_negative(_derived(spark, data_dir).parsed, "kwh_delivered",
                                     keep=[*parse.LINE_KEY, "session_id", "kwh_delivered"])


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_between(_derived(spark, data_dir).parsed, checks.plugged_in_hours(), 0, 72,
                                keep=[*parse.LINE_KEY, "session_id"], name="hours")


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_expression(_derived(spark, data_dir).parsed, "done_charging_time <= disconnect_time",
                                   keep=[*parse.LINE_KEY, "session_id"])


# --- Gated build, publishing and the daily refresh --------------------------------------------

def build_gated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir)
    return jobs.build_gated_snapshot(d.lines, d.files, _out(spark, "gated")).frame(spark)


def _publish(spark: SparkSession, data_dir: str, root: str, keys: dict[str, list[str]] = jobs.PUBLISH_KEYS) -> DataFrame:
    """Publish the marts, the site table and the page index; returns the row counts of what has a key."""
    d = _derived(spark, data_dir).store_facts()
    counts = jobs.publish({
        "session_facts": d.facts, "station_dim": d.stations, "daily_site": d.daily,
        "station_utilization": d.utilization, "site_load": d.load, "site_catalog": d.catalog,
        "session_page_index": sq.page_index(d.facts),
    }, root, keys)
    return counts.filter(F.col("table_name").isin(list(keys)))


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, data_dir, _out(spark, "snapshots"))


def serve_site_pages(spark: SparkSession, data_dir: str, start="2026-03-02", end="2026-03-15") -> DataFrame:
    """Publish once, then answer the page of every site from the published tables alone."""
    root = _out(spark, "snapshots")
    _publish(spark, data_dir, root)
    return SnapshotReader(spark, root).site_pages(start, end)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir)
    return jobs.daily_refresh(d.lines, d.files, d.feed, _out(spark, "daily"))


def replay_daily_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each daily refresh since the first download loaded."""
    d = _derived(spark, data_dir)
    return jobs.replay_daily_refreshes(d.lines, d.files, d.feed, _out(spark, "raw_feed"))


def build_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.build_report_tables(_derived(spark, data_dir).bronze, _out(spark, "report"))


# --- Report tables ----------------------------------------------------------------------------


def request_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.request_shortfall(_derived(spark, data_dir).facts)


# --- Site queries -----------------------------------------------------------------------------

def site_tables(spark: SparkSession, data_dir: str) -> SnapshotReader:
    """The published tables of a data folder, which all queries about one site read.

    If none were published for the folder's present files, they are published now. So the first request
    after new files pays for a build, and every later one, of other sessions too, reads only its site.
    """
    configure(spark)
    root = work_dir(spark, "published", tables.files_digest(spark, f"{data_dir}/session_lines.parquet"))
    if jobs.current_snapshot(spark, root) is None:
        # A site's stations are listed even if another site has a station of the same name.
        _publish(spark, data_dir, root, jobs.PUBLISH_KEYS | {"station_utilization": ["station_id", "site"]})
    return SnapshotReader(spark, root)


def sessions_in_local_range(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE,
                            start="2025-10-27", end="2025-11-09") -> DataFrame:
    return site_tables(spark, data_dir).sessions_in_local_range(site, start, end)


def daily_range(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE,
                start="2025-10-27", end="2025-11-09") -> DataFrame:
    return site_tables(spark, data_dir).daily_range(site, start, end)


def site_summary(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE,
                 start="2025-10-27", end="2025-11-09") -> DataFrame:
    return site_tables(spark, data_dir).site_summary(site, start, end)


def site_summaries_all(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir).store_facts()
    return sq.site_summaries_all(d.facts, d.load, d.catalog)


def calendar_day_counts(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE,
                        start="2026-03-02", end="2026-03-15") -> DataFrame:
    reader = site_tables(spark, data_dir)
    return sq.calendar_day_counts_for(reader.table("site_catalog"), reader.window(site, start, end))


def load_profile(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE,
                 start="2026-03-02", end="2026-03-15") -> DataFrame:
    return site_tables(spark, data_dir).load_profile(site, start, end)


def load_profiles_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir).store_facts()
    return sq.load_profiles_all_sites(d.load, d.catalog)


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return sq.peak_demand(_derived(spark, data_dir).load)


def station_listing(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    return site_tables(spark, data_dir).station_listing(site)


def station_listings_all_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir)
    return sq.station_listings(d.utilization, d.stations)


def session_page(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE, start=None, end=None,
                 station: str | None = None, limit: int = 50, after: tuple | None = None) -> DataFrame:
    return site_tables(spark, data_dir).session_page(site, start, end, station, limit, after)


def session_page_offset(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE, start="2025-10-01",
                        end="2026-03-31", page: int = 3, size: int = 50) -> DataFrame:
    return site_tables(spark, data_dir).session_page_by_number(site, start, end, page, size)


def page_through_sessions(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE,
                          limit: int = 37) -> DataFrame:
    return site_tables(spark, data_dir).page_through_sessions(site, limit)


# --- Analyses ---------------------------------------------------------------------------------


def least_site_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the lowest peak that controlled charging could have reached."""
    return site_capacity.least_site_peak(_derived(spark, data_dir).staged)


def station_power_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_health.power_drops(_derived(spark, data_dir).staged)


def silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_health.silent_stations(_derived(spark, data_dir).store_facts().staged)


def rolling_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct drivers of the last 7 and 30 days, answered from stored daily summaries."""
    summaries = stage_table(active_drivers.driver_summaries(_derived(spark, data_dir).facts), "driver_summaries")
    return active_drivers.rolling_active_drivers(summaries)


def forecast_site_load(spark: SparkSession, data_dir: str,
                       cut: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    d = _derived(spark, data_dir).store_facts()
    return forecast_load(d.load, d.catalog, cut)


def predict_stay_hours(spark: SparkSession, data_dir: str, split_date: str = "2026-04-01") -> DataFrame:
    return stay_model.fit_and_predict(_derived(spark, data_dir).facts, split_date)
