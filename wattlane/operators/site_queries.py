"""Queries about one site or all sites: date ranges, summaries, load profiles, listings, pages.

A one-site query first looks up the site in the small site catalog (one row) and turns its
inclusive range of local calendar days into a half-open range of UTC instants. The bounds are
then literals, so the filter on ``connected_at_utc`` or ``interval_start_utc`` reaches the
Parquet scan (and its row-group statistics) instead of converting every row's time zone.
All-site variants join the catalog instead; it has one row per site, so adaptive execution
broadcasts it once its measured size is under the threshold.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlane.functions import local_midnight_utc, round_half_away
from wattlane.operators.marts import share_met, share_true

# Largest and smallest page a session-log request may ask for.
MAX_PAGE = 500
MIN_PAGE = 1
# Every so many rows of a site's session log, the page index stores a key.
INDEX_STEP = 1000
# Up to so many sites, a table with one narrow row per site (under 10 MB) is broadcast.
BROADCAST_SITES = 100_000
# Beyond that, the parts that each site's rows are dealt into.
SITE_PARTS = 64

LOG_COLUMNS = [
    "session_id", "station_id", "user_id", "connected_at_utc", "connected_at_local",
    "disconnected_at_utc", "connected_hours", "charging_hours", "idle_hours", "kwh_delivered",
    "kwh_requested", "request_met", "overstayed",
]
SUMMARY_COLUMNS = [
    "site", "start", "end", "days", "sessions", "identified_users", "energy_kwh",
    "avg_connected_hours", "avg_idle_hours", "share_requests_met", "share_overstayed", "peak_kw",
    "peak_at",
]


@dataclass(frozen=True)
class SiteWindow:
    """A site's inclusive local-date range and the half-open UTC range it covers."""

    site: str
    timezone: str
    start: dt.date
    end: dt.date
    t0_micros: int
    t1_micros: int

    @property
    def t0(self) -> Column:
        return F.timestamp_micros(F.lit(self.t0_micros))

    @property
    def t1(self) -> Column:
        return F.timestamp_micros(F.lit(self.t1_micros))

    def contains(self, instant: Column) -> Column:
        return (instant >= self.t0) & (instant < self.t1)


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def site_window(catalog: DataFrame, site: str, start=None, end=None) -> SiteWindow:
    """Resolve a site and an optional local-date range against the catalog.

    Missing bounds default to the site's first and last dates. Each midnight is converted on
    its own, so a range holding a clock change spans 23 or 25 hours on that day. An unknown
    site, or an end before the start, raises ``ValueError``.
    """
    start, end = _as_date(start), _as_date(end)
    first = catalog.filter(F.col("site") == F.lit(site)).select(
        "timezone",
        F.coalesce(F.lit(start).cast("date"), F.col("first_date")).alias("s"),
        F.coalesce(F.lit(end).cast("date"), F.col("last_date")).alias("e"),
    )
    rows = first.select(
        "timezone", "s", "e",
        F.unix_micros(local_midnight_utc(F.col("s"), F.col("timezone"))).alias("t0"),
        F.unix_micros(local_midnight_utc(F.date_add("e", 1), F.col("timezone"))).alias("t1"),
    ).limit(1).collect()
    if not rows:
        raise ValueError(f"unknown site: {site!r}")
    r = rows[0]
    if r["e"] < r["s"]:
        raise ValueError(f"end {r['e']} is before start {r['s']}")
    return SiteWindow(site, r["timezone"], r["s"], r["e"], r["t0"], r["t1"])


def catalog_windows(catalog: DataFrame, start=None, end=None) -> DataFrame:
    """Every site's window: start, end and the UTC bounds t0, t1.

    Missing bounds default to each site's own first and last dates.
    """
    dated = catalog.select(
        "site", "timezone",
        F.coalesce(F.lit(_as_date(start)).cast("date"), F.col("first_date")).alias("start"),
        F.coalesce(F.lit(_as_date(end)).cast("date"), F.col("last_date")).alias("end"),
    )
    return dated.select(
        "*",
        local_midnight_utc(F.col("start"), F.col("timezone")).alias("t0"),
        local_midnight_utc(F.date_add("end", 1), F.col("timezone")).alias("t1"),
    )


def within_windows(rows: DataFrame, windows: DataFrame, instant: str) -> DataFrame:
    """The rows whose ``instant`` lies in their site's window, never gathered by site.

    The windows are counted first. Up to ``BROADCAST_SITES`` of them go to every task, so the rows
    stay where they are. Beyond that, both sides are dealt by site and one of ``SITE_PARTS`` parts,
    which splits a busy site over many tasks.
    """
    bounds = windows.select("site", "t0", "t1")
    if bounds.count() <= BROADCAST_SITES:
        joined = rows.join(F.broadcast(bounds), "site")
    else:
        part = F.pmod(F.xxhash64(instant), F.lit(SITE_PARTS)).cast("int").alias("part")
        parts = bounds.select("*", F.explode(F.sequence(F.lit(0), F.lit(SITE_PARTS - 1))).alias("part"))
        joined = rows.select("*", part).join(parts, ["site", "part"])
    return joined.filter((F.col(instant) >= F.col("t0")) & (F.col(instant) < F.col("t1"))).select(*rows.columns)


def sessions_in_local_range(facts: DataFrame, window: SiteWindow) -> DataFrame:
    """The site's sessions that connected within the window's UTC range."""
    return facts.filter((F.col("site") == F.lit(window.site)) & window.contains(F.col("connected_at_utc"))) \
        .select("session_id", "connected_at_utc", "local_date", "station_id")


def daily_range(daily: DataFrame, window: SiteWindow) -> DataFrame:
    """The site's daily rows with start <= local_date <= end, in date order; gaps stay gaps."""
    return daily.filter(
        (F.col("site") == F.lit(window.site))
        & F.col("local_date").between(F.lit(window.start), F.lit(window.end))
    ).orderBy("local_date")


def _session_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("identified_users"),
        F.coalesce(F.sum("kwh_delivered"), F.lit(0.0)).alias("energy_kwh"),
        F.avg("connected_hours").alias("avg_connected_hours"),
        F.avg("idle_hours").alias("avg_idle_hours"),
        share_met(F.col("has_request"), F.col("request_met")).alias("share_requests_met"),
        F.when(F.count(F.lit(1)) > 0, share_true(F.col("overstayed"))).alias("share_overstayed"),
    ]


def _peak_measures() -> list[Column]:
    return [
        F.max("power_kw").alias("peak_kw"),
        F.max_by("interval_start_local", F.struct(F.col("power_kw"), -F.unix_micros("interval_start_utc")))
        .alias("peak_at"),
    ]


def site_summary(facts: DataFrame, load: DataFrame, window: SiteWindow) -> DataFrame:
    """One unrounded row for a site and range; zero counts and null means when it is empty.

    Sessions are chosen by connection instant and load rows by bucket instant, each within the
    same UTC range. Both sides are global aggregates (always one row) joined on the site.
    """
    key = F.lit(window.site).alias("site")
    sessions = facts.filter((F.col("site") == F.lit(window.site)) & window.contains(F.col("connected_at_utc"))) \
        .agg(*_session_measures()).select(key, "*")
    peaks = load.filter((F.col("site") == F.lit(window.site)) & window.contains(F.col("interval_start_utc"))) \
        .agg(*_peak_measures()).select(key, "*")
    days = (window.end - window.start).days + 1
    return sessions.join(peaks, "site").select(
        "site",
        F.lit(window.start).alias("start"),
        F.lit(window.end).alias("end"),
        F.lit(days).cast("int").alias("days"),
        *SUMMARY_COLUMNS[4:],
    )


def site_summaries_all(facts: DataFrame, load: DataFrame, catalog: DataFrame, start=None, end=None) -> DataFrame:
    """``site_summary`` for every catalog site in one job, each over its whole history by default.

    Sessions and load rows are aggregated per site before they meet, and every site keeps a row.
    Pass a stored catalog, as its rows are counted first.
    """
    windows = catalog_windows(catalog, start, end)
    sessions = within_windows(facts, windows, "connected_at_utc").groupBy("site").agg(*_session_measures())
    peaks = within_windows(load, windows, "interval_start_utc").groupBy("site").agg(*_peak_measures())
    out = windows.join(sessions, "site", "left").join(peaks, "site", "left")
    return out.select(
        "site", "start", "end",
        (F.datediff("end", "start") + 1).cast("int").alias("days"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.col("identified_users"), F.lit(0)).cast("bigint").alias("identified_users"),
        F.coalesce(F.col("energy_kwh"), F.lit(0.0)).alias("energy_kwh"),
        *SUMMARY_COLUMNS[7:],
    )


def calendar_day_counts(start: Column, end: Column) -> tuple[Column, Column]:
    """Weekdays and weekend days in the inclusive range [start, end]."""
    days = F.sequence(start, end)
    weekend = F.size(F.filter(days, lambda d: F.weekday(d) >= 5))
    return (F.size(days) - weekend).cast("int"), weekend.cast("int")


def calendar_day_counts_for(catalog: DataFrame, window: SiteWindow) -> DataFrame:
    """One row: the weekdays and weekend days of the window's dates, with or without data."""
    weekdays, weekend = calendar_day_counts(F.lit(window.start), F.lit(window.end))
    return catalog.filter(F.col("site") == F.lit(window.site)).limit(1).select(
        weekdays.alias("weekdays"), weekend.alias("weekend_days"))


def _slot(local: Column) -> Column:
    return (F.hour(local) * 4 + F.floor(F.minute(local) / 15)).cast("int")


def _slot_label(slot: Column) -> Column:
    return F.format_string("%02d:%02d", (slot / 4).cast("int"), (slot % 4) * 15)


def _slot_sums(load: DataFrame, keys: list[str]) -> DataFrame:
    local = F.col("interval_start_local")
    weekend = F.weekday(F.to_date(local)) >= 5
    kw = F.col("power_kw")
    return load.groupBy(*keys, _slot(local).alias("slot")).agg(
        F.sum(F.when(~weekend, kw)).alias("wd_sum"),
        F.max(F.when(~weekend, kw)).alias("wd_max"),
        F.sum(F.when(weekend, kw)).alias("we_sum"),
        F.max(F.when(weekend, kw)).alias("we_max"),
    )


def _profile_values(sums_prefix: str = "") -> list[Column]:
    def mean(total: str, days: str) -> Column:
        return round_half_away(
            F.coalesce(F.when(F.col(days) > 0, F.col(total) / F.col(days)), F.lit(0.0)), 3)

    def peak(col: str) -> Column:
        return round_half_away(F.coalesce(F.col(col), F.lit(0.0)), 3)

    return [
        mean("wd_sum", "weekdays").alias("weekday_avg_kw"),
        peak("wd_max").alias("weekday_max_kw"),
        mean("we_sum", "weekend_days").alias("weekend_avg_kw"),
        peak("we_max").alias("weekend_max_kw"),
    ]


def load_profile(load: DataFrame, catalog: DataFrame, window: SiteWindow) -> DataFrame:
    """The site's 96 local quarter-hour slots: weekday and weekend mean and peak power.

    Means divide by calendar days of each type in the range, so a day without load counts as
    0 kW; the repeated autumn hour adds into the same slots. All 96 slots are present.
    """
    rows = load.filter((F.col("site") == F.lit(window.site)) & window.contains(F.col("interval_start_utc")))
    sums = _slot_sums(rows, [])
    weekdays, weekend = calendar_day_counts(F.lit(window.start), F.lit(window.end))
    spine = catalog.filter(F.col("site") == F.lit(window.site)).limit(1).select(
        F.explode(F.sequence(F.lit(0), F.lit(95))).alias("slot"),
        weekdays.alias("weekdays"), weekend.alias("weekend_days"))
    out = spine.join(sums, "slot", "left")
    return out.select(
        "slot", _slot_label(F.col("slot")).alias("time"), "weekdays", "weekend_days", *_profile_values()
    ).orderBy("slot")


def load_profiles_all_sites(load: DataFrame, catalog: DataFrame, start=None, end=None) -> DataFrame:
    """Every site's 96-slot profile in one job, each over its whole date span by default."""
    windows = catalog_windows(catalog, start, end)
    sums = _slot_sums(within_windows(load, windows, "interval_start_utc"), ["site"])
    weekdays, weekend = calendar_day_counts(F.col("start"), F.col("end"))
    spine = windows.select(
        "site", F.explode(F.sequence(F.lit(0), F.lit(95))).alias("slot"),
        weekdays.alias("weekdays"), weekend.alias("weekend_days"))
    out = spine.join(sums, ["site", "slot"], "left")
    return out.select(
        "site", "slot", _slot_label(F.col("slot")).alias("time"), "weekdays", "weekend_days",
        *_profile_values())


def peak_demand(load: DataFrame) -> DataFrame:
    """Each site's highest 15-minute power with the bucket's UTC and local start.

    ``max_by`` keeps one candidate per site and task, so the aggregate is combined map-side;
    among equal powers the earliest bucket wins.
    """
    best = F.max_by(F.struct("interval_start_utc", "interval_start_local"),
                    F.struct(F.col("power_kw"), -F.unix_micros("interval_start_utc")))
    return load.groupBy("site").agg(F.max("power_kw").alias("power_kw"), best.alias("b")).select(
        "site", "power_kw", F.col("b.interval_start_utc").alias("interval_start_utc"),
        F.col("b.interval_start_local").alias("interval_start_local"))


LISTING_COLUMNS = [
    "station_id", "space_id", "sessions", "total_kwh", "occupied_share", "charging_share",
    "idle_share_of_occupied", "first_session_date", "last_session_date",
]


def station_listings(utilization: DataFrame, stations: DataFrame, site: str | None = None) -> DataFrame:
    """Stations with shares, counts, energy and active dates, ranked within their site.

    The rank window is partitioned by site and holds one row per station, so its largest
    group is the station count of the biggest site, not its session count.
    """
    util = utilization if site is None else utilization.filter(F.col("site") == F.lit(site))
    dims = stations.select("station_id", "space_id", "total_kwh", "first_session_date", "last_session_date")
    joined = util.join(dims, "station_id")
    order = Window.partitionBy("site").orderBy(F.col("occupied_share").desc(), F.col("station_id").asc())
    return joined.select("site", F.row_number().over(order).cast("int").alias("position"), *LISTING_COLUMNS)


def station_listing(utilization: DataFrame, stations: DataFrame, catalog: DataFrame, site: str) -> DataFrame:
    """One site's station listing, most occupied first; an unknown site is an error."""
    site_window(catalog, site)
    return station_listings(utilization, stations, site).drop("site").orderBy("position")


def _log_order() -> list[Column]:
    return [F.col("connected_at_utc").desc(), F.col("session_id").desc()]


def _before(after: tuple | None) -> Column:
    """Rows strictly below a (connected_at_utc, session_id) key in the descending log order.

    Written as an expanded OR of plain comparisons, which Parquet filters can use.
    """
    if after is None:
        return F.lit(True)
    ts, sid = after
    t = F.lit(ts).cast("timestamp") if not isinstance(ts, Column) else ts
    return (F.col("connected_at_utc") < t) | ((F.col("connected_at_utc") == t) & (F.col("session_id") < F.lit(sid)))


def session_candidates(facts: DataFrame, window: SiteWindow, station: str | None = None) -> DataFrame:
    cond = (F.col("site") == F.lit(window.site)) & window.contains(F.col("connected_at_utc"))
    if station is not None:
        cond = cond & (F.col("station_id") == F.lit(station))
    return facts.filter(cond)


def session_page(facts: DataFrame, window: SiteWindow, station: str | None = None, limit: int = 50,
                 after: tuple | None = None) -> DataFrame:
    """One keyset page of the site's session log, newest first, and whether more rows follow.

    The plan is a pruned scan and a top-(limit + 1); the extra row only sets ``has_more``.
    """
    if not MIN_PAGE <= int(limit) <= MAX_PAGE:
        raise ValueError(f"limit must be between {MIN_PAGE} and {MAX_PAGE}, got {limit}")
    top = session_candidates(facts, window, station).filter(_before(after)) \
        .orderBy(*_log_order()).limit(int(limit) + 1).select(*LOG_COLUMNS)
    ranked = top.select("*", F.row_number().over(Window.orderBy(*_log_order())).alias("position"))
    more = F.max("position").over(Window.partitionBy()) > F.lit(int(limit))
    return ranked.select(F.col("position").cast("int").alias("position"), *LOG_COLUMNS, more.alias("has_more")) \
        .filter(F.col("position") <= F.lit(int(limit)))


def first_pages_all_sites(facts: DataFrame, catalog: DataFrame, start=None, end=None, limit: int = 50) -> DataFrame:
    """The first page of every site's session log.

    Spark keeps only each task's newest ``limit`` rows of a site before it shuffles them.
    """
    newest = Window.partitionBy("site").orderBy(*_log_order())
    return within_windows(facts, catalog_windows(catalog, start, end), "connected_at_utc") \
        .select("site", F.row_number().over(newest).alias("position"), *LOG_COLUMNS) \
        .filter(F.col("position") <= limit)


def _checked_page(page: int, size: int) -> int:
    """The number of rows before a page; ``ValueError`` if there is no such page."""
    if int(page) < 1:
        raise ValueError(f"page must be 1 or more, got {page}")
    if not MIN_PAGE <= int(size) <= MAX_PAGE:
        raise ValueError(f"size must be between {MIN_PAGE} and {MAX_PAGE}, got {size}")
    return (int(page) - 1) * int(size)


def _numbered(rows: DataFrame, skip: int) -> DataFrame:
    pos = F.row_number().over(Window.orderBy(*_log_order())) + F.lit(skip)
    return rows.select(pos.cast("int").alias("position"), *LOG_COLUMNS)


def session_page_offset(facts: DataFrame, window: SiteWindow, page: int = 3, size: int = 50) -> DataFrame:
    """The same log order addressed by page number, with each row's place in the whole order."""
    skip = _checked_page(page, size)
    return _numbered(session_candidates(facts, window).orderBy(*_log_order()).offset(skip).limit(int(size)), skip)


def log_positions(sessions: DataFrame, keys: list[str]) -> DataFrame:
    """Number rows 1.. within each ``keys`` group in the session-log order, without one big task.

    Rows are ranked within UTC days (bounded groups), and each day's offset is the count of the
    group's rows on later days, computed over the small per-day count table. Adds ``rank``.
    """
    day = F.floor(F.unix_seconds("connected_at_utc") / 86400).alias("utc_day")
    with_day = sessions.select("*", day)
    in_day = Window.partitionBy(*keys, "utc_day").orderBy(*_log_order())
    ranked = with_day.select("*", F.row_number().over(in_day).alias("rank_in_day"))
    counts = with_day.groupBy(*keys, "utc_day").agg(F.count(F.lit(1)).alias("n"))
    later = Window.partitionBy(*keys).orderBy(F.col("utc_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "utc_day", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("offset"))
    return ranked.join(offsets, [*keys, "utc_day"]).select(
        *sessions.columns, (F.col("offset") + F.col("rank_in_day")).alias("rank"))


def page_index(facts: DataFrame, step: int = INDEX_STEP) -> DataFrame:
    """Every ``step``-th key of each site's session log and its ``rank`` (1 is the newest session)."""
    ranked = log_positions(facts.select("site", "session_id", "connected_at_utc"), ["site"])
    return ranked.filter((F.col("rank") - 1) % step == 0)


def session_page_by_index(facts: DataFrame, index: DataFrame, window: SiteWindow, page: int = 3,
                          size: int = 50) -> DataFrame:
    """``session_page_offset`` with the help of the log's stored ``page_index``.

    The index tells between which two of its keys the page lies, so only the sessions between them are
    read, however deep the page is. What precedes the window is counted the same way.
    """
    skip = _checked_page(page, size)
    marks = index.filter(F.col("site") == F.lit(window.site)).select(
        "rank", "session_id", F.unix_micros("connected_at_utc").alias("micros"))
    mark = F.struct("rank", "micros", "session_id")

    def reached(after) -> Column:
        """From the key ``after`` on, itself included, in the log's order."""
        t = F.timestamp_micros(F.lit(after["micros"]))
        return (F.col("connected_at_utc") <= t) & ((F.col("connected_at_utc") < t) | (F.col("session_id") <= F.lit(after["session_id"])))

    site = facts.filter(F.col("site") == F.lit(window.site))
    newer = marks.filter(F.col("micros") >= window.t1_micros).agg(F.max(mark).alias("m")).first()["m"]
    before = 0 if newer is None else newer["rank"] - 1 + site.filter(
        reached(newer) & (F.col("connected_at_utc") >= window.t1)).count()
    first, last = before + skip + 1, before + skip + int(size)
    ends = marks.agg(F.max(F.when(F.col("rank") <= first, mark)).alias("start"),
                     F.min(F.when(F.col("rank") > last, mark)).alias("end")).first()
    rows = session_candidates(facts, window)
    if ends["start"] is not None:
        rows = rows.filter(reached(ends["start"]))
    if ends["end"] is not None:
        rows = rows.filter((F.col("connected_at_utc") >= F.timestamp_micros(F.lit(ends["end"]["micros"]))) & ~reached(ends["end"]))
    # Rows of the range that precede the page; those before the window are filtered out already.
    ahead = first - max(ends["start"]["rank"] if ends["start"] is not None else 1, before + 1)
    return _numbered(rows.orderBy(*_log_order()).offset(ahead).limit(int(size)), skip)


def page_through_sessions(facts: DataFrame, window: SiteWindow, limit: int = 37) -> DataFrame:
    """Every session of the site with the keyset page and place it gets when the whole log is
    walked with ``limit`` rows a page, starting from no cursor until a page has no successor.

    Following the cursors page by page visits the log in order, so page and place follow from
    each row's position in the order; computing positions directly needs no loop of jobs.
    """
    if not MIN_PAGE <= int(limit) <= MAX_PAGE:
        raise ValueError(f"limit must be between {MIN_PAGE} and {MAX_PAGE}, got {limit}")
    rows = session_candidates(facts, window).select("site", "session_id", "connected_at_utc")
    ranked = log_positions(rows, ["site"])
    r0 = F.col("rank") - 1
    return ranked.select(
        "session_id",
        (F.floor(r0 / F.lit(int(limit))) + 1).cast("int").alias("page"),
        (r0 % F.lit(int(limit)) + 1).cast("int").alias("position_in_page"),
        "connected_at_utc",
    )
