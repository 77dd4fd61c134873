"""Site queries: local-date windows across clock changes, summaries, profiles and paging."""

from __future__ import annotations

import datetime as dt

import pytest

from wattlane.operators import site_queries as sq
from wattlane.plans.derive import Derived

SITE = "civic_main"


@pytest.fixture(scope="module")
def derived(spark, data_root):
    return Derived(spark, f"{data_root}/sf0.01")


def test_window_spans_clock_change(spark, derived):
    zone = derived.catalog.filter(f"site = '{SITE}'").first()["timezone"]
    w = sq.site_window(derived.catalog, SITE, "2025-11-02", "2025-11-02")
    hours = (w.t1_micros - w.t0_micros) / 3.6e9
    if zone in ("America/Los_Angeles", "America/New_York", "America/Chicago", "America/Denver"):
        assert hours == 25
    w2 = sq.site_window(derived.catalog, SITE, "2025-11-03", "2025-11-03")
    assert (w2.t1_micros - w2.t0_micros) / 3.6e9 == 24


def test_bad_requests_raise(derived):
    with pytest.raises(ValueError):
        sq.site_window(derived.catalog, "no_such_site")
    with pytest.raises(ValueError):
        sq.site_window(derived.catalog, SITE, "2025-11-09", "2025-11-01")
    w = sq.site_window(derived.catalog, SITE)
    with pytest.raises(ValueError):
        sq.session_page(derived.facts, w, limit=0)
    with pytest.raises(ValueError):
        sq.session_page(derived.facts, w, limit=501)


def test_summary_equals_summed_days(derived):
    w = sq.site_window(derived.catalog, SITE, "2025-10-27", "2025-11-09")
    summary = sq.site_summary(derived.facts, derived.load, w).first()
    days = sq.daily_range(derived.daily, w).collect()
    assert summary["sessions"] == sum(r["sessions"] for r in days)
    assert abs(summary["energy_kwh"] - sum(r["energy_kwh"] for r in days)) < 0.01
    assert summary["days"] == 14
    assert [r["local_date"] for r in days] == sorted(r["local_date"] for r in days)
    listed = sq.sessions_in_local_range(derived.facts, w).count()
    assert listed == summary["sessions"]


def test_empty_range_summary(derived):
    w = sq.site_window(derived.catalog, SITE, "2020-01-01", "2020-01-02")
    row = sq.site_summary(derived.facts, derived.load, w).first()
    assert row["sessions"] == 0 and row["energy_kwh"] == 0.0
    assert row["avg_connected_hours"] is None and row["peak_kw"] is None


def test_all_site_summaries_match_single(derived):
    all_rows = {r["site"]: r.asDict() for r in sq.site_summaries_all(derived.facts, derived.load, derived.catalog)
                .collect()}
    one = sq.site_summary(derived.facts, derived.load, sq.site_window(derived.catalog, SITE)).first().asDict()
    mine = all_rows[SITE]
    for k in ("sessions", "identified_users", "days", "start", "end"):
        assert mine[k] == one[k]
    assert abs(mine["energy_kwh"] - one["energy_kwh"]) < 1e-6
    assert mine["peak_kw"] == one["peak_kw"]


def test_calendar_counts_and_profile(derived):
    w = sq.site_window(derived.catalog, SITE, "2026-03-02", "2026-03-15")
    counts = sq.calendar_day_counts_for(derived.catalog, w).first()
    assert (counts["weekdays"], counts["weekend_days"]) == (10, 4)
    profile = sq.load_profile(derived.load, derived.catalog, w).collect()
    assert [r["slot"] for r in profile] == list(range(96))
    assert profile[0]["time"] == "00:00" and profile[95]["time"] == "23:45"
    rows = derived.load.filter(f"site = '{SITE}'").filter(w.contains(derived.load["interval_start_utc"])).collect()
    total_kw = sum(r["power_kw"] for r in rows)
    profile_kw = sum(r["weekday_avg_kw"] * 10 + r["weekend_avg_kw"] * 4 for r in profile)
    assert abs(profile_kw - total_kw) <= 0.002 * max(total_kw, 1) + 0.05 * 96


def test_keyset_offset_and_walk_agree(derived):
    w = sq.site_window(derived.catalog, SITE, "2025-10-01", "2026-03-31")
    pages, after = [], None
    while True:
        page = sq.session_page(derived.facts, w, limit=50, after=after).collect()
        pages.append(page)
        if not page or not page[0]["has_more"]:
            break
        after = (page[-1]["connected_at_utc"], page[-1]["session_id"])
    walked = [r["session_id"] for p in pages for r in p]
    assert len(walked) == len(set(walked)) == sq.sessions_in_local_range(derived.facts, w).count()
    for n in (1, 3):
        offset = sq.session_page_offset(derived.facts, w, page=n, size=50).collect()
        assert [r["session_id"] for r in offset] == [r["session_id"] for r in pages[n - 1]]
        assert [r["position"] for r in offset] == list(range((n - 1) * 50 + 1, (n - 1) * 50 + 1 + len(offset)))
    keys = [(r["connected_at_utc"], r["session_id"]) for p in pages for r in p]
    assert keys == sorted(keys, reverse=True)


def test_page_through_matches_keyset(derived):
    w = sq.site_window(derived.catalog, SITE)
    rows = sorted(sq.page_through_sessions(derived.facts, w, limit=37).collect(),
                  key=lambda r: (r["page"], r["position_in_page"]))
    first = sq.session_page(derived.facts, w, limit=37).collect()
    assert [r["session_id"] for r in rows[:37]] == [r["session_id"] for r in first]
    keys = [(r["connected_at_utc"], r["session_id"]) for r in rows]
    assert keys == sorted(keys, reverse=True)
    counts = {}
    for r in rows:
        counts[r["page"]] = counts.get(r["page"], 0) + 1
    assert all(c == 37 for p, c in counts.items() if p != max(counts))


def test_station_listing_order(derived):
    listing = sq.station_listing(derived.utilization, derived.stations, derived.catalog, SITE).collect()
    keys = [(-r["occupied_share"], r["station_id"]) for r in listing]
    assert keys == sorted(keys)
    assert [r["position"] for r in listing] == list(range(1, len(listing) + 1))


def test_peak_demand_is_site_maximum(derived):
    peaks = {r["site"]: r for r in sq.peak_demand(derived.load).collect()}
    maxima = {r["site"]: r["m"] for r in derived.load.groupBy("site").agg({"power_kw": "max"})
              .withColumnRenamed("max(power_kw)", "m").collect()}
    assert {s: r["power_kw"] for s, r in peaks.items()} == maxima


def test_pages_by_index_equal_pages_by_offset(derived):
    """First, middle and last pages and the one after, with keys stored before, at and after where pages begin."""
    facts = derived.facts.filter(f"site = '{SITE}'").coalesce(1).cache()
    index = sq.page_index(facts, step=7).coalesce(1).cache()
    for start, end, size in [(None, None, 50), ("2025-10-01", "2026-02-15", 9), ("2020-01-01", "2020-01-02", 5)]:
        w = sq.site_window(derived.catalog, SITE, start, end)
        pages = -(-sq.session_candidates(facts, w).count() // size)
        for page in {1, pages // 2 + 1, max(pages, 1), pages + 1}:
            assert sq.session_page_by_index(facts, index, w, page, size).collect() \
                == sq.session_page_offset(facts, w, page, size).collect()
    with pytest.raises(ValueError):
        sq.session_page_by_index(facts, index, w, page=0)


def test_sessions_of_one_second_are_paged_by_id(spark):
    """Made-up sessions that all connect at the same time."""
    at = dt.datetime(2026, 1, 5, 12)
    columns = {c: "cast(null as double)" for c in sq.LOG_COLUMNS} | {"session_id": "session_id", "connected_at_utc": "connected_at_utc"}
    facts = spark.createDataFrame([("s", f"id{k:03d}", at) for k in range(40)], "site string, session_id string, connected_at_utc timestamp") \
        .selectExpr("site", *[f"{v} as {k}" for k, v in columns.items()])
    w = sq.SiteWindow("s", "UTC", at.date(), at.date(), 0, 4_000_000_000_000_000)
    index = sq.page_index(facts, step=6)
    found = [r.session_id for page in (1, 2, 6) for r in sq.session_page_by_index(facts, index, w, page, 7).collect()]
    newest_first = [f"id{k:03d}" for k in reversed(range(40))]
    assert found == newest_first[:14] + newest_first[35:]
