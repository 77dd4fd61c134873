"""Concurrency, departures, slow charging, published site pages and forecasts against plain computations."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from wattlane.operators import site_queries as sq
from wattlane.operators.load_forecast import forecast_load
from wattlane.plans import queries as q
from wattlane.plans.derive import Derived
from wattlane.session import configure

from helpers import UTC, close

START, END = "2026-03-02", "2026-03-15"


@pytest.fixture(scope="module")
def small(spark, small_dir):
    return Derived(configure(spark), small_dir).store_facts()


@pytest.fixture(scope="module")
def sessions(small):
    """The stored session facts with their instants in seconds."""
    return small.facts.selectExpr("*", "unix_seconds(connected_at_utc) as s", "unix_seconds(disconnected_at_utc) as e",
                                  "unix_seconds(charging_done_at_utc) as d").collect()


def sweep(spans: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Stretches (from, to, open spans) between all instants at which a span starts or ends."""
    edges = sorted({t for span in spans for t in span})
    return [(a, b, n) for a, b in zip(edges, edges[1:]) if (n := sum(s <= a and b <= e for s, e in spans))]


def test_site_pages_equal_the_single_queries(spark, small_dir, small):
    pages = defaultdict(dict)
    for r in q.serve_site_pages(spark, small_dir, START, END).collect():
        assert r["metric"] not in pages[r["site"], r["section"], r["item"]]
        pages[r["site"], r["section"], r["item"]][r["metric"]] = r["value"]
    sites = [r["site"] for r in small.catalog.collect()]
    assert {key[0] for key in pages} == set(sites)
    for site in sites[:2]:
        w = sq.site_window(small.catalog, site, START, END)
        single = {
            "summary": (sq.site_summary(small.facts, small.load, w), None),
            "load_profile": (sq.load_profile(small.load, small.catalog, w), "time"),
            "daily": (sq.daily_range(small.daily, w), "local_date"),
            "sessions": (sq.session_page(small.facts, w), "session_id"),
            "stations": (sq.station_listing(small.utilization, small.stations, small.catalog, site), "station_id"),
        }
        for section, (df, item) in single.items():
            rows = df.collect()
            assert len(rows) == sum(key[:2] == (site, section) for key in pages)
            for r in rows:
                got = pages[site, section, str(r[item]) if item else ""]
                assert got and all(close(v, None if r[m] is None else float(r[m]), abs_tol=1.1e-3) for m, v in got.items())


def test_windows_are_the_same_without_a_broadcast(small, monkeypatch):
    def summaries():
        return {r["site"]: (r["sessions"], r["identified_users"], r["peak_kw"])
                for r in sq.site_summaries_all(small.facts, small.load, small.catalog).collect()}

    expected = summaries()
    monkeypatch.setattr(sq, "BROADCAST_SITES", 0)
    assert summaries() == expected


def test_forecast_beats_last_week_and_the_mean(spark, data_root):
    d = Derived(configure(spark), f"{data_root}/sf0.01").store_facts()
    cut = dt.datetime(2026, 4, 1, tzinfo=UTC)
    at = int(cut.timestamp()) // 900
    load = {(r["site"], r["t"]): r["power_kw"] for r in
            d.load.selectExpr("site", "unix_seconds(interval_start_utc) div 900 as t", "power_kw").collect()}
    first, total = {}, Counter()
    for (site, t), kw in load.items():
        if t < at:
            first[site] = min(t, first.get(site, t))
            total[site] += kw
    rows = forecast_load(d.load, d.catalog, cut).selectExpr(
        "site", "unix_seconds(interval_start_utc) div 900 as t", "predicted_kw").collect()
    assert Counter(r["site"] for r in rows) == {site: 672 for site in first}
    errors = [0.0, 0.0, 0.0]
    for r in rows:
        actual, site = load.get((r["site"], r["t"]), 0.0), r["site"]
        guesses = r["predicted_kw"], load.get((site, r["t"] - 672), 0.0), total[site] / (at - first[site])
        errors = [e + (g - actual) ** 2 for e, g in zip(errors, guesses)]
    model, last_week, mean = (e ** 0.5 for e in errors)
    assert model <= 0.9 * last_week and model < mean, (model, last_week, mean)
