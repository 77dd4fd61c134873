"""Least site peaks and missing downloads against brute force over all spans and all days."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

import numpy as np
import pytest
from helpers import UTC, close, session, write_inputs

from wattlane.operators.site_capacity import densest_span
from wattlane.plans import queries as q


def densest_by_all_spans(first, last, energy) -> float:
    most = 0.0
    for a in np.unique(first):
        inside = np.flatnonzero(first >= a)
        inside = inside[np.argsort(last[inside], kind="stable")]
        most = max(most, float((np.cumsum(energy[inside]) / (last[inside] - a + 1)).max()))
    return most


@pytest.mark.parametrize("seed", range(40))
def test_densest_span_equals_all_spans(seed):
    pick = np.random.default_rng(seed)
    n = int(pick.integers(1, 120))
    first = pick.integers(0, 10 + 20 * seed, n)
    first -= first.min()
    last = first + pick.integers(0, 1 + seed, n)
    energy = pick.choice([1.0, 2.5, 7.25, 40.0], n)
    found, a, b = densest_span(first, last, energy)
    assert close(found, densest_by_all_spans(first, last, energy))
    assert close(found, energy[(first >= a) & (last <= b)].sum() / (b - a + 1))


def test_least_site_peak(spark, odd_dir):
    sites = defaultdict(list)
    for r in q.stage_sessions(spark, odd_dir).collect():
        if r.charging_done_at_utc > r.connected_at_utc and r.kwh_delivered > 0:
            sites[r.site].append((int(r.connected_at_utc.replace(tzinfo=UTC).timestamp()) // 900,
                                  (math.ceil(r.disconnected_at_utc.replace(tzinfo=UTC).timestamp()) - 1) // 900, r.kwh_delivered))
    highest = {r.site: r.power_kw for r in q.peak_demand(spark, odd_dir).collect()}
    found = {r.site: r for r in q.least_site_peak(spark, odd_dir).collect()}
    assert set(found) == set(sites)
    for site, rows in sites.items():
        first, last, energy = (np.array(c) for c in zip(*rows))
        r = found[site]
        assert close(r.least_peak_kw, 4 * densest_by_all_spans(first, last, energy))
        assert r.least_peak_kw <= highest[site] + 1e-4
        a, b = (int(t.replace(tzinfo=UTC).timestamp()) // 900 for t in (r.span_start, r.span_end))
        assert close(r.least_peak_kw, 4 * energy[(first >= a) & (last < b)].sum() / (b - a))


def missing_by_day(files, fetches) -> set[tuple]:
    """Every missing range, from marking each day of each download."""
    done, tried, spans = defaultdict(set), defaultdict(set), []
    for site, name in files:
        if m := re.match(r"(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)(?!\d)", name):
            try:
                spans.append((site, *map(dt.date.fromisoformat, m.groups()), name.endswith(".jsonl")))
            except ValueError:
                pass
    spans += [(site, start.date(), stop.date(), landed) for site, start, stop, landed in fetches]
    for site, start, stop, complete in spans:
        (done if complete else tried)[site] |= {start + dt.timedelta(k) for k in range((stop - start).days)}
    end = max(max(days) for marked in (done, tried) for days in marked.values() if days) + dt.timedelta(1)
    found = set()
    for site in set(done) | set(tried):
        if not (known := done[site] | tried[site]):
            continue
        day, run = min(known), []
        while day <= end:
            if day < end and day not in done[site]:
                run.append(day)
            elif run:
                found.add((site, run[0], day, len(run), any(d in tried[site] for d in run)))
                run = []
            day += dt.timedelta(1)
    return found


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_missing_ranges_of_prepared_data(spark, data_root, name):
    folder = f"{data_root}/{name}"
    files = [(r.site, r.file_name) for r in spark.read.parquet(f"{folder}/raw_files.parquet").collect()]
    fetches = [(r.site, r.range_start, r.range_end, r.landed) for r in q.feed_fetch_status(spark, folder).collect()]
    found = [tuple(r) for r in q.missing_download_ranges(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == missing_by_day(files, fetches)


def test_missing_ranges_of_odd_names(spark, tmp_data):
    """Made-up listings: gaps inside, before and after, attempts that fail, and names without dates."""
    names = {
        "a": ["2025-09-01_2025-09-03_x.jsonl", "2025-09-02_2025-09-05_y.jsonl", "2025-09-08_2025-09-09.jsonl",
              "2025-09-06_2025-09-07_x.jsonl.part", "notes.jsonl", "2025-13-01_2025-13-09_x.jsonl", "2025-09-20_2025-09-20_x.jsonl"],
        "b": ["2025-09-04_2025-09-06_x.jsonl.part", "2025-09-06_2025-09-12_x.jsonl"],
        "c": ["2025-09-02_2025-09-04_x.jsonl.part"],
        "d": ["notes.jsonl"],
    }
    when = dt.datetime(2026, 1, 1, tzinfo=UTC)
    files = [(site, name, when, 1) for site, found in names.items() for name in found]
    line = ("a", names["a"][0], 1, session("s1", "st1", when, 1, 5.0))
    folder = write_inputs(spark, tmp_data, [line], files)
    day = lambda d: dt.date(2025, 9, d)
    assert {tuple(r) for r in q.missing_download_ranges(spark, folder).collect()} == {
        ("a", day(5), day(8), 3, True), ("a", day(9), day(12), 3, False), ("b", day(4), day(6), 2, True), ("c", day(2), day(12), 10, True)}
