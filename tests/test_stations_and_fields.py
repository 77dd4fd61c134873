"""Station health, charging times, active drivers and raw fields against plain Python over the same sessions."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import pytest
from helpers import UTC, close, write_inputs

from wattlane.plans import queries as q


@pytest.fixture(scope="module")
def sessions(spark, odd_dir) -> dict:
    """The staged sessions of each station and of each site."""
    stations, sites = defaultdict(list), defaultdict(list)
    for r in q.stage_sessions(spark, odd_dir).collect():
        stations[r.station_id, r.site].append(r)
        sites[r.site].append(r)
    return {"stations": stations, "sites": sites}


def test_power_drops(spark, odd_dir, sessions):
    found = {(r.station_id, r.site): r for r in q.station_power_drops(spark, odd_dir).collect()}
    expected = 0
    for key, rows in sessions["stations"].items():
        power = [r.avg_charging_kw for r in sorted(rows, key=lambda r: (r.connected_at_utc, r.session_id)) if r.avg_charging_kw is not None]
        times = [r.connected_at_utc for r in sorted(rows, key=lambda r: (r.connected_at_utc, r.session_id)) if r.avg_charging_kw is not None]
        n = len(power)
        if not n:
            assert key not in found
            continue
        expected += 1
        rank = [sum(p < x for p in power) + (sum(p == x for p in power) + 1) / 2 for x in power]
        u = [2 * sum(rank[:k]) - k * (n + 1) for k in range(1, n)]
        most, r = max([0, *u]), found[key]
        assert r.sessions == n and close(r.chance, math.exp(-6 * most**2 / (n**3 + n**2)))
        if most:
            k = u.index(most) + 1
            assert r.dropped_at == times[k]
            assert close(r.mean_before_kw, sum(power[:k]) / k) and close(r.mean_after_kw, sum(power[k:]) / (n - k))
        else:
            assert (r.dropped_at, r.mean_before_kw, r.mean_after_kw) == (None, None, None)
    assert len(found) == expected


def test_silent_stations(spark, odd_dir, sessions):
    found = {(r.station_id, r.site): r for r in q.silent_stations(spark, odd_dir).collect()}
    assert set(found) == set(sessions["stations"])
    for (station, site), rows in sessions["stations"].items():
        gaps, seen = [], None
        for r in sorted(rows, key=lambda r: r.connected_at_utc):
            if seen is not None and r.connected_at_utc > seen:
                gaps.append((r.connected_at_utc - seen).total_seconds() / 3600)
            seen = max(seen or r.disconnected_at_utc, r.disconnected_at_utc)
        quiet = max(0.0, (max(r.connected_at_utc for r in sessions["sites"][site]) - seen).total_seconds() / 3600)
        r = found[station, site]
        assert (r.sessions, r.last_seen_utc) == (len(rows), seen) and close(r.silent_hours, quiet)
        assert close(r.longest_gap_hours, max(gaps, default=None)) and r.silent == (quiet > max(gaps) if gaps else None)


def test_rolling_active_drivers(spark, odd_dir, sessions):
    found = {(r.site, r.local_date): r for r in q.rolling_active_drivers(spark, odd_dir).collect()}
    days = 0
    for site, rows in sessions["sites"].items():
        day, last = min(r.local_date for r in rows), max(r.local_date for r in rows)
        while day <= last:
            for n, value in ((7, found[site, day].drivers_7d), (30, found[site, day].drivers_30d)):
                exact = len({r.user_id for r in rows if r.user_id is not None and 0 <= (day - r.local_date).days < n})
                assert abs(value - exact) <= max(2, 0.05 * exact) and (value == 0) == (exact == 0)
            day, days = day + dt.timedelta(days=1), days + 1
    assert len(found) == days


def test_raw_field_profile(spark, tmp_data):
    """Made-up records with unknown keys, mixed types, repeated keys and lines that are no object."""
    bodies = {
        ("s1", "a.jsonl"): ['{"x": 1, "x": "one", "new ": null, "userInputs": [{"k": 1}, {"k": 2, "K": true}, {"k": "2"}, 5]}', '{"x": NaN}', "{}"],
        ("s2", "b.jsonl"): ['{"x": 2.5, "o": {"a": 1, "a": 2}, "userInputs": null}', '{"x": 1} {"y": 1}', "[1]", "null", "{'z': 1}", '{"x": 1'],
        ("s2", "c.jsonl.part"): ['{"part": 1}'],
        ("s3", "unlisted.jsonl"): ['{"only": [1], "userInputs": {"k": 1}}', '{"x": "1"}, {"y": 2}'],
    }
    at = {"a.jsonl": dt.datetime(2026, 1, 2, tzinfo=UTC), "b.jsonl": dt.datetime(2026, 1, 1, tzinfo=UTC)}
    write_inputs(spark, tmp_data, [(s, f, k + 1, b) for (s, f), rows in bodies.items() for k, b in enumerate(rows)],
                 [(s, f, at[f], 1) for s, f in bodies if f in at])
    found = {(r.field, r.json_type): (r.lines, r.sites, r.first_landed_at and r.first_landed_at.day) for r in q.raw_field_profile(spark, tmp_data).collect()}
    assert found == {
        ("x", "string"): (1, 1, 2), ("x", "number"): (2, 2, 1), ("new ", "null"): (1, 1, 2), ("o", "object"): (1, 1, 1),
        ("userInputs", "array"): (1, 1, 2), ("userInputs", "null"): (1, 1, 1), ("userInputs", "object"): (1, 1, None),
        ("userInputs[].k", "number"): (1, 1, 2), ("userInputs[].k", "string"): (1, 1, 2), ("userInputs[].K", "boolean"): (1, 1, 2),
        ("only", "array"): (1, 1, None)}


def test_raw_fields_of_prepared_lines(spark, small_dir):
    """Counts equal Python's own parser on every line that it reads as an object."""
    found = {(r.field, r.json_type): r.lines for r in q.raw_field_profile(spark, small_dir).collect()}
    names = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", list: "array", dict: "object"}
    expected = defaultdict(int)
    for r in q.scan_raw_lines(spark, small_dir).collect():
        try:
            record = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(record, dict):
            fields = {(k, names[type(v)]) for k, v in record.items()}
            if isinstance(record.get("userInputs"), list):
                fields |= {(f"userInputs[].{k}", names[type(v)]) for x in record["userInputs"] if isinstance(x, dict) for k, v in x.items()}
            for f in fields:
                expected[f] += 1
    assert found == expected
