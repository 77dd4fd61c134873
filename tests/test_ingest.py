"""Ingest: scanning, parsing, validity, quarantine, deduplication and counters.

The Spark results are compared with the plain-Python model over the odd tables (nulls,
repeated rows and keys) and the smallest data set, and with hand-made lines for each rule.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from helpers import UTC, close, rfc1123, session, write_inputs

import plain_model
from wattlane.plans import queries as q

PARSED = ["session_id", "site_id", "cluster_id", "station_id", "space_id", "user_id", "timezone", "connection_time",
          "disconnect_time", "done_charging_time", "kwh_delivered", "kwh_requested", "miles_requested",
          "wh_per_mile", "minutes_available", "requested_departure", "payment_required", "user_input_count"]


def _as_utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.replace(tzinfo=dt.timezone.utc).astimezone(UTC)
    return v


def _lines(spark, folder):
    return [r.asDict() for r in spark.read.parquet(os.path.join(folder, "session_lines.parquet")).collect()]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, plain_model.ingest(_lines(spark, folder))


def _same_value(a, b) -> bool:
    a, b = _as_utc(a), _as_utc(b)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.timestamp() == b.timestamp()
    return close(a, b)


def test_flatten_matches_model(spark, case):
    folder, model = case
    flat = {(r["site"], r["file_name"], r["line_no"]): r.asDict() for r in q.flatten_sessions(spark, folder).collect()}
    lines = {(ln["site"], ln["file_name"], ln["line_no"]): ln for ln in _lines(spark, folder)}
    assert len(flat) == model["read"]
    for key, row in flat.items():
        expected = plain_model.flatten(lines[key]["body"])
        assert (row["error"] is None) == (expected["error"] is None), (key, row["error"], expected["error"])
        if row["error"] is None:
            for c in PARSED:
                assert _same_value(row[c], expected[c]), (key, c, row[c], expected[c])
        else:
            assert row["error"].startswith("unparseable: ")
            assert all(row[c] is None for c in PARSED)


def test_bronze_matches_model(spark, case):
    folder, model = case
    bronze = {r["session_id"]: r.asDict() for r in q.bronze_sessions(spark, folder).collect()}
    assert set(bronze) == set(model["bronze"])
    for sid, row in bronze.items():
        expected = model["bronze"][sid]
        assert row["site"] == expected["site"]
        for c in PARSED:
            assert _same_value(row[c], expected[c]), (sid, c)


def test_quarantine_matches_model(spark, case):
    folder, model = case
    got = {(r["site"], r["source"]): (r["session_id"], r["reason"], r["unparseable"])
           for r in q.quarantine_rows(spark, folder).collect()}
    want = {(r["site"], r["source"]): r for r in model["quarantine"]}
    assert set(got) == set(want)
    for key, (sid, reason, unparseable) in got.items():
        assert unparseable == want[key]["unparseable"]
        assert sid == want[key]["session_id"]
        if unparseable:
            assert reason.startswith("unparseable: ")
        else:
            assert reason == want[key]["reason"]


def test_counters_add_up(spark, case):
    folder, model = case
    stats = q.ingest_stats(spark, folder).collect()[0]
    assert stats["read"] == model["read"]
    assert stats["loaded"] == len(model["bronze"])
    assert stats["duplicates"] == model["duplicates"]
    assert stats["quarantined"] == len(model["quarantine"])
    assert stats["read"] == stats["loaded"] + stats["duplicates"] + stats["quarantined"]
    files = spark.read.parquet(os.path.join(folder, "raw_files.parquet")).filter("file_name like '%.jsonl'").count()
    assert stats["files"] == files


def test_file_quality_adds_up(spark, case):
    folder, model = case
    rows = q.file_quality(spark, folder).collect()
    assert sum(r["read"] for r in rows) == model["read"]
    assert sum(r["loaded"] for r in rows) == len(model["bronze"])
    for r in rows:
        assert r["read"] == r["unparseable"] + r["invalid"] + r["loaded"] + r["repeated"]


def test_duplicate_audit(spark, case):
    folder, model = case
    copies = {}
    for row in model["valid"]:
        copies.setdefault(row["session_id"], []).append(row)
    want = {sid: rows for sid, rows in copies.items() if len(rows) >= 2}
    got = {r["session_id"]: r for r in q.duplicate_sessions(spark, folder).collect()}
    assert set(got) == set(want)
    for sid, r in got.items():
        rows = want[sid]
        assert r["copies"] == len(rows)
        assert r["sites"] == len({x["site"] for x in rows})
        versions = {tuple(json.dumps(x[c], default=str) for c in ["site", *PARSED[1:]]) for x in rows}
        assert r["versions"] == len(versions)
        first = rows[0]
        assert r["kept_source"] == f"{first['site']}/{first['file_name']}:{first['line_no']}"


# --- Hand-made lines, one rule each -------------------------------------------------------------

T0 = dt.datetime(2025, 11, 2, 8, 0, tzinfo=UTC)


def _revision(modified=None, kwh=None, **extra):
    r = dict(extra)
    if modified is not None:
        r["modifiedAt"] = rfc1123(modified)
    if kwh is not None:
        r["kWhRequested"] = kwh
    return r


@pytest.fixture(scope="module")
def handmade(spark, tmp_path_factory):
    # All lines below are made up for the test.
    f, g = "2025-11-01_2025-11-08_a.jsonl", "2025-11-01_2025-11-08_b.jsonl"
    lines = [
        ("s1", f, 1, session("ok", "st1", T0, 4, 10.0, 2)),
        ("s1", f, 2, "   "),
        ("s1", f, 3, session("tie", "st1", T0, 4, 10.0, 2, inputs=[
            _revision(T0, 20, paymentRequired=True), _revision(T0, 30)])),
        ("s1", f, 4, session("newest_first", "st1", T0, 4, 10.0, 2, inputs=[
            _revision(T0 + dt.timedelta(minutes=5), 25), _revision(T0, 15, paymentRequired=True)])),
        ("s1", f, 5, session("empty_winner", "st1", T0, 4, 10.0, 2, inputs=[{}])),
        ("s1", f, 6, session("comma", "st1", T0, 4, 10.0, 2, inputs=[_revision(T0, "12,5")])),
        ("s1", f, 7, session("nan", "st1", T0, 4, "NaN", 2)),
        ("s1", f, 8, session("swapped", "st1", T0, -3, 10.0)),
        ("s1", f, 9, session("long", "st1", T0, 80, 10.0)),
        ("s1", f, 10, session("fast", "st1", T0, 1, 31.0)),
        ("s1", f, 11, session("exact", "st1", T0, 72, 30.0 * 72)),
        ("s1", f, 12, "[1]"),
        ("s1", f, 13, "{'sessionID': 'x'}"),
        ("s1", f, 14, session("", "st1", T0, 4, 10.0)),
        ("s1", f, 15, session("badzone", "st1", T0, 4, 10.0, zone="Mars/Olympus")),
        ("s1", f, 16, session("ok", "st1", T0, 4, 11.0, 2)),
        ("s0", g, 1, session("dup_later", "st9", T0, 4, -1.0)),
        ("s1", g, 1, session("dup_later", "st1", T0, 4, 5.0)),
        ("s1", f + ".part", 1, session("partial", "st1", T0, 4, 10.0)),
        ("s1", f, 17, session("no_request_time", "st1", T0, 4, 10.0, inputs=[_revision(None, 8), _revision(T0, 9)])),
        ("s1", f, 18, session("text_kwh", "st1", T0, 4, "12.5", user="")),
    ]
    folder = write_inputs(spark, str(tmp_path_factory.mktemp("handmade")), lines)
    return folder


def test_latest_request_rules(spark, handmade):
    rows = {r["session_id"]: r for r in q.flatten_sessions(spark, handmade).collect() if r["error"] is None}
    assert rows["tie"]["kwh_requested"] == 20 and rows["tie"]["payment_required"] is True
    assert rows["newest_first"]["kwh_requested"] == 25 and rows["newest_first"]["payment_required"] is False
    assert rows["empty_winner"]["payment_required"] is None and rows["empty_winner"]["user_input_count"] == 1
    assert rows["no_request_time"]["kwh_requested"] == 9
    assert rows["text_kwh"]["kwh_delivered"] == 12.5 and rows["text_kwh"]["user_id"] is None
    assert rows["ok"]["user_input_count"] == 0 and rows["ok"]["payment_required"] is None


def test_validity_rules(spark, handmade):
    reasons = {r["session_id"]: list(r["reasons"]) for r in q.flag_invalid(spark, handmade).collect()}
    assert reasons["swapped"] == ["disconnect_before_connect"]
    assert reasons["long"] == ["session_longer_than_72h"]
    assert reasons["fast"] == ["implausible_average_power"]
    assert reasons["exact"] == []
    assert reasons["ok"] == []


def test_quarantine_and_dedupe_rules(spark, handmade):
    quarantine = {r["source"]: r for r in q.quarantine_rows(spark, handmade).collect()}
    unparseable = {s for s, r in quarantine.items() if r["unparseable"]}
    f = "2025-11-01_2025-11-08_a.jsonl"
    assert {f"{f}:6", f"{f}:7", f"{f}:12", f"{f}:13", f"{f}:14", f"{f}:15"} <= unparseable
    assert quarantine[f"{f}:14"]["reason"] == "unparseable: missing required field(s): sessionID"
    bronze = {r["session_id"]: r for r in q.bronze_sessions(spark, handmade).collect()}
    assert bronze["ok"]["kwh_delivered"] == 10.0
    assert bronze["dup_later"]["site"] == "s1"
    assert "partial" not in bronze
    stats = q.ingest_stats(spark, handmade).collect()[0]
    assert stats["read"] == stats["loaded"] + stats["duplicates"] + stats["quarantined"]
    assert stats["duplicates"] == 1


def test_rerun_gives_identical_bronze(spark, handmade):
    a = sorted(map(tuple, q.ingest_raw_sessions(spark, handmade).collect()))
    b = sorted(map(tuple, q.ingest_raw_sessions(spark, handmade).collect()))
    assert a == b
