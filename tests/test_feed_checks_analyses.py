"""Feed landing, generic checks on broken data, overlaps and other analyses."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pytest
from helpers import UTC, session, write_inputs

from wattlane.operators import checks
from wattlane.plans import queries as q

T0 = dt.datetime(2026, 4, 10, tzinfo=UTC)
R0, R1 = dt.datetime(2026, 4, 10, tzinfo=UTC), dt.datetime(2026, 4, 11, tzinfo=UTC)


def _page(items, more):
    links = {"next": {"href": "/sessions?page=next"}} if more else {}
    return json.dumps({"_items": items, "_links": links, "_meta": {"total": len(items)}})


def _item(sid, kwh=5.0):
    return json.loads(session(sid, "st1", T0 + dt.timedelta(hours=1), 3, kwh, 2))


@pytest.fixture(scope="module")
def feed_case(spark, tmp_path_factory):
    # Recorded responses are made up for the test.

    def at(h):
        return T0 + dt.timedelta(hours=h)

    pages = [
        # Range A: run 1 fails on page 2 four times; run 2 completes with a retry.
        (1, "a", R0, R1, 1, 1, at(1), 200, _page([_item("a1")], True)),
        (1, "a", R0, R1, 2, 1, at(2), 503, None),
        (1, "a", R0, R1, 2, 2, at(3), 503, None),
        (1, "a", R0, R1, 2, 3, at(4), 503, None),
        (1, "a", R0, R1, 2, 4, at(5), 503, None),
        (2, "a", R0, R1, 1, 1, at(30), 200, _page([_item("a1"), _item("a2")], True)),
        (2, "a", R0, R1, 2, 1, at(31), 429, None),
        (2, "a", R0, R1, 2, 2, at(32), 200, _page([_item("a3")], False)),
        (2, "a", R0, R1, 2, 2, at(32), 200, _page([_item("a3")], False)),
        # Range B: only an incomplete run.
        (3, "b", R0, R1, 1, 1, at(1), 200, _page([_item("b1")], True)),
        # Range C: two complete runs; the later one lands.
        (4, "c", R0, R1, 1, 1, at(1), 200, _page([_item("c1", 1.0)], False)),
        (5, "c", R0, R1, 1, 1, at(25), 200, _page([_item("c1", 2.0), _item("c2")], False)),
    ]
    lines = [("a", "2026-04-01_2026-04-11_x.jsonl", 1, session("a1", "st1", T0, 3, 9.0, 2))]
    return write_inputs(spark, str(tmp_path_factory.mktemp("feed")), lines, pages=pages)


def test_land_feed_pages(spark, feed_case):
    rows = sorted((r["site"], r["file_name"], r["line_no"], json.loads(r["record"])["sessionID"])
                  for r in q.land_feed_pages(spark, feed_case).collect())
    name = "2026-04-10_2026-04-11.jsonl"
    assert rows == [("a", name, 1, "a1"), ("a", name, 2, "a2"), ("a", name, 3, "a3"),
                    ("c", name, 1, "c1"), ("c", name, 2, "c2")]


def test_feed_fetch_status(spark, feed_case):
    status = {r["site"]: r for r in q.feed_fetch_status(spark, feed_case).collect()}
    a, b, c = status["a"], status["b"], status["c"]
    assert (a["runs"], a["responses"], a["failed"], a["retried_pages"], a["complete_runs"], a["landed"],
            a["items"]) == (2, 8, 5, 2, 1, True, 3)
    assert (b["landed"], b["items"], b["complete_runs"]) == (False, 0, 0)
    assert (c["runs"], c["complete_runs"], c["items"]) == (2, 2, 2)


def test_merge_equals_full_ingest(spark, feed_case):
    merged = {r["session_id"]: r for r in q.merge_feed_into_bronze(spark, feed_case).collect()}
    assert set(merged) == {"a1", "a2", "a3", "c1", "c2"}
    assert merged["a1"]["kwh_delivered"] == 9.0
    assert merged["c1"]["kwh_delivered"] == 2.0
    recon = {r["session_id"]: r for r in q.reconcile_feed_with_landed(spark, feed_case).collect()}
    assert set(recon) == {"a1"} and recon["a1"]["kwh_diff"] == 5.0 - 9.0 and recon["a1"]["same"] is False


def test_generic_checks_fail_on_broken_rows(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 5.0), ("b", -1.0, None), ("b", 80.0, 2.0), (None, 0.0, 1.0)],
        "id string, kwh double, hours double")
    assert checks.check_not_null(df, "id").count() == 1
    assert [r["id"] for r in checks.check_unique(df, "id").collect()] == ["b"]
    assert checks.check_non_negative(df, "kwh").count() == 1
    assert checks.check_between(df, df["kwh"], 0, 72).count() == 2
    assert checks.check_expression(df, "hours <= kwh").count() == 2


def test_suite_fails_when_energy_is_lost(spark, data_root):
    from wattlane.plans.derive import Derived

    d = Derived(spark, f"{data_root}/sf0.001")
    lossy = d.load.withColumn("energy_kwh", d.load["energy_kwh"] * 0.9)
    assert checks.check_energy_conserved(d.staged, lossy).count() > 0


def test_stay_model_beats_baseline(spark, data_root):
    from wattlane.operators import stay_model

    folder = f"{data_root}/sf0.1"
    facts = q.session_facts(spark, folder)
    model = stay_model.mean_absolute_error(stay_model.fit_and_predict(facts), facts)
    base = stay_model.mean_absolute_error(stay_model.baseline_predict(facts), facts)
    assert model <= 0.9 * base
