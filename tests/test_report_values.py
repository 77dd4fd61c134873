"""Outcomes, station and site tables, reports and audits, each compared with pandas over the facts.

Every comparison runs over the prepared data and over a few made-up sessions with ties, missing
values and requests of 0 kWh.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import plain_model
import pytest
from helpers import UTC, session, write_inputs

from wattlane.operators import staging
from wattlane.operators.checks import CHECK_NAMES, run_checks
from wattlane.plans import queries as q
from wattlane.plans.derive import Derived

MONDAY = dt.datetime(2026, 3, 2, 17, tzinfo=UTC)


def _asked(kwh):
    return [{"kWhRequested": kwh, "modifiedAt": "Mon, 02 Mar 2026 17:00:00 GMT"}]


def made_up_lines() -> list[tuple]:
    """Made-up sessions: equal stations, no driver, requests of 0 kWh, and lines that fail the rules."""
    day = dt.timedelta(days=1)
    bodies = [
        session("s1", "A", MONDAY, 1, 4, inputs=_asked(4)),
        session("s2", "B", MONDAY, 1, 4, user=None, inputs=_asked(0)),
        session("s3", "A", MONDAY + day, 2, 10, done_hours=1, inputs=_asked(20)),
        session("s4", "B", MONDAY + day, 2, 10, done_hours=1),
        session("s5", "C", MONDAY + 5 * day, 8, 0, done_hours=0, inputs=_asked(9.5)),
        session("s6", "C", MONDAY + 32 * day, 4, 9.5, done_hours=2, user=None, inputs=_asked(10)),
        session("s1", "A", MONDAY, 1, 4, inputs=_asked(4)),
        session("bad1", "A", MONDAY, 80, -1),
        session("bad2", "A", MONDAY, 1, 5, done_hours=3),
        "{not JSON",
    ]
    return [("north", "a.jsonl", n, body) for n, body in enumerate(bodies, 1)] \
        + [("south", "b.jsonl", 1, session("s7", "D", MONDAY + 6 * day, 3, 6, zone="Europe/Paris"))]


@pytest.fixture(scope="module", params=["prepared", "made up"])
def case(request, spark, data_root, tmp_path_factory):
    folder = f"{data_root}/sf0.001"
    if request.param == "made up":
        folder = write_inputs(spark, str(tmp_path_factory.mktemp("made-up")), made_up_lines())
    d = Derived(spark, folder).store_facts()
    return d, d.facts.toPandas(), d.load.toPandas()


def same(df, expected: pd.DataFrame, key: list[str], digits: float = 1e-9) -> None:
    """Both tables hold the same rows, numbers within ``digits``."""
    got = df.toPandas()
    assert sorted(got.columns) == sorted(expected.columns)
    assert len(got) == len(expected) > 0
    got, expected = (t.sort_values(key).reset_index(drop=True) for t in (got, expected))
    for c in got.columns:
        a, b = got[c], expected[c]
        assert (a.isna() == b.isna()).all(), c
        a, b = a[a.notna()], b[b.notna()]
        if len(a) and isinstance(a.iloc[0], (float, np.floating)):
            assert np.allclose(a.astype(float), b.astype(float), rtol=1e-9, atol=digits), c
        else:
            assert list(a) == list(b), c


def _met(row) -> bool | None:
    if pd.isna(row["kwh_requested"]) or row["kwh_requested"] == 0:
        return None
    return min(row["kwh_delivered"] / row["kwh_requested"], 1) >= 0.95


def _share_met(rows: pd.DataFrame) -> float | None:
    asked = rows[rows["kwh_requested"].notna()]
    return sum(_met(r) is True for _, r in asked.iterrows()) / len(asked) if len(asked) else None


def _grouped(rows: pd.DataFrame, key: list[str], make) -> pd.DataFrame:
    """One row per group, from a function of the group's rows."""
    return pd.DataFrame([dict(zip(key, k), **make(g)) for k, g in rows.groupby(key)])


def test_session_outcomes(case):
    d, facts, _ = case
    outcomes = d.facts.select("session_id", "request_met", "overstayed")
    met = [_met(r) for _, r in facts.iterrows()]
    same(outcomes, pd.DataFrame({"session_id": facts["session_id"], "request_met": pd.Series(met, dtype=object),
                                 "overstayed": facts["idle_hours"] > 2}), ["session_id"])
    short = [r["kwh_requested"] - r["kwh_delivered"] if m is False else None for m, (_, r) in zip(met, facts.iterrows())]
    labels = ["no request" if m is None else "met" if m else "short" for m in met]
    same(staging.request_shortfall(d.facts), pd.DataFrame({
        "session_id": facts["session_id"], "outcome": labels, "shortfall_kwh": pd.Series(short, dtype=float)}),
        ["session_id"])


def test_station_and_site_tables(case):
    d, facts, _ = case
    same(d.stations, _grouped(facts, ["station_id"], lambda g: {
        "site": g["site"].min(), "space_id": g["space_id"].min(), "first_session_date": g["local_date"].min(),
        "last_session_date": g["local_date"].max(), "sessions": len(g), "total_kwh": g["kwh_delivered"].sum()}),
        ["station_id"], 5.01e-4)
    same(d.catalog, _grouped(facts, ["site"], lambda g: {
        "timezone": g["timezone"].min(), "first_date": g["local_date"].min(), "last_date": g["local_date"].max(),
        "sessions": len(g), "stations": g["station_id"].nunique(), "energy_kwh": g["kwh_delivered"].sum()}),
        ["site"], 0.0501)


def test_generic_checks_on_parsed_lines(spark, case):
    d, facts, _ = case
    rows = []
    for line in d.lines.collect():
        row = plain_model.flatten(line["body"]) if line["body"].strip() else {"error": "blank"}
        if line["file_name"].endswith(".jsonl") and row["error"] is None:
            hours = (row["disconnect_time"] - row["connection_time"]).total_seconds() / 3600
            rows.append((line["site"], line["file_name"], line["line_no"], row, hours))

    def origins(check):
        return sorted((r["site"], r["file_name"], r["line_no"]) for r in check(spark, d.data_dir).collect())

    assert origins(q.check_non_negative) == sorted(r[:3] for r in rows if r[3]["kwh_delivered"] < 0)
    assert origins(q.check_between) == sorted(r[:3] for r in rows if not 0 <= r[4] <= 72)
    assert origins(q.check_expression) == sorted(
        r[:3] for r in rows if r[3]["done_charging_time"] and r[3]["done_charging_time"] > r[3]["disconnect_time"])
    assert {r["session_id"] for r in q.check_not_null(spark, d.data_dir).collect()} \
        == set(facts.loc[facts["user_id"].isna(), "session_id"])


def test_every_build_check_can_fail(spark):
    """Made-up tables that break each of the 26 checks, with the number of faults each must count."""
    at = MONDAY.replace(tzinfo=None)
    keys = spark.createDataFrame([(None,), ("a",), ("a",), ("b",), ("b",)], "session_id string")
    staged = spark.createDataFrame([
        (None, None, "x", None, None, -1.0, 1.5, 1.0, at, at + dt.timedelta(hours=1)),
        ("a", "A", "x", -1.0, 73.0, -1.0, -0.5, 74.0, at, at + dt.timedelta(hours=1)),
        ("a", "A", "x", 5.0, 1.0, 0.0, None, 1.0, at, at + dt.timedelta(hours=1)),
    ], "session_id string, station_id string, site string, kwh_delivered double, connected_hours double, "
       "idle_hours double, request_fulfillment double, charging_hours double, connected_at_utc timestamp, "
       "charging_done_at_utc timestamp")
    stations = spark.createDataFrame([(None,), ("A",), ("A",)], "station_id string")
    daily = spark.createDataFrame([(0, 1.0, 1.1), (1, -1.0, None), (1, 1.0, 1.0)],
                                  "sessions long, energy_kwh double, share_requests_met double")
    use = spark.createDataFrame([(None, 1.2, 1.0), ("A", 0.5, 0.6), ("A", 0.5, 0.5)],
                                "station_id string, occupied_share double, charging_share double")
    load = spark.createDataFrame([("x", None, 1, 1.0), ("x", -1.0, -1, 1.0)],
                                 "site string, power_kw double, charging_sessions long, energy_kwh double")
    results = {r["check_name"]: (r["failures"], r["passed"])
               for r in run_checks(keys, staged, keys, stations, daily, use, load).collect()}
    two = {"bronze.session_id.unique", "facts.session_id.unique", "staged.idle_hours.non_negative",
           "staged.request_fulfillment.between_0_1", "daily.sessions_and_energy"}
    assert results == {name: (2 if name in two else 1, False) for name in CHECK_NAMES}
