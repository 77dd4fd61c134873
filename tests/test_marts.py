"""Staging, marts and the load curve, checked against pandas computations over bronze."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from wattlane.plans import queries as q


@pytest.fixture(scope="module")
def frames(spark, data_root):
    folder = f"{data_root}/sf0.001"
    staged = q.stage_sessions(spark, folder).toPandas()
    return folder, staged


def test_staged_fields(frames):
    _, s = frames
    assert s["session_id"].is_unique
    conn = (s["disconnected_at_utc"] - s["connected_at_utc"]).dt.total_seconds() / 3600
    assert (abs(conn - s["connected_hours"]) < 1e-9).all()
    assert (abs(s["connected_hours"] - s["charging_hours"] - s["idle_hours"]) < 1e-9).all()
    assert ((s["iso_weekday"] >= 6) == s["is_weekend"]).all()
    local = s.apply(lambda r: pd.Timestamp(r["connected_at_utc"]).tz_localize("UTC").tz_convert(r["timezone"])
                    .tz_localize(None), axis=1)
    assert (local == s["connected_at_local"]).all()
    assert (s["local_date"] == local.dt.date).all()
    fulfil = s.apply(lambda r: min(r["kwh_delivered"] / r["kwh_requested"], 1.0)
                     if pd.notna(r["kwh_requested"]) and r["kwh_requested"] > 0 else None, axis=1)
    for a, b in zip(fulfil, s["request_fulfillment"]):
        assert (pd.isna(a) and pd.isna(b)) or math.isclose(a, b)


def test_spread_conserves_each_session(spark, frames):
    folder, s = frames
    pieces = q.spread_intervals(spark, folder).toPandas()
    totals = pieces.groupby("session_id")["energy_kwh"].sum()
    spread = s[(s["charging_done_at_utc"] > s["connected_at_utc"]) & (s["kwh_delivered"] > 0)]
    assert set(totals.index) == set(spread["session_id"])
    for sid, kwh in zip(spread["session_id"], spread["kwh_delivered"]):
        assert math.isclose(totals[sid], kwh, rel_tol=1e-9, abs_tol=1e-9)
    assert (pieces["interval_start_utc"].dt.minute % 15 == 0).all()


def test_site_load_matches_brute_force(spark, frames):
    folder, s = frames
    load = q.site_load(spark, folder).toPandas().set_index(["site", "interval_start_utc"])
    expected = {}
    spread = s[(s["charging_done_at_utc"] > s["connected_at_utc"]) & (s["kwh_delivered"] > 0)]
    for _, r in spread.iterrows():
        a = int(pd.Timestamp(r["connected_at_utc"]).timestamp())
        b = int(pd.Timestamp(r["charging_done_at_utc"]).timestamp())
        for k in range(a // 900, (b - 1) // 900 + 1):
            lo, hi = k * 900, k * 900 + 900
            part = r["kwh_delivered"] * (min(b, hi) - max(a, lo)) / (b - a)
            e = expected.setdefault((r["site"], pd.Timestamp(lo, unit="s")), [0, 0.0])
            e[0] += 1
            e[1] += part
    assert len(load) == len(expected)
    for (site, ts), (n, kwh) in expected.items():
        row = load.loc[(site, ts)]
        assert row["charging_sessions"] == n
        assert abs(row["energy_kwh"] - round(kwh, 6)) <= 1.01e-6
        assert abs(row["power_kw"] - round(kwh / 0.25, 4)) <= 1.01e-4


def test_daily_site_matches_pandas(spark, frames):
    folder, _ = frames
    facts = q.session_facts(spark, folder).toPandas()
    daily = q.daily_site(spark, folder).toPandas().set_index(["site", "local_date"])
    assert len(daily) == facts.groupby(["site", "local_date"]).ngroups
    for (site, day), g in facts.groupby(["site", "local_date"]):
        row = daily.loc[(site, day)]
        assert row["sessions"] == len(g)
        assert row["identified_users"] == g["user_id"].dropna().nunique()
        assert abs(row["energy_kwh"] - g["kwh_delivered"].sum()) <= 1.01e-3
        asked = g[g["has_request"]]
        if len(asked):
            share = asked["request_met"].map(lambda v: v is True).sum() / len(asked)
            assert abs(row["share_requests_met"] - share) <= 1.01e-4
        else:
            assert pd.isna(row["share_requests_met"])
        assert abs(row["share_overstayed"] - g["overstayed"].mean()) <= 1.01e-4


def test_utilization_matches_pandas(spark, frames):
    folder, s = frames
    util = q.station_utilization(spark, folder).toPandas().set_index("station_id")
    days = s.groupby("site")["local_date"].agg(lambda d: (max(d) - min(d)).days + 1)
    for (station, site), g in s.groupby(["station_id", "site"]):
        row = util.loc[station]
        window = 24.0 * days[site]
        assert row["sessions"] == len(g)
        assert abs(row["occupied_share"] - g["connected_hours"].sum() / window) <= 1.01e-4
        assert abs(row["charging_share"] - g["charging_hours"].sum() / window) <= 1.01e-4


def test_energy_conserved_and_checks_pass(spark, frames):
    folder, _ = frames
    assert q.check_energy_conserved(spark, folder).count() == 0
    checks = {r["check_name"]: r for r in q.run_data_checks(spark, folder).collect()}
    assert len(checks) == 26
    failing = {k for k, r in checks.items() if not r["passed"]}
    # Overlapping sessions may push an occupied share over 1; every other check holds on this data.
    assert failing <= {"utilization.occupied_share.between_0_1"}
