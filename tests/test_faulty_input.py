"""Lines and feed items that must not pass as good sessions, and merges that must not repeat any."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import UTC, session, write_inputs

from wattlane.plans import jobs
from wattlane.plans.derive import Derived

DAY = dt.datetime(2026, 4, 1, 8, tzinfo=UTC)
GOOD = session("s1", "A", DAY, 2, 5.0)


@pytest.mark.parametrize("body, loaded", [
    (GOOD, True),
    (GOOD + GOOD.replace("s1", "s2"), False),
    (GOOD + "}", False),
    (GOOD + " junk }", False),
    (GOOD + ", " + GOOD, False),
    (session("s1", "A", DAY, 2, 5.0, zone="ROC"), False),
    (GOOD.replace("Wed, 01 Apr", "Wed, 1 Apr"), True),
])
def test_only_one_whole_object_loads(spark, tmp_data, body, loaded):
    write_inputs(spark, tmp_data, [("hall", "2026-04-01_2026-04-02_a.jsonl", 1, body)])
    derived = Derived(spark, tmp_data)
    assert derived.facts.count() == int(loaded)
    assert derived.quarantine.count() == int(not loaded)


def test_a_rewritten_file_gives_its_new_rows(spark, tmp_data):
    for name in ("s1", "s2"):
        write_inputs(spark, tmp_data, [("hall", "2026-04-01_2026-04-02_a.jsonl", 1, session(name, "A", DAY, 2, 5.0))])
        assert [r.session_id for r in Derived(spark, tmp_data).bronze.collect()] == [name]


def test_merge_moves_sessions_and_can_be_repeated(spark, tmp_data):
    """Sites named by digits; the only session of the second site moves to the first."""
    old = [("0200", "2026-04-01_2026-04-02_a.jsonl", 1, GOOD), ("0300", "2026-04-01_2026-04-02_a.jsonl", 1, GOOD.replace("s1", "s3"))]
    new = [("0100", "2026-04-01_2026-04-02_f.jsonl", 1, GOOD), ("0300", "2026-04-01_2026-04-02_f.jsonl", 1, GOOD.replace("s1", "s4"))]
    derived = Derived(spark, write_inputs(spark, f"{tmp_data}/old", old))
    feed = Derived(spark, write_inputs(spark, f"{tmp_data}/new", new)).lines
    whole = Derived(spark, write_inputs(spark, f"{tmp_data}/both", old + new)).bronze
    jobs.ingest(derived.lines, derived.files, f"{tmp_data}/out")

    def stored():
        return sorted(map(tuple, spark.read.parquet(f"{tmp_data}/out/bronze").drop("site").collect()), key=str)

    first = jobs.merge_feed(f"{tmp_data}/out/bronze", f"{tmp_data}/out/quarantine", feed)
    assert sorted(first.collect()) == sorted(whole.collect())
    once = stored()
    again = jobs.merge_feed(f"{tmp_data}/out/bronze", f"{tmp_data}/out/quarantine", feed)
    assert sorted(again.collect()) == sorted(whole.collect()) and stored() == once
