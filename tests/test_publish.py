"""Publishing: versioned snapshots, key checks, the reader switch, and the gated build."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import UTC, session

from wattlane.operators import site_queries as sq
from wattlane.plans import jobs
from wattlane.plans.derive import Derived
from wattlane.plans.serving import SnapshotReader
from wattlane.sources.tables import RAW_FILES, SESSION_LINES


@pytest.fixture(scope="module")
def derived(spark, data_root):
    return Derived(spark, os.path.join(data_root, "sf0.001"))


def _tables(d):
    m = jobs.derive_marts(d.bronze)
    tables = dict(m.by_name())
    tables["site_catalog"] = d.catalog
    return tables


def test_publish_then_serve(spark, derived, tmp_path):
    root = str(tmp_path / "snapshots")
    counts = {r["table_name"]: r["rows"] for r in jobs.publish(_tables(derived), root).collect()}
    assert counts["session_facts"] == derived.facts.count()
    assert set(counts) == set(jobs.PUBLISH_KEYS)
    reader = SnapshotReader(spark, root)
    site = derived.catalog.first()["site"]
    served = [r["session_id"] for r in reader.session_page(site, limit=20).collect()]
    direct = [r["session_id"] for r in sq.session_page(derived.facts, sq.site_window(derived.catalog, site),
                                                       limit=20).collect()]
    assert served == direct


def test_failed_key_check_keeps_previous(spark, derived, tmp_path):
    root = str(tmp_path / "snapshots")
    jobs.publish(_tables(derived), root)
    before = jobs.current_snapshot(spark, root)
    broken = _tables(derived)
    broken["station_dim"] = broken["station_dim"].unionByName(broken["station_dim"])
    with pytest.raises(jobs.PublishError):
        jobs.publish(broken, root)
    assert jobs.current_snapshot(spark, root) == before
    again = jobs.publish(_tables(derived), root)
    assert jobs.current_snapshot(spark, root) != before
    assert again.count() == 6


def test_gated_build_statuses(spark, derived, tmp_path):
    out = str(tmp_path / "gated")
    result = jobs.build_gated_snapshot(derived.lines, derived.files, out)
    assert result.status in ("ok", "failed")
    assert result.loaded == derived.bronze.count()
    assert result.published == (result.status == "ok")
    empty = derived.lines.limit(0)
    assert jobs.build_gated_snapshot(empty, derived.files, str(tmp_path / "empty")).status == "empty"


def _lines(spark, rows: list[tuple[str, str]]):
    """Raw lines of one file a site from made-up sessions."""
    return spark.createDataFrame([(site, "a.jsonl", k + 1, body) for k, (site, body) in enumerate(rows)], SESSION_LINES).coalesce(1)


def test_gated_build_ends_in_each_status(spark, tmp_path):
    """Clean sessions publish; two cars at one charger all day fail a check, and the snapshot before stays readable."""
    out, start = str(tmp_path / "gated"), dt.datetime(2026, 1, 5, 18, tzinfo=UTC)
    clean = [("one", session("a", "st1", start, 2, 5.0, 1)), ("two", session("b", "st2", start, 3, 6.0, 1))]
    files = spark.createDataFrame([(s, "a.jsonl", start, 1) for s in ("one", "two")], RAW_FILES)
    first = jobs.build_gated_snapshot(_lines(spark, clean), files, out)
    assert (first.status, first.loaded, first.failed_checks, first.published) == ("ok", 2, 0, True)
    shared = [("one", session(i, "st1", start, 20, 5.0, 1)) for i in ("c", "d")]
    second = jobs.build_gated_snapshot(_lines(spark, clean + shared), files, out)
    assert (second.status, second.loaded, second.published) == ("failed", 4, False) and second.failed_checks > 0
    assert jobs.build_gated_snapshot(_lines(spark, [("one", "no session")]), files, out).status == "empty"
    kept = SnapshotReader(spark, os.path.join(out, "snapshots")).table("session_facts")
    assert {r.session_id for r in kept.collect()} == {"a", "b"}


def test_ingest_replaces_the_earlier_bronze(spark, tmp_path):
    """Made-up sessions of two sites, then of one: the other site's folder is gone."""
    out, start = str(tmp_path / "ingest"), dt.datetime(2026, 1, 5, 18, tzinfo=UTC)
    files = spark.createDataFrame([("one", "a.jsonl", start, 1)], RAW_FILES)
    both = [("one", session("a", "st1", start, 2, 5.0)), ("two", session("b", "st2", start, 3, 6.0))]
    assert jobs.ingest(_lines(spark, both), files, out).bronze.count() == 2
    again = jobs.ingest(_lines(spark, both[:1]), files, out)
    assert [r.session_id for r in again.bronze.collect()] == ["a"]
    assert [d for d in os.listdir(f"{out}/bronze") if d.startswith("site=")] == ["site=one"]


def test_report_tables_need_passing_checks(spark, tmp_path):
    """Made-up sessions: after a failed check, the report of the run before is still there."""
    out, start = str(tmp_path / "report"), dt.datetime(2026, 1, 5, 18, tzinfo=UTC)
    clean = [("one", session("a", "st1", start, 2, 5.0, 1))]
    shared = clean + [("one", session(i, "st1", start, 20, 5.0, 1)) for i in ("c", "d")]

    def build(rows):
        classified = jobs.classify_lines(_lines(spark, rows))
        return {r.table_name: r.rows for r in jobs.build_report_tables(jobs.dedupe.bronze_sessions(jobs.dedupe.kept_copies(classified)), out).collect()}

    assert set(build(clean)) == set(jobs.REPORT_NAMES)
    assert build(shared) == {}
    summary = spark.read.parquet(f"{out}/report/fleet_summary").first()
    assert summary["sessions"] == 1
