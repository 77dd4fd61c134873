"""Counters of past refreshes against ingesting, refresh by refresh, what was there at the time."""

from __future__ import annotations

import datetime as dt

from helpers import UTC

from wattlane.plans import queries as q
from wattlane.plans.derive import Derived
from wattlane.sources import feed


def test_equals_a_count_for_each_refresh(spark, odd_dir):
    found = {r.refresh_at: r for r in q.replay_daily_refreshes(spark, odd_dir).collect()}
    d = Derived(spark, odd_dir)
    runs, run_lines = feed.complete_runs(d.feed)
    runs = runs.toPandas()
    landed = {(r.site, r.file_name): r.landed_at.replace(tzinfo=UTC) for r in d.files.collect() if r.file_name.endswith(".jsonl")}
    lines = [(landed.get((r.site, r.file_name)), None, r.session_id if r.valid else None)
             for r in d.classified.select("site", "file_name", "session_id", "valid").collect()]
    finished = {}
    for r in runs.itertuples():
        finished.setdefault((r.site, r.range_start, r.range_end), []).append((r.finished.tz_localize(UTC), r.file_name))
    of_run = {}
    for r in Derived(spark, odd_dir, lines=run_lines).classified.collect():
        of_run.setdefault((r.site, r.file_name), []).append(r.session_id if r.valid else None)

    first = min(landed.values()).replace(hour=6, minute=0, second=0, microsecond=0)
    last = max([*landed.values(), *(t for ts in finished.values() for t, _ in ts)])
    seen_before, at, expected = set(), first, {}
    while at < last + dt.timedelta(days=1):
        seen = {k for k, t in landed.items() if t <= at} | {(k, t) for k, ts in finished.items() for t, _ in ts if t <= at}
        ids = [i for t, _, i in lines if t is not None and t <= at]
        for key, times in finished.items():
            past = [x for x in times if x[0] <= at]
            ids += of_run.get((key[0], max(past)[1]), []) if past else []
        if seen - seen_before:
            valid = [i for i in ids if i is not None]
            expected[at.replace(tzinfo=None)] = (len({k[0] for k in seen - seen_before if isinstance(k[0], tuple)}), len(ids), len(set(valid)),
                                                 len(valid) - len(set(valid)), len(ids) - len(valid))
        seen_before, at = seen, at + dt.timedelta(days=1)
    assert any(len(t) > 1 for t in finished.values())
    assert {k: tuple(r)[1:] for k, r in found.items()} == expected


def test_feed_items_keep_their_json_type(spark):
    """Made-up items of every JSON type in one response."""
    items = '[{"a": 1.50, "b": "x\\\\ny"}, "42", "true", "{x", "two\\\\nlines", 42, true, null, [1, "1"], "", {"k": "\\\\u00e9"}]'
    body = '{"_items": ' + items.replace("\\\\", "\\") + ', "_links": {}}'
    at = dt.datetime(2026, 1, 1, tzinfo=UTC)
    pages = spark.createDataFrame([(1, "s", at, at + dt.timedelta(days=1), 1, 1, at, 200, body)],
                                  "fetch_id long, site string, range_start timestamp, range_end timestamp, page_no int, attempt int, "
                                  "fetched_at timestamp, http_status int, body string")
    import json

    records = [r.record for r in feed.land_feed_pages(pages).orderBy("line_no").collect()]
    assert [json.loads(r) for r in records] == json.loads(body)["_items"]
    assert not any("\n" in r for r in records)
