"""Small helpers for building input tables in tests and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

from wattlane.sources.tables import FEED_PAGES, RAW_FILES, SESSION_LINES

UTC = dt.timezone.utc


def rfc1123(t: dt.datetime) -> str:
    return t.astimezone(UTC).strftime("%a, %d %b %Y %H:%M:%S GMT")


def session(sid: str, station: str, start: dt.datetime, hours: float, kwh: float, done_hours: float | None = None,
            user: str | None = "000000001", zone: str = "America/Los_Angeles", inputs=None, **extra) -> str:
    """One raw session line; the records are made up for the tests."""
    obj = {
        "sessionID": sid, "siteID": "0001", "clusterID": "0001", "stationID": station, "spaceID": "S-1",
        "userID": user, "timezone": zone, "connectionTime": rfc1123(start),
        "disconnectTime": rfc1123(start + dt.timedelta(hours=hours)),
        "doneChargingTime": None if done_hours is None else rfc1123(start + dt.timedelta(hours=done_hours)),
        "kWhDelivered": kwh, "userInputs": inputs,
    }
    obj.update(extra)
    return json.dumps(obj)


def write_inputs(spark, folder: str, lines: list[tuple], files: list[tuple] | None = None,
                 pages: list[tuple] | None = None) -> str:
    """Write session_lines (site, file_name, line_no, body), raw_files and feed_pages tables."""
    spark.createDataFrame(lines, SESSION_LINES).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "session_lines.parquet"))
    if files is None:
        names = sorted({(s, f) for s, f, _, _ in lines})
        files = [(s, f, dt.datetime(2026, 1, 1, tzinfo=UTC), 1) for s, f in names]
    spark.createDataFrame(files, RAW_FILES).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "raw_files.parquet"))
    spark.createDataFrame(pages or [], FEED_PAGES).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "feed_pages.parquet"))
    return folder


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_by(df, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
