"""Queries whose result plain SQL can state, compared with DuckDB running that SQL."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from wattlane.operators.parse import SCANNED_LINES_SQL
from wattlane.plans import queries as q


def _duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("session_lines", "raw_files", "feed_pages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("sub", ["odd", "sf0.001"])
def test_scan_matches_sql(spark, data_root, sub):
    folder = os.path.join(data_root, sub)
    got = sorted(tuple(r) for r in q.scan_raw_lines(spark, folder).collect())
    assert got == sorted(_duck(folder, SCANNED_LINES_SQL))
