"""The landing stream over made-up raw files, with a restart and a late file that changes a kept session."""

from __future__ import annotations

import datetime as dt
import os

from helpers import UTC, session

from wattlane.operators import dedupe

START = dt.datetime(2026, 1, 5, 12, tzinfo=UTC)
FILES = {  # file name: hour it landed, lines
    "b.jsonl": (1, [session("one", "st1", START, 2, 5.0), "", session("two", "st1", START, 3, 6.0)]),
    "c.jsonl": (2, ["not json", session("two", "st1", START, 3, 7.0)]),
    "c.jsonl.part": (2, [session("three", "st1", START, 3, 7.0)]),
    "a.jsonl": (3, [session("one", "st2", START, 2, 9.0), " "]),
    "empty.jsonl": (3, []),
}


def _write(raw: str, names: list[str]) -> None:
    for name in names:
        hour, lines = FILES[name]
        folder = os.path.join(raw, f"landed_at=2026-02-01 0{hour}%3A00%3A00", "site=s", f"file_name={name}")
        os.makedirs(folder)
        with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as file:
            file.write("".join(line + "\n" for line in lines))


def test_large_tables_are_read_in_many_parts(spark, tmp_path):
    """Far more parts than cores, so that no core waits long for the last ones."""
    spark.range(0, 40_000_000, 1, 1).selectExpr("xxhash64(id) as n").write.option("parquet.block.size", 8 << 20).parquet(str(tmp_path / "n"))
    assert spark.read.parquet(str(tmp_path / "n")).rdd.getNumPartitions() >= 20
