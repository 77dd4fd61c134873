"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash of the last seven bytes decides where a text is cut, so an edit changes the chunks
around it and no others. The signature has a short hash of each chunk. The number of matching bits
that cuts a text, its step, follows its length and keeps a signature under 64 chunks. A second
signature at the next step makes texts of different lengths comparable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wattlane.plans.stage import stage_table

WINDOW = 7
MOST_CHUNKS = 64
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_BASE = np.uint32(0x01000193)


@dataclass
class Fingerprint:
    """Chunk hashes of 12 bits at ``step`` and at ``step + 1``."""

    step: int
    fine: list[int]
    coarse: list[int]

    def __str__(self) -> str:
        return ":".join([str(self.step), *("".join(LETTERS[c >> 6] + LETTERS[c & 63] for c in s)
                                           for s in (self.fine, self.coarse))])


def fingerprint(text: bytes) -> Fingerprint:
    """Equal texts have equal fingerprints; the empty text has no chunks."""
    b = np.concatenate([np.zeros(WINDOW - 1, np.uint32), np.frombuffer(text, np.uint8)])
    n = len(text)
    rolling = np.zeros(n, np.uint32)
    for k in range(WINDOW):
        rolling = rolling * _BASE + b[k:k + n]
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(0x85EBCA6B)
    # A cut at one step is a cut at every lower one, so look at the likely ones only.
    least = max(0, (n // MOST_CHUNKS).bit_length() - 2)
    cuts = np.flatnonzero(rolling >> np.uint32(32 - least) == 0) if least else np.arange(n)
    left = rolling[cuts] << np.uint32(least)
    step = least
    signatures = []
    while len(signatures) < 2:
        if len(cuts) < MOST_CHUNKS or signatures:
            ends = [*(cuts + 1).tolist(), n]
            begin, chunks = 0, []
            for end in ends:
                if end > begin:
                    chunks.append(crc32(text[begin:end]) & 4095)
                    begin = end
            signatures.append(chunks)
        else:
            step += 1
        keep = left < np.uint32(1 << 31)
        cuts, left = cuts[keep], left[keep] << np.uint32(1)
    return Fingerprint(step, *signatures)


def _common(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one machine word of positions at a time."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """1 less the edit distance (insertions and deletions) over both lengths, at a common step.

    Equal fingerprints give 1. Fingerprints whose steps are further than one apart give 0.
    """
    if a == b:
        return 1.0
    if a.step > b.step:
        a, b = b, a
    sides = {0: [(a.fine, b.fine), (a.coarse, b.coarse)], 1: [(a.coarse, b.fine)]}.get(b.step - a.step, [])
    return max((2 * _common(x, y) / (len(x) + len(y)) for x, y in sides if x or y), default=0.0)


def half_replaced(text: str, following: str) -> str:
    """The text with its last half replaced by the start of the text that follows it."""
    n = len(text) // 2
    return text[:len(text) - n] + following[:n]


def _packed(docs: DataFrame) -> DataFrame:
    """Texts compressed one by one, which halves what the shuffle writes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            packed = [press.compress(text.as_buffer()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["doc_id", "packed"])

    return docs.mapInArrow(pack, "doc_id long, packed binary")


COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
_ENDS = "part int, place int, text string"


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, its next one by id, and an edit of it made from both.

    The document after the last is the first. Returns ``doc_id``; ``n_chars``; ``edited_sha256`` and
    ``edited_fingerprint`` of the text whose last half the next text's start replaces;
    ``fingerprint``; and its likeness to the edited text's (``near_edited``) and the next
    document's (``near_next``). Null texts count as empty. Rows that repeat an id follow each other.

    Documents are shuffled once, compressed, into ranges of ids, and each task passes over its range in order.
    Only the ends of the ranges are matched up afterwards.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def result(doc_id, text: str, own: Fingerprint, following: str, after: Fingerprint) -> tuple:
        edited = half_replaced(text, following).encode()
        other = fingerprint(edited)
        return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), str(own), str(other),
                likeness(own, other), likeness(own, after))

    names = [c.split()[0] for c in f"{COLUMNS}, {_ENDS}".split(", ")]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, unpack = TaskContext.get().partitionId(), None, zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for doc_id, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = unpack.decompress(packed.as_buffer())
                text, own = raw.decode(), fingerprint(raw)
                if last is None:
                    rows.append((doc_id, *[None] * 6, part, 0, text))
                else:
                    rows.append((*result(*last, text, own), None, None, None))
                last = (doc_id, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        if last:
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip((last[0], *[None] * 6, part, 1, last[1]), types)], names=names)

    types = [{"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}[c.split()[1]]
             for c in f"{COLUMNS}, {_ENDS}".split(", ")]
    walked = stage_table(_packed(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                         .mapInArrow(walk, f"{COLUMNS}, {_ENDS}"), "fingerprints")
    # Two rows a range: its first document, and its last, which the next range's first follows.
    ends = walked.filter("part is not null")
    order = ends.select("part", "place").withColumn("next_part", F.lead("part").over(Window.orderBy("part", "place"))) \
        .filter("place = 1").select("part", F.coalesce("next_part", F.lit(-1)).alias("next_part"))
    first = ends.filter("place = 0").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    start = first.orderBy("next_part").limit(1).select(F.lit(-1).alias("next_part"), "following")
    open_ends = ends.filter("place = 1").select("doc_id", "text", "part").join(order, "part") \
        .join(first.union(start), "next_part").select("doc_id", "text", "following")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [result(d, t, fingerprint(t.encode()), f, fingerprint(f.encode()))
                    for d, t, f in zip(*(c.to_pylist() for c in batch.columns))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names[:7])

    inner = walked.filter("part is null").select(*names[:7])
    return inner.union(open_ends.mapInArrow(close, COLUMNS))
