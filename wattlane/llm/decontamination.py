"""Finding passages of test sets in training documents, tolerant of substituted words.

A spaced seed hashes some of a span's words and ignores the others, so a changed word at an ignored
place leaves the hash as it was. Test items and documents are joined on such hashes. Each join hit
sets a document against an item at one shift, and the whole texts are then compared word by word
along that shift.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.llm.words import Words, mix, words_of

# 1: the word counts, 0: any word may stand there.
MASKS = ("11101011", "1101100111", "110010110101")
# Words end at ASCII characters other than letters and digits.
BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())
# Bits of the filter that tells most document hashes apart from the test set's (2 MB).
FILTER_BITS = 1 << 24
_STEP = np.uint64(0x9E3779B97F4A7C15)


def seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every masked span that lies within one text."""
    hashes, places = [], []
    last = np.repeat(words.first[1:], np.diff(words.first))
    for number, mask in enumerate(MASKS):
        n = max(0, len(words.hash) - len(mask) + 1)
        h = np.full(n, number, np.uint64)
        for k, counts in enumerate(mask):
            if counts == "1":
                h = h * _STEP + words.hash[k:k + n]
        inside = np.flatnonzero(np.arange(n) + len(mask) <= last[:n])
        hashes.append(mix(h[inside]))
        places.append(inside)
    return np.concatenate(hashes), np.concatenate(places)


def _seed_rows(texts: DataFrame, bits: np.ndarray | None = None) -> DataFrame:
    """One row per seed of each text: ``seed``, ``id`` and ``place``, its first word.

    With a filter, seeds that the test set can't have are left out.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for w in words_of(batch.column(1), separators=BREAKS):
                h, place = seeds(w)
                if bits is not None:
                    slot = (h & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                    hit = (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0
                    h, place = h[hit], place[hit]
                text = np.searchsorted(w.first, place, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h.view(np.int64)), pa.array(ids[w.low + text]), pa.array(place - w.first[text])],
                    names=["seed", "id", "place"])

    return texts.mapInArrow(find, "seed long, id long, place long")


def seed_filter(items: DataFrame) -> np.ndarray:
    """A bitmap of the test set's seeds, of fixed size however large the test set is."""
    slot = F.col("seed").bitwiseAND(FILTER_BITS - 1) + 1
    rows = items.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in rows:
        part = np.frombuffer(bytes(r["bits"]), np.uint8)
        bits[(r["bucket"] - 1) * len(part):r["bucket"] * len(part)] = part
    return bits


def _overlap(doc: np.ndarray, item: np.ndarray, shift: int, window: int) -> tuple[float, int]:
    """The best share of equal words in a window along one shift, and where it starts in the document."""
    low, high = max(0, -shift), min(len(item), len(doc) - shift)
    n = min(window, len(item))
    if high - low < n:
        return 0.0, 0
    equal = np.concatenate([[0], np.cumsum(item[low:high] == doc[low + shift:high + shift])])
    found = equal[n:] - equal[:-n]
    best = int(np.argmax(found))
    return float(found[best]) / n, low + shift + best


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, window: int = 20,
                           id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id",
                           item_text: str = "text") -> DataFrame:
    """Documents that hold a passage of a test item: ``doc_id``, ``item_id``, ``similarity``, ``word``.

    A passage is ``window`` successive words of the item, or the whole of a shorter item, of which at
    least ``similarity`` stand in the document in the same places; ``word`` is where it starts, from
    0. Case and punctuation don't count. Items under 8 words, null or empty texts and rows without
    an id match nothing. Repeated rows give one result. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("doc")) \
        .filter("doc_id is not null")
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"),
                             F.col(item_text).cast("string").alias("item")).filter("item_id is not null")
    wanted = _seed_rows(items)
    hits = _seed_rows(docs, seed_filter(wanted)).toDF("seed", "doc_id", "doc_place")
    shifts = (hits.join(wanted.toDF("seed", "item_id", "item_place"), "seed")
              .groupBy("doc_id", "item_id").agg(F.collect_set(F.col("doc_place") - F.col("item_place")).alias("shifts")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                doc, item = (np.concatenate([w.hash for w in words_of(batch.column(c).slice(i, 1), separators=BREAKS)])
                             for c in (3, 4))
                share, word = max(_overlap(doc, item, s, window) for s in batch.column(2)[i].as_py())
                if share >= similarity:
                    found.append((batch.column(0)[i].as_py(), batch.column(1)[i].as_py(), share, word))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)],
                                                 names=["doc_id", "item_id", "similarity", "word"])

    return (shifts.join(docs, "doc_id").join(items, "item_id").select("doc_id", "item_id", "shifts", "doc", "item")
            .mapInArrow(compare, "doc_id long, item_id long, similarity double, word long")
            .dropDuplicates(["doc_id", "item_id"]))
