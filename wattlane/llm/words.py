"""Whole Arrow batches of text as arrays of hashed words, without a Python object per word.

Text operators run as ``mapInArrow`` tasks. Splitting and hashing words with array operations on
the raw UTF-8 bytes costs a few nanoseconds a byte and needs memory for one slice at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS: dict[str, np.ndarray] = {}


@dataclass
class Words:
    """The words of texts ``low`` to ``high`` of a batch.

    ``first[i]`` is the index of text i's first word and ``first[-1]`` the number of words;
    ``start`` and ``end`` are byte positions in ``data``.
    """

    low: int
    high: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray
    sums: np.ndarray
    bounds: np.ndarray

    def owner(self) -> np.ndarray:
        """For each word, the index of its text within the slice."""
        return np.repeat(np.arange(self.high - self.low), np.diff(self.first))

    def prefix_hash(self, length: int) -> np.ndarray:
        """Hash of each word's first ``length`` bytes (all of a shorter word)."""
        stop = np.minimum(self.start + length, self.end)
        return mix((self.sums[stop] - self.sums[self.start]) * _powers(len(self.data), "down")[self.start])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int, kind: str) -> np.ndarray:
    have = _POWERS.get(kind)
    if have is None or len(have) < n + 1:
        size = max(n + 1, SLICE_BYTES + 1)
        factors = np.full(size, _BASE if kind == "up" else _BASE_INVERSE, dtype=np.uint64)
        factors[0] = 1
        have = np.multiply.accumulate(factors)
        if size <= 4 * SLICE_BYTES:  # keep the usual size only
            _POWERS[kind] = have
    return have


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if lower:
        texts = pc.utf8_lower(texts)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def slices(at: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding about ``size`` bytes each, and at least one text."""
    low, n = 0, len(at) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(at, at[low] + size, side="right")) - 1)
        high = min(high, n)
        yield low, high
        low = high


def words_of(texts: pa.Array, lower: bool = True, separators: bytes = bytes(range(33))) -> Iterator[Words]:
    """Split texts at the separator bytes and hash every word, slice by slice."""
    is_sep = np.zeros(256, bool)
    is_sep[list(separators)] = True
    data, at = text_bytes(texts, lower)
    for low, high in slices(at):
        b = data[at[low]:at[high]]
        bounds = at[low:high + 1] - at[low]
        sep = is_sep[b]
        before, after = np.ones(len(b), bool), np.ones(len(b), bool)
        before[1:], after[:-1] = sep[:-1], sep[1:]
        before[bounds[:-1][bounds[:-1] < len(b)]] = True
        after[bounds[1:][bounds[1:] > 0] - 1] = True
        start = np.flatnonzero(~sep & before)
        end = np.flatnonzero(~sep & after) + 1
        sums = np.zeros(len(b) + 1, np.uint64)
        np.cumsum((b.astype(np.uint64) + np.uint64(1)) * _powers(len(b), "up")[:len(b)], out=sums[1:])
        h = mix((sums[end] - sums[start]) * _powers(len(b), "down")[start])
        yield Words(low, high, b, start, end, np.searchsorted(start, bounds), h, sums, bounds)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` successive words, and the first shingle of each text.

    A text with fewer words has one shingle of all its words; a text without words has none.
    """
    n = np.diff(words.first)
    count = np.where(n >= size, n - size + 1, (n > 0).astype(n.dtype))
    first = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], count)
    last = np.repeat(words.first[1:], count)
    h = np.zeros(len(at), np.uint64)
    padded = np.append(words.hash, np.uint64(0))
    for k in range(size):
        part = np.where(at + k < last, padded[np.minimum(at + k, len(words.hash))], np.uint64(0))
        h = h * _BASE + part
    return mix(h), first
