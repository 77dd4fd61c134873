"""Packing tokenised documents into fixed-length training sequences by the sum-of-squares rule.

A sequence that is partly filled has a level, its number of tokens. An array counts the open
sequences at each level. Each new piece goes where the sum of the squared counts grows least,
which keeps many different levels open and so finds exact fits later (the sum-of-squares rule for
online bin packing).

Every task packs the documents of its own input split as they stream by: no shuffle, and memory
for at most ``max_open`` sequences. When more are open, or the split ends, the open sequences are
poured together into full ones, cutting documents where a sequence ends. What is left at the end
of a split is dealt into sequences whose lengths are powers of two, which trainers take unpadded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.llm.tokens import WordEncoder

PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                "offset long, ids binary")
END_OF_DOCUMENT = 1
_ENCODERS: dict[str, WordEncoder] = {}


class SumOfSquaresPacker:
    """Packs pieces ``(doc_id, start, ids, doc_tokens)`` into sequences of ``size`` tokens."""

    def __init__(self, size: int, first_sequence: int = 0, max_open: int = 4096):
        self.size, self.max_open, self.next_id, self.n_open = size, max_open, first_sequence, 0
        # counts[h]: open sequences at level h. The two end values make the rule's special cases
        # (a new sequence, a sequence that becomes full) follow from the same difference.
        self.counts = np.zeros(size + 1)
        self.counts[0], self.counts[size] = 0.5, -0.5
        self.closed_to = np.full(size + 1, np.inf)  # added cost: infinite where no sequence is open
        self.closed_to[0] = 0
        self.open: list[list[list]] = [[] for _ in range(size)]
        self.done: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        """Cut off what fills whole sequences and place the rest."""
        total = len(ids)
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            self._close([(doc_id, start, ids[start:start + self.size], total)])
        if total > whole:
            self._place((doc_id, whole, ids[whole:], total))

    def _place(self, piece: tuple) -> None:
        n = len(piece[2])
        growth = self.counts[n:] - self.counts[:self.size + 1 - n] + self.closed_to[:self.size + 1 - n]
        level = self.size - n - int(np.argmin(growth[::-1]))  # the fullest of equally good ones
        window = self._take(level) if level else []
        window.append(piece)
        self._put(window, level + n)
        if self.n_open > self.max_open:
            self._pour()

    def _take(self, level: int) -> list:
        window = self.open[level].pop()
        self.n_open -= 1
        self.counts[level] -= 1
        if not self.open[level]:
            self.closed_to[level] = np.inf
        return window

    def _put(self, window: list, level: int) -> None:
        if level == self.size:
            self._close(window)
            return
        self.open[level].append(window)
        self.n_open += 1
        self.counts[level] += 1
        self.closed_to[level] = 0

    def _close(self, window: list) -> None:
        offset = 0
        for doc_id, start, ids, total in window:
            self.done.append((doc_id, start, len(ids), total, self.next_id, offset, ids))
            offset += len(ids)
        self.next_id += 1

    def _pour(self) -> None:
        """Fill whole sequences from all open ones; one partly filled sequence may remain."""
        window, room = [], self.size
        for level in range(self.size - 1, 0, -1):
            while self.open[level]:
                for doc_id, start, ids, total in self._take(level):
                    while len(ids):
                        part = ids[:room]
                        window.append((doc_id, start, part, total))
                        start, ids, room = start + len(part), ids[room:], room - len(part)
                        if not room:
                            self._close(window)
                            window, room = [], self.size
        if window:
            self._put(window, self.size - room)

    def finish(self) -> None:
        """Pour the open sequences together and deal the remainder into powers of two."""
        self._pour()
        level = next((h for h in range(1, self.size) if self.open[h]), 0)
        if not level:
            return
        pieces, target = self._take(level), 1 << (level.bit_length() - 1)
        window, room = [], target
        for doc_id, start, ids, total in pieces:
            while len(ids):
                part = ids[:room]
                window.append((doc_id, start, part, total))
                start, ids, room, level = start + len(part), ids[room:], room - len(part), level - len(part)
                if not room:
                    self._close(window)
                    window, room = [], 1 << max(0, level.bit_length() - 1)


def _rows(done: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*done))
    ids = [np.asarray(x, "<u4").tobytes() for x in columns[6]]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(ids, pa.binary())],
        names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, max_open: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document into training sequences of at most ``size`` tokens.

    A document's ids are those of its whole text plus an end-of-document id, so an empty or null
    text has one. Returns one row per piece: ``doc_id``; ``start``, the document's ids before the
    piece; ``length``; ``doc_tokens``; ``sequence_id``; ``offset`` within the sequence, without
    gaps from 0; and ``ids`` as little-endian unsigned 32-bit numbers. Repeated rows are packed
    once each. Other columns are ignored. An empty table gives no rows.

    ``tokenizer_file`` must exist at the same path on every executor.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(tokenizer_file)
        if encoder is None:
            encoder = _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
        packer = SumOfSquaresPacker(size, TaskContext.get().partitionId() << 36, max_open)
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for low, ids, at in encoder.encode(batch.column(1)):
                ids = np.insert(ids, at[1:], END_OF_DOCUMENT)
                at = at + np.arange(len(at))
                for i in range(len(at) - 1):
                    # A copy, so that an open piece doesn't keep the whole slice in memory.
                    packer.add(keys[low + i], ids[at[i]:at[i + 1]].copy())
                if packer.done:
                    yield _rows(packer.done)
                    packer.done = []
        packer.finish()
        if packer.done:
            yield _rows(packer.done)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(pack, PIECE_SCHEMA)
