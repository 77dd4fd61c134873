"""Token ids of whole texts under a SentencePiece byte-pair model, and the texts of such ids.

The model merges the neighbouring symbols whose joint piece ranks best, the leftmost first, until no
two neighbours form a piece. Here all new words of a slice are merged together, on flat arrays: every
round finds the best rank in each word, merges all places that have it, and drops finished words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wattlane.llm.words import slices

SPACE = "▁"  # how pieces write a space
NONE = np.int32(2**31 - 1)  # the rank of neighbours that form no piece
# Symbols and characters kept for look-up in one Python worker; beyond that it starts anew.
KEPT_WORDS, KEPT_IDS = 1_000_000, 16_000_000
LONG_WORD = 30  # characters


class PieceModel:
    """The pieces of a model file as look-up tables: ranks, merges, and the bytes each id stands for."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        ids = range(self.size)
        pieces = [model.id_to_piece(i) for i in ids]
        normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        if any(model.is_unused(i) for i in ids) or model.normalize("  aＡ ") != f"{SPACE * 3}aＡ{SPACE}":
            raise ValueError(f"{path}: only models without unused pieces that keep texts as they are can be used")
        self.byte = np.zeros(256, np.int32)
        self.surface = [b"" if model.is_control(i) else p.replace(SPACE, " ").encode() for i, p in zip(ids, pieces)]
        for i in ids:
            if model.is_byte(i):
                value = int(pieces[i][1:-1], 16)
                self.byte[value], self.surface[i] = i, bytes([value])
        self.surface[model.unk_id()] = " ⁇ ".encode()
        self.opens_with_space = np.array([pieces[i].startswith(SPACE) for i in ids])

        # Symbols are ids, then characters that only stand inside pieces. 0 is any other character.
        seat = {pieces[i]: i for i in normal}
        for c in sorted({c for i in normal for c in pieces[i]} - seat.keys()):
            seat[c] = len(seat) + self.size
        self.symbol = np.zeros(0x110000, np.int32)
        for piece, i in seat.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        scores = np.array([model.get_score(i) for i in normal])
        rank = dict(zip(normal, np.unique(-scores, return_inverse=True)[1].tolist()))
        merges = {(seat[p[:k]] << 32) + seat[p[k:]]: i for i in normal for p in [pieces[i]]
                  for k in range(1, len(p)) if p[:k] in seat and p[k:] in seat}
        self._pair = np.array(sorted(merges), np.int64)
        self._piece = np.array([merges[k] for k in self._pair.tolist()] + [0], np.int32)
        self._rank = np.array([rank[i] for i in self._piece[:-1].tolist()] + [NONE], np.int32)
        # Characters that stand side by side in a piece; no merge reaches across any others.
        self._beside = np.unique(np.array([(ord(a) << 32) + ord(b) for i in normal for a, b in zip(pieces[i], pieces[i][1:])], np.int64))
        across = any(re.search(f"[^{SPACE}]{SPACE}", pieces[i]) for i in normal)
        self.words = re.compile("(?s).+" if across else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair of symbols forms, and its rank: ``NONE`` where there is none."""
        pair = (left.astype(np.int64) << 32) + right
        at = np.searchsorted(self._pair, pair)
        at[self._pair[np.minimum(at, len(self._pair) - 1)] != pair] = len(self._pair)
        return self._piece[at], self._rank[at]

    def side_by_side(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.isin((left.astype(np.int64) << 32) + right, self._beside)


@cache
def model_of(path: str) -> PieceModel:
    """One model per file and Python worker."""
    return PieceModel(path)


def _places(rank: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Where a pair of its word's best rank stands. Of overlapping places, every second one is left out."""
    at = np.flatnonzero(rank == best)
    chain = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    return at[(np.arange(len(at)) - np.repeat(chain, np.diff(np.append(chain, len(at))))) % 2 == 0]


def merge_symbols(model: PieceModel, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of each word until no two neighbours form a piece.

    Returns the symbols and whether each place still holds one. A round merges every word's best pair
    wherever it stands. If that makes a pair that ranks as well or better, that pair comes next, so the
    word's later places wait for another round.
    """
    result, holds, place = symbol.copy(), np.ones(len(symbol), bool), np.arange(len(symbol))
    piece, rank = (np.append(x, NONE) for x in model.merge(symbol[:-1], symbol[1:]))  # of each symbol and the next
    rank[:-1][word[:-1] != word[1:]] = NONE
    while len(symbol):
        begin = np.flatnonzero(np.diff(word, prepend=-1))
        best = np.repeat(np.minimum.reduceat(rank, begin), np.diff(np.append(begin, len(word))))
        open_ = best != NONE
        result[place[~open_]] = symbol[~open_]
        symbol, word, place, piece, rank, best = (x[open_] for x in (symbol, word, place, piece, rank, best))
        if not len(symbol):
            break
        at = _places(rank, best)
        made, now = piece[at], word[at]
        # Neighbours as they are when a place's turn comes: places before it are merged, later ones aren't.
        joined = np.diff(at, prepend=-3) == 2
        before = np.where(joined, at - 2, at - 1)
        after = np.minimum(at + 2, len(symbol) - 1)
        left = np.where(joined, np.roll(made, 1), symbol[before])
        made_left, rank_left = model.merge(left, made)
        made_right, rank_right = model.merge(made, symbol[after])
        rank_left[(before < 0) | (word[before] != now)] = NONE
        rank_right[(at + 2 >= len(symbol)) | (word[after] != now)] = NONE
        halts = np.append(0, np.cumsum(np.minimum(rank_left, rank_right) <= rank[at])[:-1])
        first = np.flatnonzero(np.diff(now, prepend=-1))
        turn = halts == np.repeat(halts[first], np.diff(np.append(first, len(at))))
        at, before, known = at[turn], before[turn], (before >= 0)[turn] & (word[before] == now)[turn]
        symbol[at], piece[at], rank[at] = made[turn], made_right[turn], rank_right[turn]
        piece[before[known]], rank[before[known]] = made_left[turn][known], rank_left[turn][known]
        stays = np.ones(len(symbol), bool)
        stays[at + 1] = False
        holds[place[~stays]] = False
        symbol, word, place, piece, rank = (x[stays] for x in (symbol, word, place, piece, rank))
    return result, holds


def merge_words(model: PieceModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and each word's number of ids."""
    code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    length = np.array([len(w) for w in words])
    owner = np.repeat(np.arange(len(words)), length)
    begins = np.diff(owner, prepend=-1) != 0
    # Parts that no merge can leave, so that a long text without spaces is merged as many short words.
    inside = np.flatnonzero(~begins & (length > LONG_WORD)[owner])
    begins[inside] = ~model.side_by_side(code[inside - 1], code[inside])
    result, holds = merge_symbols(model, model.symbol[code], np.cumsum(begins))
    # Characters that are no piece are written as their UTF-8 bytes.
    other = ((result == 0) | (result >= model.size)) & holds
    spelt = [model.byte[np.frombuffer(chr(c).encode(), np.uint8)] for c in code[other].tolist()]
    width = holds.astype(np.int64)
    width[other] = [len(b) for b in spelt]
    ids = np.repeat(result, width)
    if spelt:
        ids[np.repeat(other, width)] = np.concatenate(spelt)
    return ids, np.bincount(owner, width, len(words)).astype(np.int64)


class PieceEncoder:
    """Encodes texts; each distinct word is merged once per Python worker."""

    def __init__(self, path: str):
        self.model = model_of(path)
        self._forget()

    def _forget(self) -> None:
        self._known: defaultdict[str, int] = defaultdict()
        self._known.default_factory = self._known.__len__  # a new word gets the next number
        self._ids, self._first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin."""
        found = [self.model.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self._known) > KEPT_WORDS or len(self._ids) > KEPT_IDS:
            self._forget()
        old = len(self._known)
        word = np.fromiter(map(self._known.__getitem__, chain.from_iterable(found)), np.int64)
        if len(self._known) > old:
            fresh = [*islice(reversed(self._known), len(self._known) - old)][::-1]
            ids, length = merge_words(self.model, fresh)
            self._ids = np.concatenate([self._ids, ids])
            self._first = np.concatenate([self._first, self._first[-1] + np.cumsum(length)])
        start, length = self._first[word], self._first[word + 1] - self._first[word]
        stop = np.cumsum(length)
        ids = self._ids[np.arange(stop[-1] if len(stop) else 0) + np.repeat(start - (stop - length), length)]
        return ids, np.append(0, stop)[np.cumsum([0, *map(len, found)])]


def decode(model: PieceModel, ids: np.ndarray) -> str:
    """The text that encoding turned into ``ids``: without the space that it put in front."""
    text = b"".join(map(model.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
    return text[1:] if len(ids) and model.opens_with_space[ids[0]] else text


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, equal to those of the sentencepiece library.

    No begin or end id is added. A null or empty text has no ids. Repeated rows stay repeated, rows
    without an id are kept, a text may be as long as memory of one task allows, and other columns are
    ignored. The model file must lie at ``model_path`` on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_path)
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            for low, high in slices(np.append(0, np.cumsum(size, dtype=np.int64))):
                ids, first = encoder.encode([t or "" for t in batch.column(1).slice(low, high - low).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))], names=["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded ``text``. Null ids give an empty text."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_of(model_path)
        for batch in batches:
            lists = batch.column(1)
            at = lists.offsets.to_numpy()
            ids = lists.values.to_numpy()
            texts = (decode(model, ids[a:b]) for a, b in zip(at, at[1:]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    rows = encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(decode_batches, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
