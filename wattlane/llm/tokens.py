"""Token ids of whole texts under a byte-pair vocabulary with word ends.

Such a vocabulary never merges across words, so the ids of a text are the ids of its words in a
row. Most words of a corpus are repeats: each task encodes a distinct word once and looks the
others up by hash.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from wattlane.llm.words import words_of

# Distinct words kept for look-up in one Python worker (about 60 MB).
KEPT_WORDS = 1_500_000

# How the vocabulary splits text into words.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END, TEXT_BREAK = "\0", "\n"


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encodes texts with a ``tokenizers`` JSON file of a byte-pair model with ``</w>`` word ends.

    Ids equal those of ``tokenizers`` without added special tokens. A word's bytes plus one end
    byte are merged by the rank of the file's merges.
    """

    def __init__(self, path: str):
        self._path = path
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters, vocab = _byte_letters(), model["vocab"]
        end = WORD_END.encode()

        def raw(token: str) -> bytes:
            stem = token.removesuffix("</w>")
            return bytes(letters[c] for c in stem) + end * (stem != token)

        ranks: dict[bytes, int] = {}
        ids: list[int] = []

        def add(piece: bytes, token_id: int) -> None:
            ranks.setdefault(piece, len(ids))
            ids.append(token_id)

        written = {b: c for c, b in letters.items()}
        for b in range(256):
            add(bytes([b]), vocab.get(written[b], -1))
        for b in range(1, 256):
            add(bytes([b]) + end, vocab.get(written[b] + "</w>", -1))
        for merge in model["merges"]:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            add(raw(left + right), vocab[left + right])
        self._bpe = tiktoken.Encoding("words", pat_str=r"[^\x00\s]+\x00|\n", mergeable_ranks=ranks, special_tokens={})
        self._ids = np.array(ids, np.int64)
        self._break = ranks[TEXT_BREAK.encode()]
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._start = self._length = np.zeros(0, np.int64)
        self._flat = np.zeros(0, np.uint32)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and each word's number of ids."""
        if any(b"\0" in w for w in words):  # the end mark itself; rare enough for the general encoder
            whole = Tokenizer.from_file(self._path)
            whole.encode_special_tokens = True
            found = whole.encode_batch([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
            return np.array([i for e in found for i in e.ids], np.uint32), np.array([len(e.ids) for e in found])
        text = unicodedata.normalize("NFC", TEXT_BREAK.join(w.decode("utf-8", "replace") for w in words))
        # Lower case letter by letter: a final capital sigma has no form of its own.
        text = text.replace("Σ", "σ").lower()
        found = np.array(self._bpe.encode_ordinary(PIECES.sub(r"\g<0>" + WORD_END, text) + TEXT_BREAK), np.int64)
        breaks = np.flatnonzero(found == self._break)
        lengths = np.diff(np.concatenate([[-1], breaks])) - 1
        return self._ids[np.delete(found, breaks)].astype(np.uint32), lengths

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        flat, lengths = self._encode_words(words)
        start = np.cumsum(lengths) - lengths + len(self._flat)
        self._flat = np.concatenate([self._flat, flat])
        at = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, at, hashes)
        self._start = np.insert(self._start, at, start)
        self._length = np.insert(self._length, at, lengths)

    def encode(self, texts: pa.Array):
        """Yields (index of the first text, ids of some texts in a row, where each text's ids begin)."""
        for w in words_of(texts, lower=False, separators=b" \n"):
            distinct, at, inverse = np.unique(w.hash, return_index=True, return_inverse=True)
            if len(self._known) > KEPT_WORDS:
                self._forget()
            seat = np.searchsorted(self._known, distinct)
            new = np.ones(len(distinct), bool)
            inside = seat < len(self._known)
            new[inside] = self._known[seat[inside]] != distinct[inside]
            if new.any():
                raw, fresh = w.data.tobytes(), at[new]
                self._learn(distinct[new], [raw[a:b] for a, b in zip(w.start[fresh].tolist(), w.end[fresh].tolist())])
                seat = np.searchsorted(self._known, distinct)
            length, start = self._length[seat][inverse], self._start[seat][inverse]
            stop = np.cumsum(length)
            total = int(stop[-1]) if len(stop) else 0
            ids = self._flat[np.arange(total) + np.repeat(start - (stop - length), length)]
            yield w.low, ids, np.concatenate([[0], stop])[w.first]
