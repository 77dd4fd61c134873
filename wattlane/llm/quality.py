"""Text quality by support vectors on naive Bayes features.

A text's indicators of word and word-shape n-grams are scaled by their class log-count ratios. A
linear hinge-loss model is fitted on them by dual coordinate descent (Wang and Manning, 2012).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.llm import linear
from wattlane.llm.words import Words, mix

SPACES = bytes(range(33))
# A byte's kind: 1 small or non-ASCII letter, 2 capital, 3 digit, other characters their own.
_KIND = np.array([1 if b >= 128 or chr(b).islower() else 2 if chr(b).isupper() else 3 if chr(b).isdigit() else b + 4
                  for b in range(256)], np.uint64)


def _after(h: np.ndarray, w: Words, steps: int) -> np.ndarray:
    """The value ``steps`` words earlier, 0 before the text's first word."""
    moved = np.zeros_like(h)
    moved[steps:] = h[:-steps] if steps < len(h) else 0
    place = np.arange(len(h)) - np.repeat(w.first[:-1], np.diff(w.first))
    return np.where(place >= steps, moved, np.uint64(0))


def ngrams(w: Words) -> list[np.ndarray]:
    """Hashes of words, word pairs, and one to three word shapes.

    A shape is the kinds of a word's first and last three characters, and whether the word repeats
    the one before.
    """
    before = _after(w.hash, w, 1)
    shape = _KIND[w.data[w.start]]
    for back in (1, 2, 3):
        shape = shape * np.uint64(260) + _KIND[w.data[np.maximum(w.start, w.end - back)]]
    shape = shape * np.uint64(2) + (w.hash == before) + np.uint64(1)
    s1, s2, k = _after(shape, w, 1), _after(shape, w, 2), np.uint64(0x9E3779B97F4A7C15)
    return [w.hash, mix(before * k + w.hash), mix(shape), mix(s1 * k + shape + np.uint64(7)),
            mix((s2 * k + s1) * k + shape + np.uint64(11))]


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> linear.LinearModel:
    """Fit on at most ``sample`` labelled documents, half of each label.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other values are ignored). The sample is
    spread evenly over the documents by a hash of their ids.
    """
    known = labels.select("doc_id", "quality").filter("quality in (0, 1) and doc_id is not null")
    share = known.agg(F.avg("quality")).first()[0]
    chosen = docs.select("doc_id", "text").join(linear.balanced_sample(known, "quality", sample), "doc_id")
    return linear.fit(*linear.collect_samples(chosen, ngrams, "quality", False, SPACES),
                      0.5 if share is None else share)


def score_quality(docs: DataFrame, model: linear.LinearModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document's whole text.

    Null and empty texts get the score of a text without n-grams; repeated rows repeat.
    """
    return linear.score_documents(docs, model, ngrams, False, SPACES)


def keep_good_documents(docs: DataFrame, model: linear.LinearModel, least: float = 0.3) -> DataFrame:
    """The documents whose text scores at least ``least``, as they are."""
    return linear.keep_documents(docs, model, ngrams, False, SPACES, least)
