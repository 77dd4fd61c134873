"""Linear text classifiers over hashed features: fitting on a bounded sample, scoring in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.llm.words import Words, words_of

BITS = 18  # features are hashed to 2^BITS places

# Gives the 64-bit hashes of a slice's features, one array per kind with one entry per word.
Extract = Callable[[Words], list[np.ndarray]]


def distinct_features(w: Words, extract: Extract) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashed features in a row, and where each text's begin."""
    owner = w.owner().astype(np.uint64) << np.uint64(BITS)
    keys = np.unique(np.concatenate([owner | (h >> np.uint64(64 - BITS)) for h in extract(w)]))
    bounds = np.searchsorted(keys, np.arange(w.high - w.low + 1).astype(np.uint64) << np.uint64(BITS))
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.uint32), bounds


@dataclass
class LinearModel:
    """Scores texts as ``sigmoid(slope * margin + offset)``; texts are scaled to length 1."""

    weight: np.ndarray  # of each feature, with the feature's own scale multiplied in
    square: np.ndarray  # of each feature's scale
    bias: float
    slope: float
    offset: float

    def margins(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        total = np.bincount(owner, self.weight[features], len(bounds) - 1)
        length = np.sqrt(np.bincount(owner, self.square[features], len(bounds) - 1))
        return total / np.maximum(length, 1e-6) + self.bias

    def scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        z = self.slope * self.margins(features, bounds) + self.offset
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def log_count_ratio(samples: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """Naive Bayes log-count ratio of every feature: positive where it favours label 1."""
    size = 1 << BITS
    counts = [np.bincount(np.concatenate([s for s, v in zip(samples, y > 0) if v == side] or [np.zeros(0, np.int64)])
                          .astype(np.int64), minlength=size) + 1.0 for side in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit_hinge(samples: list[np.ndarray], y: np.ndarray, scale: np.ndarray, cost: np.ndarray, passes: int = 12) -> tuple[np.ndarray, float]:
    """Linear support vectors by dual coordinate descent (Hsieh and others, 2008).

    One dual variable a sample is optimised exactly in turn, in a random order, within 0 and its
    ``cost``; the weights follow. ``y`` is 1 or -1.
    """
    random, w, bias = np.random.default_rng(7), np.zeros(len(scale)), 0.0
    values = []
    for s in samples:
        v = scale[s]
        values.append(v / max(float(np.sqrt(v @ v)), 1e-6))
    alpha = np.zeros(len(samples))
    for _ in range(passes):
        moved = 0.0
        for i in random.permutation(len(samples)):
            s, v = samples[i], values[i]
            slack = y[i] * (w[s] @ v + bias) - 1
            new = min(max(alpha[i] - slack / 2, 0.0), cost[i])  # 2: the text's and the bias's square
            if new != alpha[i]:
                step = (new - alpha[i]) * y[i]
                w[s] += step * v
                bias += step
                moved = max(moved, abs(step))
                alpha[i] = new
        if moved < 1e-3:
            break
    return w, bias


def fit_sigmoid(margin: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt's method, by Newton steps)."""
    positive, negative = weight[y > 0].sum(), weight[y <= 0].sum()
    target = np.where(y > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x, theta = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        gradient = x.T @ (weight * (p - target)) + 1e-3 * theta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        theta -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(theta[0], 1e-3)), float(theta[1])


def fit(samples: list[np.ndarray], label: np.ndarray, share: float, shrink: float = 0.0,
        certainty: np.ndarray | None = None) -> LinearModel:
    """Fit on 0/1 labels, every feature scaled by its log-count ratio less ``shrink``.

    ``share``: of label 1 among all texts, to which scores are adjusted. ``shrink`` above 0 drops
    features that tell little, so that a few telling words count in a long text too.
    Every fifth sample is kept back to turn margins into probabilities. With one label only, every
    text scores ``share``.
    """
    size = 1 << BITS
    if len(set(label.tolist())) < 2:
        odds = min(max(share, 1e-3), 1 - 1e-3)
        return LinearModel(np.zeros(size), np.ones(size), 0.0, 1.0, float(np.log(odds / (1 - odds))))
    y = np.where(label > 0, 1.0, -1.0)
    certainty = np.ones(len(y)) if certainty is None else certainty
    kept = np.arange(len(y)) % 5 == 4
    if len(set(y[kept])) < 2 or len(set(y[~kept])) < 2:
        kept = np.ones(len(y), bool)
    learn = np.flatnonzero(~kept) if not kept.all() else np.arange(len(y))
    chosen = [samples[i] for i in learn]
    ratio = log_count_ratio(chosen, y[learn])
    scale = np.sign(ratio) * np.maximum(np.abs(ratio) - shrink, 0)
    w, bias = fit_hinge(chosen, y[learn], scale, 10 * certainty[learn])
    model = LinearModel((w * scale).astype(np.float32), (scale * scale).astype(np.float32), bias, 1.0, 0.0)
    back = np.flatnonzero(kept)
    bounds = np.concatenate([[0], np.cumsum([len(samples[i]) for i in back])])
    margin = model.margins(np.concatenate([samples[i] for i in back]), bounds)
    ones = (y[back] > 0).mean()
    weight = np.where(y[back] > 0, share / ones, (1 - share) / (1 - ones)) * certainty[back]
    model.slope, model.offset = fit_sigmoid(margin, y[back], weight)
    return model


def collect_samples(docs: DataFrame, extract: Extract, extra: str, lower: bool, separators: bytes) -> tuple[list, np.ndarray]:
    """Features and the ``extra`` number of a bounded set of documents (columns doc_id, text, ``extra``)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch.column(0), lower, separators):
                found, bounds = distinct_features(w, extract)
                rows = [found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1).slice(w.low, len(rows)),
                                                  batch.column(2).slice(w.low, len(rows))],
                                                 names=["features", "value", "order"])

    # The same order whichever task ends first, so that fitting gives the same model each time.
    table = docs.select("text", F.col(extra).cast("double").alias("value"), F.xxhash64("doc_id").alias("order")) \
        .mapInArrow(find, "features binary, value double, order long").toArrow()
    order = np.argsort(table.column("order").to_numpy())
    features, value = table.column("features").to_pylist(), table.column("value").to_numpy()
    return [np.frombuffer(features[i], np.uint32) for i in order], value[order]


def score_documents(docs: DataFrame, model: LinearModel, extract: Extract, lower: bool, separators: bytes) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs`` (columns doc_id, text), whole texts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch.column(1), lower, separators):
                scores = model.scores(*distinct_features(w, extract))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(w.low, w.high - w.low), pa.array(scores)],
                                                 names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_documents(docs: DataFrame, model: LinearModel, extract: Extract, lower: bool, separators: bytes,
                   least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all columns and no shuffle."""
    column = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(*distinct_features(w, extract)) for w in words_of(batch.column(column), lower, separators)]
            yield batch.filter(pa.array(np.concatenate([*scores, np.zeros(0)]) >= least))

    return docs.mapInArrow(keep, docs.schema)


def balanced_sample(rows: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` rows of (doc_id, ``label``), half of each label, the same on every run."""
    order = F.xxhash64("doc_id", F.lit(3))
    halves = [rows.filter(F.col(label) == v).orderBy(order, "doc_id").limit(size // 2) for v in (0, 1)]
    return F.broadcast(halves[0].union(halves[1]))
