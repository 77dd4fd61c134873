"""Toxic text by weak supervision: many unreliable voters, a label model, a linear classifier.

1. Lexicons vote on every document: a stock list of insults, and lists of words that some labelled
   documents show to be more or less telling. Two patterns of shouting vote as well.
2. A generative model with a hidden class estimates how often each voter is right, and how the
   voters depend on each other, from how often every pattern of votes occurs in the corpus.
3. A linear classifier learns the model's posterior labels from all words, so it can also tell
   where no voter speaks up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.llm import linear
from wattlane.llm.decontamination import BREAKS
from wattlane.llm.words import Words, words_of
from wattlane.plans.stage import stage_table

# Common English insults.
INSULTS = ("clown", "cretin", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile", "loser", "moron",
           "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless")
PREFIXES = (4, 5, 6)  # bytes of a word's beginning
# Telling words are dealt into lexicons by how many times likelier they are in toxic texts.
TIERS = (40, 80, 160, 320)


def terms(w: Words) -> list[np.ndarray]:
    """Hashes of words and of word beginnings, told apart by kind."""
    return [w.hash, *(w.prefix_hash(n) ^ np.uint64(n) for n in PREFIXES)]


def telling_words(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> list[np.ndarray]:
    """Lexicons of words that mark toxic documents, from at most ``sample`` labelled ones.

    A word is telling if it is in at least 4 toxic documents of the sample and one in a hundred of
    them, and 40 times likelier there than in the others. So there are at most a hundred times as many
    as a toxic document has words.
    """
    known = labels.select("doc_id", "toxic").filter("toxic in (0, 1) and doc_id is not null")
    chosen = docs.select("doc_id", "text").join(linear.balanced_sample(known, "toxic", sample), "doc_id") \
        .dropDuplicates(["text"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy() > 0
            for w in words_of(batch.column(0), separators=BREAKS):
                owner, of = w.owner(), toxic[w.low:w.high]
                pairs = np.unique(np.rec.fromarrays([w.hash, owner], names="h,o"))
                found, at = np.unique(pairs.h, return_inverse=True)
                side = np.bincount(at, of[pairs.o], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(side), pa.array(np.bincount(at, minlength=len(found)) - side)],
                    names=["word", "toxic", "clean"])

    sizes = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = (max(1, min(sizes.get(v, 0), sample // 2)) for v in (1, 0))
    counted = chosen.select("text", F.col("toxic").cast("int")).mapInArrow(count, "word long, toxic long, clean long") \
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")) \
        .filter(F.col("toxic") >= max(4, toxic / 100)) \
        .select("word", (F.col("toxic") / toxic / ((F.col("clean") + 0.5) / clean)).alias("likelier")) \
        .filter(F.col("likelier") >= TIERS[0]).toPandas()
    tier = np.searchsorted(TIERS, counted["likelier"].to_numpy(float), side="right") - 1
    h = counted["word"].to_numpy(np.int64).view(np.uint64)
    return [np.sort(h[tier == t]) for t in range(len(TIERS))]


def _in(h: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    if not len(lexicon):
        return np.zeros(len(h), bool)
    return lexicon[np.minimum(np.searchsorted(lexicon, h), len(lexicon) - 1)] == h


def vote(docs: DataFrame, lexicons: list[np.ndarray]) -> DataFrame:
    """``doc_id`` and ``votes`` of every document: one bit per voter, set if it finds the text toxic."""
    insults = np.sort(next(words_of(pa.array([" ".join(INSULTS)]))).hash)

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch.column(1), separators=BREAKS):
                n, owner = w.high - w.low, w.owner()
                heard = [_in(w.hash, lexicon) for lexicon in (insults, *lexicons)]
                votes = np.zeros(n, np.int64)
                for bit, found in enumerate(heard):
                    votes |= (np.bincount(owner[found], minlength=n) > 0).astype(np.int64) << bit
                marks = np.concatenate([[0], np.cumsum(w.data == ord("!"))])
                share = np.diff(marks[w.bounds]) / np.maximum(np.diff(w.first), 1)
                for bit, least in enumerate((0.02, 0.5)):
                    votes |= (share > least).astype(np.int64) << (len(heard) + bit)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(w.low, n), pa.array(votes)],
                                                 names=["doc_id", "votes"])

    return docs.select("doc_id", "text").mapInArrow(cast, "doc_id long, votes long")


@dataclass
class LabelModel:
    """How often each voter speaks up for toxic and clean texts, and how much it adds to the others.

    A voter that stays silent abstains: an insult in one language says nothing about lexicons of others.
    Only that all of them are silent counts as a sign, as a voter of its own (the last one).
    """

    prior: float
    sensitivity: np.ndarray
    false_alarms: np.ndarray
    correlation: np.ndarray  # of the voters within a class
    weight: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that each row of 0/1 votes belongs to a toxic text."""
        gain = _with_silence(votes) * np.log(self.sensitivity / self.false_alarms)
        z = gain @ self.weight + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _with_silence(votes: np.ndarray) -> np.ndarray:
    return np.column_stack([votes, ~votes.any(axis=1)]).astype(float)


def fit_label_model(votes: np.ndarray, count: np.ndarray, known: np.ndarray | None = None, rounds: int = 60) -> LabelModel:
    """Expectation maximisation over the distinct vote patterns and their counts.

    ``known`` has two columns: how many texts labelled toxic and clean have each pattern. In every round
    they weigh as much as all other texts of their class, so that toxic texts of a small language
    keep the voters who find them. Within a class, voters that say the same are one witness: a voter's weight
    is one over the sum of its squared correlations with all voters.
    """
    spoken = _with_silence(votes)
    n = spoken.shape[1]
    p = np.where(votes[:, :-2].any(axis=1), 0.9, 0.02)  # at first, believe any lexicon
    for _ in range(rounds):
        sides = []
        for side, q in enumerate((p, 1 - p)):
            mass = count * q
            total = mass.sum()
            if known is not None and known[:, side].sum() > 0:
                mass = mass + known[:, side] * max(total, 1) / known[:, side].sum()
            rate = (mass @ spoken + 0.5) / (mass.sum() + 1)
            spread = (spoken - rate) * mass[:, None]
            cov = (spread.T @ (spoken - rate)) / (mass.sum() + 1e-9)
            sd = np.sqrt(np.diag(cov)) + 1e-6
            sides.append((rate, cov / np.outer(sd, sd), total))
        (hit, with_toxic, toxic), (false, with_clean, clean) = sides
        correlation = (with_toxic + with_clean) / 2
        correlation[-1] = correlation[:, -1] = 0  # silence never adds to what a voter says
        np.fill_diagonal(correlation, 1)
        model = LabelModel(float(np.clip(toxic / (toxic + clean), 1e-4, 0.5)), np.clip(hit, 1e-4, 1 - 1e-4),
                           np.clip(false, 1e-5, 1 - 1e-4), correlation, 1 / (correlation ** 2).sum(axis=1).reshape(n))
        new = model.posterior(votes)
        if np.abs(new - p).max() < 1e-5:
            break
        p = new
    return model


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> linear.LinearModel:
    """The whole recipe. Labels (``doc_id``, ``toxic``) choose the lexicons' terms and anchor the label model.

    The label model takes the votes of all documents, and of at most ``sample`` labelled ones; the classifier
    is fitted on at most ``sample`` documents, half of them with a toxic posterior label.
    """
    lexicons = telling_words(docs, labels, sample)
    voted = stage_table(vote(docs, lexicons), "votes")
    # At most two to the number of voters patterns, and far fewer occur.
    patterns = voted.groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").collect()
    voters = 3 + len(lexicons)
    code = np.array([r["votes"] for r in patterns], np.int64)
    bits = (code[:, None] >> np.arange(voters)) & 1
    count = np.array([r["n"] for r in patterns], float)
    known = np.zeros((len(code), 2))
    marked = linear.balanced_sample(labels.select("doc_id", "toxic").filter("toxic in (0, 1) and doc_id is not null"), "toxic", sample)
    for r in voted.join(marked, "doc_id").groupBy("votes", "toxic").agg(F.count("*").alias("n")).collect():
        known[np.searchsorted(code, r["votes"]), 1 - int(r["toxic"])] += r["n"]
    posterior = fit_label_model(bits, count, known).posterior(bits) if len(code) else np.zeros(0)
    share = float((posterior * count).sum() / count.sum()) if len(code) else 0.0
    spark = docs.sparkSession
    labelled = voted.join(F.broadcast(spark.createDataFrame(
        [(int(c), float(p), int(p >= 0.5)) for c, p in zip(code, posterior)], "votes long, posterior double, toxic int")), "votes")
    chosen = linear.balanced_sample(labelled.filter("doc_id is not null").select("doc_id", "toxic", "posterior"), "toxic", sample)
    joined = docs.select("doc_id", "text").join(chosen, "doc_id")
    samples, p = linear.collect_samples(joined, terms, "posterior", True, BREAKS)
    return linear.fit(samples, (p >= 0.5).astype(float), share, shrink=1.5, certainty=np.maximum(np.abs(2 * p - 1), 1e-3))


def score_toxicity(docs: DataFrame, model: linear.LinearModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every document's whole text.

    Null and empty texts get the score of a text without words; repeated rows repeat.
    """
    return linear.score_documents(docs, model, terms, True, BREAKS)
