"""Removal of passages that repeat across documents, by winnowing over line hashes.

Around every line lies a shortest run of lines with ``min_words`` words that starts there, and one
that ends there. The least line hash of a run is its fingerprint (Schleimer and others, 2003): the
same run has the same fingerprint wherever it stands, so a run whose fingerprint occurs at one
position only can't be a repeat. The other runs are extended from the fingerprint both ways to
their whole lines, and the first position of each is looked up. Every later one is deleted.

Any repeated passage of at least ``min_words`` words that begins and ends with a line is covered by
such runs, so it goes completely. Only Spark's own functions are used. Line text never leaves the
row of its document: hashes and positions are shuffled, and counted before they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Different texts under one id are different documents: ``version`` is the hash of the text.
DOCUMENT = ["doc_id", "version"]


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that has a word: its hash, its place, and the words up to its end."""
    line = F.trim("line")
    return (docs.select(*DOCUMENT, F.posexplode(F.split("text", "\n")).alias("pos", "line"))
            .select(*DOCUMENT, "pos", F.xxhash64(line).alias("hash"),
                    (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1).alias("words"),
                    (F.length(line) > 0).alias("filled"))
            .filter("filled").drop("filled"))


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of at least ``min_words`` words that start, or end, at each line."""
    of_doc = Window.partitionBy(*DOCUMENT)
    # A repeated row has its lines at the same places, where they count once.
    once = lines.withColumn("before", F.lag("pos").over(of_doc.orderBy("pos"))) \
        .filter("before is null or before < pos").drop("before")
    placed = once.withColumn("stop", F.sum("words").over(of_doc.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("begin", F.col("stop") - F.col("words"))
    onward = of_doc.orderBy("begin").rangeBetween(0, min_words - 1)
    back = of_doc.orderBy("stop").rangeBetween(1 - min_words, 0)

    def run(frame) -> Column:
        hashes = F.collect_list("hash").over(frame)
        return F.struct(F.min("hash").over(frame).alias("fingerprint"), F.xxhash64(hashes).alias("content"),
                        F.min("pos").over(frame).alias("first"), F.max("pos").over(frame).alias("last"),
                        F.sum("words").over(frame).alias("words"))

    return (placed.select(*DOCUMENT, run(onward).alias("onward"), run(back).alias("back"))
            .select(*DOCUMENT, F.explode(F.array("onward", "back")).alias("run"))
            .select(*DOCUMENT, "run.*").filter(F.col("words") >= min_words).drop("words").distinct())


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Per document with repeats, ``runs``: the ranges of line numbers (from 0) to delete, in order.

    ``docs`` has ``doc_id``, ``version`` and ``text``.
    """
    runs = _runs(_lines(docs), min_words)
    shared = runs.groupBy("fingerprint").agg(F.count("*").alias("n")).filter("n > 1").select("fingerprint")
    matched = runs.join(shared, "fingerprint")
    origin = matched.groupBy("content").agg(F.min(F.struct(*DOCUMENT, "first", "last")).alias("origin"),
                                            F.count("*").alias("n")).filter("n > 1").drop("n")
    # A run that overlaps its own first copy is part of that copy.
    later = matched.join(origin, "content").filter(
        (F.col("doc_id") != F.col("origin.doc_id")) | (F.col("version") != F.col("origin.version"))
        | (F.col("first") > F.col("origin.last")))
    ranges = later.groupBy(*DOCUMENT).agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("ranges"))
    kind = "array<struct<first:int,last:int>>"
    joined = F.aggregate("ranges", F.array().cast(kind), lambda done, r: F.when(
        (F.size(done) > 0) & (r["first"] <= F.element_at(done, -1)["last"] + 1),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["first"].alias("first"),
            F.greatest(F.element_at(done, -1)["last"], r["last"]).alias("last")))),
    ).otherwise(F.concat(done, F.array(r))).cast(kind))
    return ranges.select(*DOCUMENT, joined.alias("runs"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id",
                          text_col: str = "text", runs_col: str = "removed_runs") -> DataFrame:
    """Delete later copies of passages of at least ``min_words`` words from every document.

    The copy with the least document id, and the least line in it, stays. Lines are compared
    without the white space around them; words are what single spaces part; blank lines neither
    break a passage nor count. Returns all columns of ``docs`` with the text changed, and
    ``runs_col``, the ranges of line numbers deleted (empty if none), in place of a column of that name.
    Null texts stay null, texts that repeat completely become empty, and rows without an id stay as
    they are. Rows with the same id and text are one document and are cleaned alike. Different texts
    under one id are cleaned as different documents, in a fixed order.
    """
    version = F.xxhash64(F.col(text_col).cast("string"))
    runs = repeated_runs(docs.select(F.col(id_col).alias("doc_id"), version.alias("version"), F.col(text_col).cast("string").alias("text"))
                         .filter("doc_id is not null"), min_words).toDF("repeat_id", "repeat_version", "repeats")
    docs = docs.drop(runs_col)
    found, text = runs["repeats"], docs[text_col]
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.exists(
        found, lambda r: (i >= r["first"]) & (i <= r["last"])))
    cleaned = F.when(found.isNull(), text).otherwise(F.array_join(kept, "\n"))
    same = (docs[id_col] == runs["repeat_id"]) & (F.xxhash64(text.cast("string")) == runs["repeat_version"])
    return docs.join(runs, same, "left").select(
        *[cleaned.alias(c) if c == text_col else docs[f"`{c}`"] for c in docs.columns],
        F.coalesce(found, F.array().cast("array<struct<first:int,last:int>>")).alias(runs_col))
