"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, data_dir) that works on all documents the stage before it
kept. ``run`` stores every stage's result as a table in the shared folder and reads it back, so a
lost executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane.llm import decontamination, line_dedup, near_duplicates, packing, quality
from wattlane.llm.queries import table, tokenizer_path
from wattlane.plans.stage import drop_staged, stage_table, staged_count
from wattlane.session import limit_batches


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores after it if ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts. It learns from the labels."""
    return quality.keep_good_documents(docs, quality.fit_quality_model(docs, table(spark, data_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that an earlier document has, and documents of which nothing is left then."""
    runs = unused_name(docs, "removed_runs")
    cleaned = line_dedup.remove_repeated_lines(docs, runs_col=runs)
    return cleaned.filter((F.size(runs) == 0) | (F.trim("text") != "")) \
        .withColumn("n_chars", F.when(F.size(runs) == 0, F.col("n_chars")).otherwise(F.length("text"))) \
        .select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of every class of near duplicates, once.

    Rows are told apart by a stored key, so different texts under one id are different documents.
    Rows without an id stay as they are.
    """
    key = unused_name(docs, "row_key")
    keyed = stage_table(docs.withColumn(key, F.monotonically_increasing_id()), "keyed")
    known = keyed.filter("doc_id is not null")
    classes = near_duplicates.near_duplicate_classes(known, id_col=key).toDF(key, "class_id")
    classes = stage_table(classes.join(known.select(key, "doc_id"), key), "classes")
    kept = classes.groupBy("class_id").agg(F.min_by(key, F.struct("doc_id", key)).alias(key))
    # The keys to drop are few, so stored on their own they can be sent to the texts.
    dropped = stage_table(classes.join(kept, key, "left_anti").select(key), "dropped")
    return keyed.join(dropped, key, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    Different texts under one id, or without an id, are judged one by one.
    """
    key = unused_name(docs, "content_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    leaks = decontamination.contaminated_documents(keyed, table(spark, data_dir, "benchmark"), id_col=key)
    dropped = stage_table(leaks.select(F.col("doc_id").alias(key)).distinct(), "dropped")
    return keyed.join(dropped, key, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens: one row per piece, with its token ids."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", drop_poor_documents),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder. What a stage stored on its way is deleted after it."""
    limit_batches(spark)
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        staged = staged_count()
        docs = stage_table(stage(spark, docs, data_dir), name)
        drop_staged(spark, staged, keep=1)
    return docs
