"""The corpus operators applied to the tables of one data folder.

Each query is a function of (spark, data_dir) and runs over the whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane.llm import (
    decontamination, fill_in_middle, fingerprints, html_text, language, line_dedup, near_duplicates, packing,
    piece_tokens, quality, toxicity, warc, whitening,
)
from wattlane.session import work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens, with a digest of each piece's ids."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates: five-word shingles, similarity of 0.8 or more."""
    return near_duplicates.near_duplicate_classes(table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier document has."""
    return line_dedup.remove_repeated_lines(table(spark, data_dir, "documents")) \
        .select("doc_id", "text", "removed_runs")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the place."""
    return decontamination.contaminated_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def _fold(buckets: int) -> Column:
    """A document's fold, from a checksum of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from four of five folds of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality.fit_quality_model(docs, labels.filter(_fold(5) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score; three of four folds of the labels choose the lexicons."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity_model(docs, labels.filter(_fold(4) != 2))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, with dictionaries from three of four folds."""
    docs = table(spark, data_dir, "documents")
    found = language.identify_languages(docs, language.language_dictionaries(docs.filter(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "reliable")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with the next document's and an edited text's."""
    return fingerprints.compare_with_next(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(table(spark, data_dir, "pages")) \
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC files, the files normalised, and the records read back by offset."""
    folder = work_dir(spark, "warc", uuid.uuid4().hex)
    whole = warc.write_archives(warc.page_records(table(spark, data_dir, "pages")), folder)
    records = warc.read_records(warc.normalise_archives(whole, folder))

    def page(column: str) -> Column:
        return F.substring_index(column, ":", -1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids under the piece vocabulary, and the text they decode to, as digests."""
    path = tokenizer_path("piece_bpe_32k.model")
    texts = piece_tokens.decode_texts(piece_tokens.encode_texts(table(spark, data_dir, "documents"), path), path)
    digits = F.array_join(F.col("ids").cast("array<string>"), ",")
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(digits, 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def documents_to_fill_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and restored again, as digests."""
    cut = fill_in_middle.fill_in_middle(table(spark, data_dir, "documents"))
    restored = fill_in_middle.restore_order(F.col("text"), F.col("form"))
    return cut.select("doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"),
                      F.col("middle_units").alias("middle_chars"), F.sha2("text", 256).alias("output_sha256"),
                      F.sha2(restored, 256).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's 16 leading components, whitened: one row for each."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding"), 64, 1_000_000).alias("x"))
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")) \
        .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                "whitened", explained[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))
