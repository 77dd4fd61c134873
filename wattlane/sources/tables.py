"""Readers of the input tables, each with an explicit schema."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per line of a downloaded raw file.
SESSION_LINES = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("body", T.StringType()),
])

# One row per file in a site folder.
RAW_FILES = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
])

# One row per recorded response of the paged session feed.
FEED_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("range_start", T.TimestampType()),
    T.StructField("range_end", T.TimestampType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {"session_lines": SESSION_LINES, "raw_files": RAW_FILES, "feed_pages": FEED_PAGES}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(data_dir, f"{name}.parquet"))


def session_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_lines")


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_files")


def feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def files_digest(spark: SparkSession, path: str) -> str:
    """A digest of a table's place and the name, size and time of each of its files."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join([path, *sorted(found)]).encode()).hexdigest()
