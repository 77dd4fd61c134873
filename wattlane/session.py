"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job needs: instants are handled in UTC, adaptive execution re-plans joins
# and partition counts from runtime statistics, and Parquet instants are written as
# TIMESTAMP_MICROS so that row-group statistics can prune time ranges. Partition folders keep their
# names as text: a site may be called '0100'. Of a key repeated in a JSON object, the last value counts.
# Tables are read in parts of 16 MB: parts as large as Spark's come to few more than there are cores, and
# then most cores wait for the last ones.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a running session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def limit_batches(spark: SparkSession) -> None:
    """Hand Python workers at most about 4 MB of rows at a time.

    By default 10,000 rows go at once. With long texts, several such batches fill an executor's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("wattlane")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session that names none gets a fresh local folder. On a cluster such a folder would
    lie on one machine only, so a missing setting is an error there.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="wattlane-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir() or current
    return current


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder for the tables a job writes."""
    return "/".join([shared_dir(spark).rstrip("/"), "wattlane", *parts])
