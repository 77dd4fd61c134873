"""Writing an intermediate table to the shared folder and reading it back.

A written table cuts the lineage: later stages read the stored rows instead of recomputing
them, a lost executor costs only a re-read, and filters on derived columns stop at the table
scan (where Parquet statistics serve them) instead of being pushed back into the expression
that derived the column and evaluated there once per predicate.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wattlane.session import work_dir

# Folders written by this process and not dropped yet.
_WRITTEN: list[str] = []


def stage_path(df: DataFrame, name: str) -> str:
    """Write ``df`` as Parquet below the shared folder under a fresh name; returns the path."""
    path = work_dir(df.sparkSession, "stage", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    _WRITTEN.append(path)
    return path


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder under a fresh name and read it back."""
    return df.sparkSession.read.schema(df.schema).parquet(stage_path(df, name))


def drop_staged(spark: SparkSession, since: int = 0, keep: int = 0) -> None:
    """Delete the tables this process has staged, from the ``since``-th that still exists on.

    The ``keep`` newest stay.

    Frames that read a dropped table stop working, so call this once their results are written.
    ``staged_count()`` before a job gives the ``since`` that drops only that job's tables.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while len(_WRITTEN) > since + keep:
        path = jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(-1 - keep))
        path.getFileSystem(conf).delete(path, True)


def staged_count() -> int:
    """How many staged tables exist now."""
    return len(_WRITTEN)
