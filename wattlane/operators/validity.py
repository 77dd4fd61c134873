"""Validity rules of parsed sessions and the quarantine of rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.functions import hours_between
from wattlane.operators.parse import LINE_KEY

# Names of the validity rules, in the order they are reported.
RULES = [
    "disconnect_before_connect",
    "negative_energy",
    "done_charging_outside_session",
    "implausible_average_power",
    "session_longer_than_72h",
]


def invalid_reasons(max_kw: float = 30.0, max_hours: float = 72.0):
    """Array of the names of every rule a parsed row breaks, in rule order; empty if valid."""
    conn, disc, done = F.col("connection_time"), F.col("disconnect_time"), F.col("done_charging_time")
    kwh = F.col("kwh_delivered")
    h = hours_between(conn, disc)
    fired = [
        disc <= conn,
        kwh < 0,
        done.isNotNull() & ((done < conn) | (done > disc)),
        (h > 0) & (F.try_divide(kwh, h) > F.lit(max_kw)),
        h > F.lit(max_hours),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in zip(RULES, fired)]))


def classify(flat: DataFrame, max_kw: float = 30.0, max_hours: float = 72.0) -> DataFrame:
    """Flattened rows with ``reasons`` (null for unparseable rows) and a ``valid`` flag."""
    reasons = F.when(F.col("error").isNull(), invalid_reasons(max_kw, max_hours))
    return flat.withColumn("reasons", reasons).withColumn(
        "valid", F.col("error").isNull() & (F.size("reasons") == 0)
    )


def flag_invalid(flat: DataFrame, max_kw: float = 30.0, max_hours: float = 72.0) -> DataFrame:
    """For each parsed session, every broken validity rule in rule order."""
    parsed = flat.filter(F.col("error").isNull())
    return parsed.select(*LINE_KEY, "session_id", invalid_reasons(max_kw, max_hours).alias("reasons"))


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Unparseable and invalid lines with their site, ``file:line`` origin and reason.

    Repeats of valid sessions are not quarantined; an invalid copy is, even when a valid copy
    of the same id exists elsewhere.
    """
    rejected = classified.filter(~F.col("valid"))
    unparseable = F.col("error").isNotNull()
    return rejected.select(
        "site",
        F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string")).alias("source"),
        "session_id",
        F.when(unparseable, F.col("error")).otherwise(F.array_join("reasons", ";")).alias("reason"),
        unparseable.alias("unparseable"),
    )


def quarantine_reason_counts(quarantine: DataFrame) -> DataFrame:
    """Quarantined lines per site and reason; each broken rule of a line counts separately."""
    names = F.when(F.col("unparseable"), F.array(F.lit("unparseable"))).otherwise(F.split("reason", ";"))
    return (
        quarantine.select("site", F.explode(names).alias("reason"))
        .groupBy("site", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
