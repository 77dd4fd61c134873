"""Data checks. Each generic check returns its violating rows and passes when none come back.

The suite evaluates all 26 checks of a build with one aggregate per table for the row-level
checks (one scan each) and a grouped count for each key-uniqueness check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlane.functions import hours_between


def check_not_null(df: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """Rows where ``column`` is null (an empty string is not null)."""
    rows = df.filter(F.col(column).isNull())
    return rows.select(*keep) if keep else rows


def check_unique(df: DataFrame, *columns: str) -> DataFrame:
    """Key values, none of their parts null, that occur in two or more rows, with their count.

    Counting is a hash aggregation, combined map-side, so a hot key costs one partial count per
    task rather than one task holding all its rows.
    """
    keyed = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    return (
        keyed.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") >= 2)
    )


def check_non_negative(df: DataFrame, column: str, keep: list[str] | None = None) -> DataFrame:
    """Rows with ``column`` below zero; nulls and zero pass."""
    rows = df.filter(F.col(column) < 0)
    return rows.select(*keep) if keep else rows


def check_between(df: DataFrame, value: Column, lo: float, hi: float, keep: list[str] | None = None,
                  name: str = "value") -> DataFrame:
    """Rows whose value lies outside the inclusive bounds; nulls pass."""
    rows = df.withColumn(name, value).filter((F.col(name) < F.lit(lo)) | (F.col(name) > F.lit(hi)))
    return rows.select(*(keep + [name])) if keep else rows


def check_expression(df: DataFrame, expression: Column | str, keep: list[str] | None = None) -> DataFrame:
    """Rows where the boolean expression is false; rows where it is unknown pass."""
    cond = F.expr(expression) if isinstance(expression, str) else expression
    rows = df.filter(cond == F.lit(False))
    return rows.select(*keep) if keep else rows


def plugged_in_hours() -> Column:
    """Plugged-in hours of a parsed session row."""
    return hours_between(F.col("connection_time"), F.col("disconnect_time"))


def check_energy_conserved(staged: DataFrame, load: DataFrame, rel: float = 0.001,
                           abs_tol: float = 0.01) -> DataFrame:
    """Sites whose load curve does not account for the energy of the sessions it spreads.

    Both sides are reduced to one row per site before they meet, so the join is tiny.
    """
    spread = staged.filter((F.col("charging_done_at_utc") > F.col("connected_at_utc"))
                           & (F.col("kwh_delivered") > 0))
    delivered = spread.groupBy("site").agg(F.sum("kwh_delivered").alias("delivered_kwh"))
    loaded = load.groupBy("site").agg(F.sum("energy_kwh").alias("load_kwh"))
    joined = delivered.join(loaded, "site", "left")
    off = F.abs(F.col("delivered_kwh") - F.col("load_kwh")) > F.lit(rel) * F.col("delivered_kwh") + F.lit(abs_tol)
    return joined.filter(F.col("load_kwh").isNull() | off).select("site", "delivered_kwh", "load_kwh")


def _row_checks(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Counts of rows failing each condition, one output row per check, from a single scan."""
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    pairs = [F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").cast("bigint").alias("failures"))
             for i, (name, _) in enumerate(checks)]
    return agg.select(F.explode(F.array(*pairs)).alias("r")).select("r.*")


def _unique_check(name: str, df: DataFrame, *columns: str) -> DataFrame:
    dup = check_unique(df, *columns)
    return dup.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(name).alias("check_name"), "failures")


def _outside(c: Column, lo: float, hi: float) -> Column:
    return (c < F.lit(lo)) | (c > F.lit(hi))


# The order in which the suite reports its checks.
CHECK_NAMES = [
    "bronze.session_id.not_null", "bronze.session_id.unique",
    "staged.session_id.not_null", "staged.session_id.unique", "staged.station_id.not_null",
    "staged.kwh_delivered.not_null", "staged.kwh_delivered.non_negative",
    "staged.connected_hours.not_null", "staged.connected_hours.between_0_72",
    "staged.idle_hours.non_negative", "staged.request_fulfillment.between_0_1",
    "staged.charging_within_connected",
    "facts.session_id.not_null", "facts.session_id.unique",
    "stations.station_id.not_null", "stations.station_id.unique",
    "daily.sessions_and_energy", "daily.share_requests_met.between_0_1",
    "utilization.station_id.not_null", "utilization.station_id.unique",
    "utilization.occupied_share.between_0_1", "utilization.charging_within_occupied",
    "load.power_kw.not_null", "load.power_kw.non_negative", "load.charging_sessions.non_negative",
    "energy_conserved",
]


def run_checks(bronze: DataFrame, staged: DataFrame, facts: DataFrame, stations: DataFrame,
               daily: DataFrame, utilization: DataFrame, load: DataFrame) -> DataFrame:
    """The 26 checks of a build: one row per check with its failure count and whether it passed."""
    parts = [
        _row_checks(bronze, [("bronze.session_id.not_null", F.col("session_id").isNull())]),
        _unique_check("bronze.session_id.unique", bronze, "session_id"),
        _row_checks(staged, [
            ("staged.session_id.not_null", F.col("session_id").isNull()),
            ("staged.station_id.not_null", F.col("station_id").isNull()),
            ("staged.kwh_delivered.not_null", F.col("kwh_delivered").isNull()),
            ("staged.kwh_delivered.non_negative", F.col("kwh_delivered") < 0),
            ("staged.connected_hours.not_null", F.col("connected_hours").isNull()),
            ("staged.connected_hours.between_0_72", _outside(F.col("connected_hours"), 0, 72)),
            ("staged.idle_hours.non_negative", F.col("idle_hours") < 0),
            ("staged.request_fulfillment.between_0_1", _outside(F.col("request_fulfillment"), 0, 1)),
            ("staged.charging_within_connected",
             F.col("charging_hours") > F.col("connected_hours") + F.lit(1e-9)),
        ]),
        _unique_check("staged.session_id.unique", staged, "session_id"),
        _row_checks(facts, [("facts.session_id.not_null", F.col("session_id").isNull())]),
        _unique_check("facts.session_id.unique", facts, "session_id"),
        _row_checks(stations, [("stations.station_id.not_null", F.col("station_id").isNull())]),
        _unique_check("stations.station_id.unique", stations, "station_id"),
        _row_checks(daily, [
            ("daily.sessions_and_energy",
             ~((F.col("sessions") > 0) & (F.col("energy_kwh") >= 0))),
            ("daily.share_requests_met.between_0_1", _outside(F.col("share_requests_met"), 0, 1)),
        ]),
        _row_checks(utilization, [
            ("utilization.station_id.not_null", F.col("station_id").isNull()),
            ("utilization.occupied_share.between_0_1", _outside(F.col("occupied_share"), 0, 1)),
            ("utilization.charging_within_occupied",
             F.col("charging_share") > F.col("occupied_share") + F.lit(1e-9)),
        ]),
        _unique_check("utilization.station_id.unique", utilization, "station_id"),
        _row_checks(load, [
            ("load.power_kw.not_null", F.col("power_kw").isNull()),
            ("load.power_kw.non_negative", F.col("power_kw") < 0),
            ("load.charging_sessions.non_negative", F.col("charging_sessions") < 0),
        ]),
        check_energy_conserved(staged, load).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
        .select(F.lit("energy_conserved").alias("check_name"), "failures"),
    ]
    allrows = reduce(DataFrame.unionByName, parts)
    return allrows.select("check_name", "failures", (F.col("failures") == 0).alias("passed"))
