"""The marts: station dimension, daily site metrics, station utilization, site catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlane.functions import round_half_away


def share_met(has_request: Column, request_met: Column) -> Column:
    """Share of sessions with a request whose request was met; a null outcome counts as unmet.

    Null when no session has a request.
    """
    met = F.count_if(has_request & F.coalesce(request_met, F.lit(False)))
    asked = F.count_if(has_request)
    return F.when(asked > 0, F.try_divide(met, asked))


def share_true(flag: Column) -> Column:
    """Share of all rows where the flag is true."""
    return F.try_divide(F.count_if(F.coalesce(flag, F.lit(False))), F.count(F.lit(1)))


def station_dim(staged: DataFrame) -> DataFrame:
    """One row per station: site, space, first and last local date, sessions and energy."""
    return staged.groupBy("station_id").agg(
        F.min("site").alias("site"),
        F.min("space_id").alias("space_id"),
        F.min("local_date").alias("first_session_date"),
        F.max("local_date").alias("last_session_date"),
        F.count(F.lit(1)).alias("sessions"),
        round_half_away(F.sum("kwh_delivered"), 3).alias("total_kwh"),
    )


def daily_site(facts: DataFrame) -> DataFrame:
    """Per site and local arrival date: volume, drivers, energy, mean hours, outcome shares."""
    return facts.groupBy("site", "local_date").agg(
        F.min("is_weekend").alias("is_weekend"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("identified_users"),
        round_half_away(F.sum("kwh_delivered"), 3).alias("energy_kwh"),
        round_half_away(F.avg("connected_hours"), 3).alias("avg_connected_hours"),
        round_half_away(F.avg("idle_hours"), 3).alias("avg_idle_hours"),
        round_half_away(share_met(F.col("has_request"), F.col("request_met")), 4).alias("share_requests_met"),
        round_half_away(share_true(F.col("overstayed")), 4).alias("share_overstayed"),
    )


def site_day_spans(staged: DataFrame) -> DataFrame:
    """Per site: the inclusive number of days between its first and last arrival date."""
    return staged.groupBy("site").agg(
        (F.datediff(F.max("local_date"), F.min("local_date")) + 1).alias("days")
    )


def station_utilization(staged: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Occupied, charging and idle shares of each station over its site's observation window.

    ``spans`` (site, days) may give the windows if ``staged`` holds only some of a site's sessions.
    Stations are aggregated before the join to the per-site spans, so only one row per
    station meets the (small, one row per site) span table.
    """
    per_station = staged.groupBy("station_id", "site").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("connected_hours").alias("_conn"),
        F.sum("charging_hours").alias("_charge"),
        F.sum("idle_hours").alias("_idle"),
    )
    window_hours = F.col("days") * F.lit(24.0)
    return per_station.join(site_day_spans(staged) if spans is None else spans, "site").select(
        "station_id",
        "site",
        "sessions",
        round_half_away(F.col("_conn") / window_hours, 4).alias("occupied_share"),
        round_half_away(F.col("_charge") / window_hours, 4).alias("charging_share"),
        round_half_away(F.when(F.col("_conn") != 0, F.try_divide(F.col("_idle"), F.col("_conn"))), 4)
        .alias("idle_share_of_occupied"),
    )


def site_catalog(facts: DataFrame) -> DataFrame:
    """Per-site lookup: zone, first and last local date, sessions, stations and energy."""
    return facts.groupBy("site").agg(
        F.min("timezone").alias("timezone"),
        F.min("local_date").alias("first_date"),
        F.max("local_date").alias("last_date"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("station_id").alias("stations"),
        round_half_away(F.sum("kwh_delivered"), 1).alias("energy_kwh"),
    ).orderBy("site")
