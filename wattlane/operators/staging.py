"""Staged sessions and session facts: per-session durations, local calendar fields, outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane.functions import hours_between, wall_clock

STAGED_COLUMNS = [
    "session_id", "site", "station_id", "space_id", "user_id", "timezone", "connected_at_utc",
    "disconnected_at_utc", "charging_done_at_utc", "connected_at_local", "kwh_delivered",
    "kwh_requested", "minutes_available", "connected_hours", "charging_hours", "local_date",
    "arrival_hour", "iso_weekday", "is_weekend", "idle_hours", "avg_charging_kw", "has_request",
    "request_fulfillment",
]
FACT_COLUMNS = STAGED_COLUMNS + ["request_met", "overstayed"]


def stage_sessions(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Durations, idle time, local calendar fields, mean charging power and request fulfilment.

    A missing done time means charging lasted until disconnect. Hours are elapsed seconds over
    3600, so clock changes do not affect them; calendar fields come from the wall-clock
    connection time in the session's own zone. ``keep`` names further columns to carry along.
    """
    done = F.coalesce(F.col("done_charging_time"), F.col("disconnect_time"))
    local = wall_clock(F.col("connection_time"), F.col("timezone"))
    df = bronze.select(
        "session_id", "site", "station_id", "space_id", "user_id", "timezone",
        F.col("connection_time").alias("connected_at_utc"),
        F.col("disconnect_time").alias("disconnected_at_utc"),
        done.alias("charging_done_at_utc"),
        local.alias("connected_at_local"),
        "kwh_delivered", "kwh_requested", "minutes_available", *keep,
        hours_between(F.col("connection_time"), F.col("disconnect_time")).alias("connected_hours"),
        hours_between(F.col("connection_time"), done).alias("charging_hours"),
    )
    iso_weekday = (F.weekday("connected_at_local") + 1).cast("int")
    kwh, req, charging = F.col("kwh_delivered"), F.col("kwh_requested"), F.col("charging_hours")
    return df.select(
        *[c for c in df.columns],
        F.to_date("connected_at_local").alias("local_date"),
        F.hour("connected_at_local").cast("int").alias("arrival_hour"),
        iso_weekday.alias("iso_weekday"),
        (iso_weekday >= 6).alias("is_weekend"),
        (F.col("connected_hours") - charging).alias("idle_hours"),
        F.when(charging != 0, F.try_divide(kwh, charging)).alias("avg_charging_kw"),
        req.isNotNull().alias("has_request"),
        F.when(req > 0, F.least(F.try_divide(kwh, req), F.lit(1.0))).alias("request_fulfillment"),
    ).select(*STAGED_COLUMNS, *keep)


def session_facts(staged: DataFrame, met_threshold: float = 0.95, overstay_hours: float = 2.0) -> DataFrame:
    """Staged sessions plus whether the request was met and whether the car overstayed.

    ``request_met`` is null without a request and also for a request of 0 kWh; overstaying
    needs strictly more idle hours than ``overstay_hours``.
    """
    return staged.withColumns({
        "request_met": F.when(F.col("has_request"), F.col("request_fulfillment") >= F.lit(met_threshold)),
        "overstayed": F.col("idle_hours") > F.lit(overstay_hours),
    })


def request_shortfall(facts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each session labelled 'no request', 'met' or 'short', with the kWh missing when short."""
    met = F.col("request_met")
    outcome = F.when(met.isNull(), "no request").when(met, "met").otherwise("short")
    shortfall = F.when(met == F.lit(False),
                       F.coalesce(F.col("kwh_requested"), F.lit(0.0)) - F.col("kwh_delivered"))
    return facts.select("session_id", outcome.alias("outcome"), shortfall.alias("shortfall_kwh"), *keep)
