"""Predicting how long a car stays plugged in, from what is known when it arrives.

The model is a back-off over group medians learned from the training sessions: the most
specific group with enough history answers (the driver at this station, the driver, the
station at this hour and day type, the station, the site at this hour and day type, the site
and day type, everyone). Where the driver stated the minutes available, that figure is blended
with the group estimate using weights learned on the training rows. Every median is a grouped
``percentile_approx`` and every lookup an equi-join, so training and scoring are ordinary
distributed aggregations and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Back-off levels, most specific first: name and grouping columns.
LEVELS = [
    ("user_station", ["user_id", "station_id"]),
    ("user", ["user_id"]),
    ("station_hour", ["station_id", "is_weekend", "arrival_hour"]),
    ("station", ["station_id"]),
    ("site_hour", ["site", "is_weekend", "arrival_hour"]),
    ("site_daytype", ["site", "is_weekend"]),
]
MIN_SUPPORT = 3


def _group_medians(train: DataFrame, name: str, keys: list[str]) -> DataFrame:
    usable = train
    for k in keys:
        usable = usable.filter(F.col(k).isNotNull())
    return usable.groupBy(*keys).agg(
        F.percentile_approx("connected_hours", 0.5, 10000).alias(f"m_{name}"),
        F.count(F.lit(1)).alias(f"n_{name}"),
    ).filter(F.col(f"n_{name}") >= MIN_SUPPORT).drop(f"n_{name}")


def _group_estimate(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Rows with ``group_hours``: the median of their most specific well-supported group."""
    out = rows
    for name, keys in LEVELS:
        medians = _group_medians(train, name, keys)
        if "user_id" in keys:
            # Sessions without a driver match nothing; a hash of their own id spreads them over all tasks.
            anonymous = F.when(F.col("user_id").isNull(), F.xxhash64("session_id")).otherwise(F.lit(0))
            out, medians, keys = out.withColumn("spread", anonymous), medians.withColumn("spread", F.lit(0).cast("bigint")), [*keys, "spread"]
        out = out.join(medians, keys, "left").drop("spread")
    estimate = F.coalesce(*[F.col(f"m_{name}") for name, _ in LEVELS])
    return out.select(*rows.columns, estimate.alias("group_hours"))


def _stated_hours() -> Column:
    m = F.col("minutes_available")
    return F.when((m > 0) & (m <= 72 * 60), m / F.lit(60.0))


def fit_and_predict(facts: DataFrame, split_date: str = "2026-04-01") -> DataFrame:
    """Train on sessions arriving before ``split_date`` and predict those from it on.

    Returns one row per held-out session: session_id and predicted_hours (finite, >= 0).
    """
    features = ["session_id", "site", "station_id", "user_id", "arrival_hour", "iso_weekday", "is_weekend",
                "kwh_requested", "minutes_available"]
    train = facts.filter(F.col("local_date") < F.lit(split_date).cast("date")) \
        .select(*features, "connected_hours")
    test = facts.filter(F.col("local_date") >= F.lit(split_date).cast("date")).select(*features)
    # The overall median and the blend weight are single numbers, taken to the driver as such.
    overall = train.agg(F.percentile_approx("connected_hours", 0.5, 10000).alias("m")).first()["m"]
    fallback = F.coalesce(F.col("group_hours"), F.lit(overall), F.lit(0.0))

    # Blend weight for stated minutes: the share w minimising the absolute error on training
    # rows that state them, chosen from a small grid (one aggregate, one row out).
    stated = _stated_hours()
    grid = [i / 10 for i in range(11)]
    errs = _group_estimate(train, train).filter(stated.isNotNull()).agg(*[
        F.avg(F.abs(F.lit(w) * stated + F.lit(1 - w) * fallback - F.col("connected_hours"))).alias(f"e{i}")
        for i, w in enumerate(grid)
    ]).first()
    scored_grid = [(errs[f"e{i}"], w) for i, w in enumerate(grid) if errs[f"e{i}"] is not None]
    weight = min(scored_grid)[1] if scored_grid else 0.0

    scored = _group_estimate(test, train)
    blended = F.when(stated.isNotNull(), F.lit(weight) * stated + F.lit(1.0 - weight) * fallback).otherwise(fallback)
    return scored.select("session_id", F.greatest(blended, F.lit(0.0)).alias("predicted_hours"))


def baseline_predict(facts: DataFrame, split_date: str = "2026-04-01") -> DataFrame:
    """The baseline predictor: median training stay of the (site, day type), else overall."""
    train = facts.filter(F.col("local_date") < F.lit(split_date).cast("date"))
    test = facts.filter(F.col("local_date") >= F.lit(split_date).cast("date"))
    groups = train.groupBy("site", "is_weekend").agg(F.median("connected_hours").alias("g"))
    overall = train.agg(F.median("connected_hours").alias("o")).first()["o"]
    return test.join(groups, ["site", "is_weekend"], "left").select(
        "session_id", F.coalesce(F.col("g"), F.lit(overall)).alias("predicted_hours"))


def mean_absolute_error(predictions: DataFrame, facts: DataFrame) -> float:
    """Mean absolute error of predictions against the sessions' actual plugged-in hours."""
    joined = predictions.join(facts.select("session_id", "connected_hours"), "session_id")
    row = joined.agg(F.avg(F.abs(F.col("predicted_hours") - F.col("connected_hours"))).alias("mae")).first()
    return float(row["mae"]) if row and row["mae"] is not None else float("nan")

