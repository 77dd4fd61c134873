"""The lowest site peak that controlled charging could have reached, to size grid connections."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def densest_span(first: np.ndarray, last: np.ndarray, energy: np.ndarray) -> tuple[float, int, int]:
    """The most energy per bucket that must be delivered within one span, and the span's first and last bucket.

    A session must get its energy in the buckets ``first`` to ``last`` (from 0), so a span must take that of
    all sessions within it. For a given level, one sweep over the ends finds the span whose energy exceeds
    that level the most. The level then rises to that span's own, until no span exceeds it (Dinkelbach, 1967).
    Starts further back than the longest stay all gain the same at each end, so only the best of them is kept.
    """
    order = np.argsort(last, kind="stable")
    first, last, energy = first[order], last[order], energy[order]
    buckets, reach = int(last[-1]) + 1, int((last - first).max()) + 1
    bounds = np.searchsorted(last, np.arange(buckets + 1))
    level, start, end = math.fsum(energy) / buckets, 0, buckets - 1
    while True:
        # What the span from each start holds so far, plus the level for every bucket before it.
        held = level * np.arange(-reach, buckets, dtype=float)
        far, far_start, most, span = -math.inf, 0, -math.inf, (start, end)
        for b in range(buckets):
            if held[b] > far:
                far, far_start = held[b], b - reach
            low, high = bounds[b], bounds[b + 1]
            if low == high:
                continue
            gain = np.cumsum(np.bincount(b - first[low:high], energy[low:high], reach))
            near = held[b + 1:b + reach + 1]
            near += gain[::-1]
            far += gain[-1]
            k = int(near.argmax())
            value, a = max((near[k], b + 1 + k - reach), (far, far_start))
            if value - level * (b + 1) > most:
                most, span = value - level * (b + 1), (max(a, 0), b)
        within = (first >= span[0]) & (last <= span[1])
        found = math.fsum(energy[within]) / (span[1] - span[0] + 1)
        if found <= level:
            return level, start, end
        level, (start, end) = found, span


def least_site_peak(staged: DataFrame, minutes: int = 15) -> DataFrame:
    """Per site, the lowest bucket peak if energy could move freely within each stay, and the span that sets it.

    Sessions with the same first and last bucket are added up before the shuffle. As the validity rules bound
    a stay, a site's task gets a bounded number of rows for each day, however many sessions it had.
    """
    width, hours = minutes * 60, minutes / 60.0
    plugged_in = staged.filter((F.col("charging_done_at_utc") > F.col("connected_at_utc")) & (F.col("kwh_delivered") > 0))
    stays = plugged_in.groupBy(
        "site", F.floor(F.unix_seconds("connected_at_utc") / width).alias("first"),
        F.floor((F.unix_seconds("disconnected_at_utc") - 1) / width).alias("last"),
    ).agg(F.sum("kwh_delivered").alias("energy"))

    def peak(rows: pd.DataFrame) -> pd.DataFrame:
        origin = int(rows["first"].min())
        level, start, end = densest_span(rows["first"].to_numpy() - origin, rows["last"].to_numpy() - origin,
                                         rows["energy"].to_numpy())
        return pd.DataFrame({"site": rows["site"].iloc[:1], "kwh": level, "first": origin + start, "last": origin + end})

    # A given number of partitions keeps the sites apart: their few rows take long to sweep.
    parts = int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stays.repartition(parts, "site").groupBy("site").applyInPandas(peak, "site string, kwh double, first long, last long").select(
        "site", (F.col("kwh") / hours).alias("least_peak_kw"),
        F.timestamp_seconds(F.col("first") * width).alias("span_start"),
        F.timestamp_seconds((F.col("last") + 1) * width).alias("span_end"))
