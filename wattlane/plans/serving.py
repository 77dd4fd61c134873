"""Site queries answered from the current published snapshot.

A snapshot lays out session facts and the load curve by site and then time, so a one-site
query reads only that site's folder, and its UTC bounds reach the Parquet row-group
statistics; the catalog, daily metrics and station tables are small. Readers resolve the
current version once, so every query of a reader sees one consistent snapshot even while a
new one is being published.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane.operators import site_queries as sq
from wattlane.plans.jobs import current_snapshot
from wattlane.session import configure


def _metrics(df: DataFrame, section: str, item: Column) -> DataFrame:
    """One row for each measure (whole or decimal number) of each row."""
    measures = [F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"))
                for name, kind in df.dtypes if kind in ("bigint", "double")]
    return df.select("site", F.lit(section).alias("section"), item.cast("string").alias("item"),
                     F.inline(F.array(*measures)))


@dataclass
class SnapshotReader:
    spark: SparkSession
    root: str
    version: str = field(init=False)

    def __post_init__(self) -> None:
        configure(self.spark)  # local days are turned into instants in UTC
        version = current_snapshot(self.spark, self.root)
        if version is None:
            raise FileNotFoundError(f"no published snapshot under {self.root}")
        self.version = version

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.root, self.version, name))

    def window(self, site: str, start=None, end=None) -> sq.SiteWindow:
        return sq.site_window(self.table("site_catalog"), site, start, end)

    def session_page(self, site: str, start=None, end=None, station: str | None = None, limit: int = 50,
                     after: tuple | None = None) -> DataFrame:
        return sq.session_page(self.table("session_facts"), self.window(site, start, end), station, limit, after)

    def session_page_by_number(self, site: str, start=None, end=None, page: int = 1, size: int = 50) -> DataFrame:
        return sq.session_page_by_index(self.table("session_facts"), self.table("session_page_index"),
                                        self.window(site, start, end), page, size)

    def page_through_sessions(self, site: str, limit: int = 50) -> DataFrame:
        return sq.page_through_sessions(self.table("session_facts"), self.window(site), limit)

    def sessions_in_local_range(self, site: str, start=None, end=None) -> DataFrame:
        return sq.sessions_in_local_range(self.table("session_facts"), self.window(site, start, end))

    def daily_range(self, site: str, start=None, end=None) -> DataFrame:
        return sq.daily_range(self.table("daily_site"), self.window(site, start, end))

    def site_summary(self, site: str, start=None, end=None) -> DataFrame:
        return sq.site_summary(self.table("session_facts"), self.table("site_load"), self.window(site, start, end))

    def load_profile(self, site: str, start=None, end=None) -> DataFrame:
        return sq.load_profile(self.table("site_load"), self.table("site_catalog"), self.window(site, start, end))

    def site_pages(self, start=None, end=None, limit: int = 50) -> DataFrame:
        """What the page of every site shows, as one row per site, section, item and metric.

        The sections are the summary, the load profile, the daily metrics and the newest ``limit``
        sessions of the date range, and the stations over the whole history.
        """
        facts, load, catalog = (self.table(n) for n in ("session_facts", "site_load", "site_catalog"))
        daily = self.table("daily_site").filter(
            (F.col("local_date") >= F.coalesce(F.lit(start).cast("date"), F.col("local_date")))
            & (F.col("local_date") <= F.coalesce(F.lit(end).cast("date"), F.col("local_date"))))
        sections = [
            ("summary", F.lit(""), sq.site_summaries_all(facts, load, catalog, start, end)),
            ("load_profile", F.col("time"), sq.load_profiles_all_sites(load, catalog, start, end)),
            ("daily", F.col("local_date"), daily),
            ("sessions", F.col("session_id"), sq.first_pages_all_sites(facts, catalog, start, end, limit)),
            ("stations", F.col("station_id"),
             sq.station_listings(self.table("station_utilization"), self.table("station_dim"))),
        ]
        return reduce(DataFrame.unionByName, [_metrics(df, name, item) for name, item, df in sections])

    def station_listing(self, site: str) -> DataFrame:
        return sq.station_listing(self.table("station_utilization"), self.table("station_dim"),
                                  self.table("site_catalog"), site)
