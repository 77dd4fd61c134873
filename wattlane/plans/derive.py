"""Lazy derivation of every table from the raw inputs, each frame built once per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattlane.operators import dedupe, intervals, marts, parse, staging, validity
from wattlane.plans.stage import stage_table
from wattlane.sources import tables


class Derived:
    """The raw inputs of one data folder and the frames derived from them.

    Nothing is computed until an action runs; a frame used by several outputs of one plan is
    one subtree, which Spark's exchange reuse shares within a query. Pass other frames (for
    example published tables) to the operators directly to skip the derivation.
    """

    def __init__(self, spark: SparkSession, data_dir: str, lines: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._lines = lines

    @cached_property
    def lines(self) -> DataFrame:
        return self._lines if self._lines is not None else tables.session_lines(self.spark, self.data_dir)

    @cached_property
    def files(self) -> DataFrame:
        return tables.raw_files(self.spark, self.data_dir)

    @cached_property
    def feed(self) -> DataFrame:
        return tables.feed_pages(self.spark, self.data_dir)

    @cached_property
    def scanned(self) -> DataFrame:
        return parse.scan_raw_lines(self.lines)

    @cached_property
    def classified(self) -> DataFrame:
        """Every scanned line parsed and checked once, stored as a table in the shared folder."""
        return stage_table(validity.classify(parse.flatten_sessions(self.scanned)), "classified")

    @cached_property
    def flat(self) -> DataFrame:
        return self.classified.select(*parse.FLAT_COLUMNS)

    @cached_property
    def parsed(self) -> DataFrame:
        """Flattened rows that parsed (error is null)."""
        return self.flat.filter("error is null")

    @cached_property
    def valid(self) -> DataFrame:
        return self.classified.filter("valid")

    @cached_property
    def quarantine(self) -> DataFrame:
        return validity.quarantine_rows(self.classified)

    @cached_property
    def kept(self) -> DataFrame:
        return dedupe.kept_copies(self.classified)

    @cached_property
    def bronze(self) -> DataFrame:
        return dedupe.bronze_sessions(self.kept)

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_sessions(self.bronze)

    @cached_property
    def facts(self) -> DataFrame:
        return staging.session_facts(self.staged)

    def store_facts(self) -> Derived:
        """Store the session facts and derive what follows from the stored rows.

        For queries that need several tables: the deduplication then runs once, not once per table.
        """
        self.facts = stage_table(self.facts, "facts")
        self.staged = self.facts.select(*staging.STAGED_COLUMNS)
        return self

    @cached_property
    def pieces(self) -> DataFrame:
        return intervals.spread_intervals(self.staged)

    @cached_property
    def load(self) -> DataFrame:
        return intervals.site_load(self.pieces, intervals.site_zones(self.staged))

    @cached_property
    def stations(self) -> DataFrame:
        return marts.station_dim(self.staged)

    @cached_property
    def daily(self) -> DataFrame:
        return marts.daily_site(self.facts)

    @cached_property
    def utilization(self) -> DataFrame:
        return marts.station_utilization(self.staged)

    @cached_property
    def catalog(self) -> DataFrame:
        return marts.site_catalog(self.facts)
