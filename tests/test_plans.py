"""Physical plans: pushed filters and pruning for site pages, and no Python evaluation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wattlane.operators import marts
from wattlane.operators import site_queries as sq
from wattlane.plans import jobs
from wattlane.plans import queries as q
from wattlane.plans.derive import Derived


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_over_published_facts_is_pruned(spark, data_root, tmp_path):
    d = Derived(spark, os.path.join(data_root, "sf0.001"))
    m, _ = jobs.build_marts(d.bronze, str(tmp_path / "marts"))
    catalog = marts.site_catalog(m.facts)
    site = catalog.first()["site"]
    page = sq.session_page(m.facts, sq.site_window(catalog, site), limit=20)
    plan = spark._jvm.PythonSQLUtils.explainString(page._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(site" in plan
    assert "GreaterThanOrEqual(connected_at_utc" in plan and "LessThan(connected_at_utc" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["site_load", "daily_site", "station_utilization",
                                  "load_profiles_all_sites", "feed_fetch_status",
                                  "site_summaries_all"])
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(q, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_numbered_page_reads_a_small_range(spark, data_root):
    reader = q.site_tables(spark, os.path.join(data_root, "sf0.01"))
    facts = reader.table("session_facts")
    index = sq.page_index(facts, 20)
    w = reader.window(q.DEFAULT_SITE)
    page = sq.session_page_by_index(facts, index, w, page=4, size=10)
    plan = spark._jvm.PythonSQLUtils.explainString(page._jdf.queryExecution(), "formatted")
    bounds = [c for c in ("LessThanOrEqual(connected_at_utc", "GreaterThanOrEqual(connected_at_utc") if c in plan]
    assert len(bounds) == 2 and "PartitionFilters: [isnotnull(site" in plan
    times = [r.connected_at_utc for r in page.collect()]
    between = facts.filter((F.col("site") == q.DEFAULT_SITE) & F.col("connected_at_utc").between(min(times), max(times)))
    assert between.count() <= 40


def test_site_queries_parse_no_line_once_published(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    q.session_page(spark, folder)  # publishes if no test did before
    for df in (q.session_page(spark, folder), q.session_page_offset(spark, folder), q.site_summary(spark, folder),
               q.load_profile(spark, folder), q.station_listing(spark, folder), q.daily_range(spark, folder)):
        inputs = df.inputFiles()
        assert inputs and all("/published/" in f for f in inputs)
