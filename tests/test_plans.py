"""Plan shape: work stays in the JVM, windows stay bounded, merges stay local."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spotgrid.plans import ingest, market

HISTORY_JOBS = [
    "hourly_profile", "daytype_stats", "weekend_delta_all_zones", "trend_change_all_zones",
    "top_volatile_days_per_zone", "zone_zscore", "price_outliers", "zone_spread",
    "decoupling_episodes", "link_spread_tiers", "history_gaps", "overlapping_intervals",
    "hourly_profile_by_region", "daily_volatility", "negative_price_hours"]
DOCUMENT_JOBS = ["document_validation", "forward_fill_slots", "dedup_revisions",
                 "revision_conflicts", "ingest_audit", "late_documents"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HISTORY_JOBS + DOCUMENT_JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    module = market if hasattr(market, name) else ingest
    plan = _plan(getattr(module, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, name


@pytest.mark.parametrize("name", HISTORY_JOBS + DOCUMENT_JOBS)
def test_windows_are_partitioned(spark, sf0001, name):
    """Every window over data rows has a partition key; only the rank of a
    top-k list (at most k rows after the limit) may be global."""
    module = market if hasattr(market, name) else ingest
    df = getattr(module, name)(spark, sf0001)
    windows = [n for n in df._jdf.queryExecution().optimizedPlan().toString().splitlines()
               if "Window [" in n]
    for w in windows:
        assert "windowspecdefinition(" in w
        spec = w.split("windowspecdefinition(", 1)[1]
        # a spec without partition columns starts with its ordering
        assert not spec.lstrip().startswith(("period_start", "date", "doc_seq")), (name, w)


def test_pair_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(market.zone_spread(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "PushedFilters: [In(bidding_zone" in scan
    assert "ReadSchema: struct<bidding_zone:string,period_start:timestamp_ntz," \
           "price_eur_mwh:double>" in scan
