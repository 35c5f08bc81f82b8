"""Large tables are dealt out to more tasks, so that a task's memory does not grow with them."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from spotgrid import session
from spotgrid.operators.documents import PRICE_NAMESPACE
from spotgrid.operators.quarters import quarter_hour_history
from spotgrid.plans import ingest, market
from spotgrid.sources import tables

LINK_JOBS = ["link_congestion_value", "congestion_forecast", "link_daily_decoupling", "link_decoupling_by_daytype",
             "link_decoupling_by_hour", "link_price_correlation", "link_spread_tiers", "coupling_components"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Thirty days of hourly prices of four zones in a row, made up for the test."""
    path = str(tmp_path_factory.mktemp("prices"))
    start = F.timestamp_add("HOUR", F.expr("cast(id div 4 as int)"), F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    spark.range(4 * 30 * 24).select(
        F.format_string("Z%d", F.col("id") % 4).alias("bidding_zone"), start.alias("period_start"),
        F.timestamp_add("HOUR", F.lit(1), start).alias("period_end"), (F.col("id") % 97).cast("double").alias("price_eur_mwh")
    ).write.parquet(tables.table_path(path, "price_history"))
    spark.createDataFrame([(i, f"Z{i}", f"Z{i + 1}", None, 100.0) for i in range(3)], tables.ZONE_LINKS).write.parquet(
        tables.table_path(path, "zone_links"))
    return path


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)


def most_in_a_task(rows) -> int:
    return rows.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("name", LINK_JOBS)
def test_linked_prices_are_dealt_out_by_start(spark, folder, small_tasks, name):
    df = getattr(market, name)(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # 2,880 prices at 100 a task
    assert re.search(r"hashpartitioning\(period_start#\d+, 29\), REPARTITION_BY_NUM", plan)
    assert df.count() > 0


@pytest.mark.parametrize("name", [*LINK_JOBS, "quarter_hour_history", "gap_free_history"])
def test_tasks_that_read_prices_deal_them_out_to_few(spark, folder, small_tasks, monkeypatch, name):
    expected = getattr(market, name)(spark, folder)
    monkeypatch.setattr(session, "DIRECT_TASKS", 20, raising=False)
    df = getattr(market, name)(spark, folder)
    if name != "coupling_components":  # which has read them before
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"hashpartitioning\(bidding_zone#\d+, period_start#\d+, 20\), REPARTITION_BY_NUM", plan)
    assert df.count() == expected.count() > 0


def test_a_task_gets_few_quarters(spark, folder, small_tasks):
    quarters = quarter_hour_history(tables.price_history(spark, folder))
    assert quarters.count() == 4 * 30 * 96
    assert most_in_a_task(quarters) < 1000


def test_a_task_gets_few_quarters_without_gaps(spark, folder, small_tasks):
    whole = market.gap_free_history(spark, folder)
    assert whole.count() == 4 * 30 * 96
    assert most_in_a_task(whole) < 1000


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Two runs on two dates, each with a day of quarter hours for four zones; documents and prices are made up for the test."""
    path, day = str(tmp_path_factory.mktemp("documents")), dt.date(2026, 1, 1)
    noon = dt.datetime(2026, 1, 2, 12)
    xml = (f'<Publication_MarketDocument xmlns="{PRICE_NAMESPACE}"><TimeSeries><Period><timeInterval><start>2026-01-01T00:00Z</start>'
           "<end>2026-01-02T00:00Z</end></timeInterval><resolution>PT15M</resolution><Point><position>1</position>"
           "<price.amount>5.0</price.amount></Point></Period></TimeSeries></Publication_MarketDocument>")
    rows = {
        "price_documents": [(4 * run + zone, run, f"Z{zone}", "code", "", "", noon, noon, 200, xml) for run in (1, 2) for zone in range(4)],
        "fetch_runs": [(run, "backfill", day + dt.timedelta(run), 1, 4, noon, noon, "completed") for run in (1, 2)],
        "price_history": [("Z0", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 1), 1.0)]}
    for name, values in rows.items():
        spark.createDataFrame(values, tables.SCHEMAS[name]).write.parquet(tables.table_path(path, name))
    return path


@pytest.mark.parametrize("name, keys, expected", [
    ("ingest_audit", ["run_id", "bidding_zone"], 8), ("revision_conflicts", ["bidding_zone", "period_start"], 384),
    ("dedup_revisions", ["bidding_zone", "period_start"], 384)])
def test_slots_are_dealt_out_by_their_number(spark, landed, monkeypatch, name, keys, expected):
    monkeypatch.setattr(ingest, "SLOTS_PER_TASK", 40, raising=False)
    df = getattr(ingest, name)(spark, landed)
    # 768 slots at 40 a task
    dealt = r"hashpartitioning\(" + r"#\d+L?, ".join(keys) + r"#\d+L?, 20\), REPARTITION_BY_NUM"
    assert re.search(dealt, df._jdf.queryExecution().executedPlan().toString())
    assert df.count() == expected


def test_a_call_reads_only_the_documents_of_its_date(spark, landed, monkeypatch):
    read, apply = [], ingest.apply_documents

    def recorded(store, v, *rest):
        read.append(re.findall(r"PartitionFilters: \[.*?as_of#\d+ = ([0-9-]+)", v._jdf.queryExecution().executedPlan().toString()))
        return apply(store, v, *rest)

    monkeypatch.setattr(ingest, "apply_documents", recorded)
    assert ingest.repeated_backfill(spark, landed).count() == 384
    assert read == [["2026-01-02"], ["2026-01-03"]]
