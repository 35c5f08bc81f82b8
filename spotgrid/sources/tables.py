"""Readers for the landed tables, always with declared schemas.

Every table is read from ``{tables_dir}/{name}.parquet``.  Declaring the schema
avoids inference, keeps timestamps as naive UTC wall time (``timestamp_ntz``),
and lets Parquet prune columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKET_ZONES = (
    "bidding_zone string, domain_code string, zone_name string, "
    "market_region string, active_from date")
ZONE_LINKS = (
    "link_id bigint, zone_a string, zone_b string, link_name string, "
    "capacity_mw double")
FETCH_RUNS = (
    "run_id bigint, run_kind string, as_of date, days_back int, "
    "zones_planned int, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "status string")
PRICE_DOCUMENTS = (
    "doc_seq bigint, run_id bigint, bidding_zone string, domain_code string, "
    "window_start string, window_end string, fetched_at timestamp_ntz, "
    "landed_at timestamp_ntz, http_status int, xml string")
PRICE_HISTORY = (
    "bidding_zone string, period_start timestamp_ntz, "
    "period_end timestamp_ntz, price_eur_mwh double")

SCHEMAS = {
    "market_zones": MARKET_ZONES,
    "zone_links": ZONE_LINKS,
    "fetch_runs": FETCH_RUNS,
    "price_documents": PRICE_DOCUMENTS,
    "price_history": PRICE_HISTORY,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def market_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "market_zones")


def zone_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zone_links")


def fetch_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_runs")


def price_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_documents")


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_history")
