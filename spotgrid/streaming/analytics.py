"""Analyses kept current while stored prices or documents arrive as a stream.

State lives in Spark's state store (checkpointed): per-group sums and counts,
minima and maxima, the aligned pair of two zones per interval start, and the
set of documents already seen.  Every micro-batch appends the groups it changed to a
result table, with its number; a group's current row is the one of the last micro-batch.  A
micro-batch replayed after a failure appends the same rows again, which changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.functions import clean_price, date_of, hour_of
from spotgrid.operators import decoupling as dc
from spotgrid.operators import documents as docs_op
from spotgrid.sources import tables
from spotgrid.sources.files import path_exists, stream_source


@dataclass
class StreamPaths:
    """Where a streaming job reads, keeps its checkpoint and writes its result."""

    source: str
    checkpoint: str
    result: str


def _read(spark: SparkSession, source: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source(source))


def _current(stream: DataFrame, keys: list[str], paths: StreamPaths, mode: str = "update") -> DataFrame:
    """Process everything available now (resumable from the checkpoint); return each group's current row."""
    spark = stream.sparkSession

    def append(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(paths.result)

    (stream.writeStream.outputMode(mode).foreachBatch(append)
     .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start().awaitTermination())
    if not path_exists(spark, paths.result):
        return spark.createDataFrame([], stream.schema)
    values = [c for c in stream.columns if c not in keys]
    written = spark.read.schema(f"{stream.schema.toDDL()}, batch_id int").parquet(paths.result)
    return (written.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("last"))
            .select(*keys, *(F.col("last")[c].alias(c) for c in values)))


def streaming_hourly_profile(spark: SparkSession, paths: StreamPaths,
                             max_files: int | None = None) -> DataFrame:
    """Per-zone hourly mean price, kept current; returns the latest result."""
    prices = _read(spark, paths.source, tables.PRICE_HISTORY, max_files)
    agg = (prices.select("bidding_zone", hour_of("period_start").alias("hour"),
                         clean_price().alias("p"))
           .groupBy("bidding_zone", "hour")
           .agg(F.sum("p").alias("_sum"), F.count("p").alias("_n")))
    out = agg.select("bidding_zone", "hour",
                     F.try_divide(F.col("_sum"), F.col("_n")).alias("mean_price"))
    return _current(out, ["bidding_zone", "hour"], paths)


def streaming_daily_volatility(spark: SparkSession, paths: StreamPaths,
                               max_files: int | None = None) -> DataFrame:
    """Per-zone daily minimum, maximum and range, kept current."""
    prices = _read(spark, paths.source, tables.PRICE_HISTORY, max_files)
    agg = (prices.select("bidding_zone", date_of("period_start").alias("date"),
                         clean_price().alias("p"))
           .groupBy("bidding_zone", "date")
           .agg(F.min("p").alias("day_min"), F.max("p").alias("day_max")))
    return _current(agg, ["bidding_zone", "date"], paths).withColumn("day_range", F.col("day_max") - F.col("day_min"))


def streaming_spread_tiers(spark: SparkSession, paths: StreamPaths, zone_a: str, zone_b: str,
                           minor: float = 0.5, major: float = 10.0,
                           max_files: int | None = None) -> DataFrame:
    """Two zones' minor and major decoupling shares, kept current.

    The state holds one aligned pair per interval start, so a side that
    arrives first waits there for its partner, across micro-batches and
    restarts.  A micro-batch writes only the pairs it changed.
    """
    prices = _read(spark, paths.source, tables.PRICE_HISTORY, max_files)
    p = clean_price()
    pairs = (prices.where(F.col("bidding_zone").isin(zone_a, zone_b))
             .groupBy("period_start")
             .agg(F.max(F.when(F.col("bidding_zone") == zone_a, p)).alias("price_a"),
                  F.max(F.when(F.col("bidding_zone") == zone_b, p)).alias("price_b")))

    rows = (_current(pairs, ["period_start"], paths)
            .where(F.col("price_a").isNotNull() | F.col("price_b").isNotNull())
            .withColumn("price_diff", F.abs(F.col("price_a") - F.col("price_b"))))
    return dc.spread_tiers(rows, minor, major)


def streaming_document_audit(spark: SparkSession, paths: StreamPaths,
                             max_files: int | None = None) -> DataFrame:
    """Landed documents per zone and verdict, kept current.

    Repeated landings are dropped against every document seen so far (the
    dedup state is checkpointed), before the body is parsed.
    """
    landed = _read(spark, paths.source, tables.PRICE_DOCUMENTS, max_files)
    checked = docs_op.validate_documents(landed.dropDuplicates(["doc_seq"]))
    agg = (checked.groupBy("bidding_zone", "verdict")
           .agg(F.count(F.lit(1)).alias("documents"),
                F.sum("slot_count").alias("slots"),
                F.max("landed_at").alias("last_landed")))
    return _current(agg, ["bidding_zone", "verdict"], paths, mode="complete")
