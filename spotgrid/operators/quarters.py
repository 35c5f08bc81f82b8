"""Prices of hourly and quarter-hour zones on one quarter-hour grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.functions import clean_price
from spotgrid.session import in_small_parts, tasks_for

QUARTER = 15 * 60 * 1_000_000  # microseconds


def quarter_hour_history(prices: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per zone and quarter hour that a stored interval covers.

    Where several cover a quarter the one that starts last counts, even without a
    price, so a quarter-hour price beats the hourly one beside it.  Stored rows are dealt out by the
    hours they cover to ``tasks`` tasks (by default, as many as their number needs), which see all rows of an hour.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def quarter_from(time: str) -> Column:
        """Number of the first quarter that does not start before ``time``."""
        return F.ceil(F.timestamp_diff("MICROSECOND", epoch, F.col(time)) / QUARTER)

    tasks = tasks or tasks_for(prices)
    first, last = quarter_from("period_start"), quarter_from("period_end") - 1
    stored = in_small_parts(prices, tasks, "bidding_zone", "period_start").where(first <= last).select(
        "bidding_zone", "period_start", clean_price().alias("price"),
        F.timestamp_diff("MINUTE", F.col("period_start"), F.col("period_end")).cast("int").alias("minutes"),
        first.alias("first"), last.alias("last"), F.explode(F.sequence(F.floor(first / 4), F.floor(last / 4))).alias("hour"))
    covered = stored.repartition(tasks, "hour").select(
        "bidding_zone", "hour", "period_start", "price", "minutes",
        F.explode(F.sequence(F.greatest("first", F.col("hour") * 4), F.least("last", F.col("hour") * 4 + 3))).alias("quarter"))
    start = F.timestamp_add("MINUTE", (F.col("quarter") * 15).cast("int"), epoch)
    return (covered.groupBy("bidding_zone", "hour", "quarter")
            .agg(F.max_by("price", "period_start").alias("price_eur_mwh"),
                 F.max_by("minutes", "period_start").alias("source_minutes"))
            .select("bidding_zone", start.alias("period_start"),
                    F.timestamp_add("MINUTE", F.lit(15), start).alias("period_end"), "price_eur_mwh", "source_minutes"))


def link_congestion_value(prices: DataFrame, links: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Per link and month, how often each side was dearer by more than ``threshold`` and
    what the link's full capacity would have earned on the price gap.

    Prices are dealt out by quarter, so that a link's two prices of a quarter meet in an
    aggregate of one task, without a second join.
    """
    tasks = tasks_for(prices)
    quarters = (quarter_hour_history(prices, tasks).where("price_eur_mwh is not null")
                .select("bidding_zone", "period_start", "price_eur_mwh").repartition(tasks, "period_start"))
    sides = links.select("link_id", "zone_a", "zone_b", "capacity_mw", F.explode(F.array(
        F.struct(F.col("zone_a").alias("bidding_zone"), F.lit(1).alias("side")),
        F.struct(F.col("zone_b").alias("bidding_zone"), F.lit(2).alias("side")))).alias("s")).select("*", "s.*").drop("s")
    link = ["link_id", "zone_a", "zone_b", "capacity_mw"]
    a, b = (F.max(F.when(F.col("side") == side, F.col("price_eur_mwh"))) for side in (1, 2))
    gap = (quarters.join(sides, "bidding_zone").groupBy(*link, "period_start").agg((a - b).alias("gap"))
           .where("gap is not null").withColumn("month", F.trunc(F.col("period_start").cast("date"), "month")))
    return gap.groupBy(*link, "month").agg(
        F.count("*").alias("priced_quarters"), F.count_if(F.col("gap") > threshold).alias("a_dearer"),
        F.count_if(F.col("gap") < -threshold).alias("b_dearer"),
        F.sum(F.abs("gap") * F.col("capacity_mw") * 0.25).alias("value_eur")).drop("capacity_mw")
