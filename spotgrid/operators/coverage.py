"""Coverage checks on the stored history: gaps and overlapping intervals.

Both need each zone's rows in start order.  A window over a whole zone would
put the zone in one task, so the order is split in two levels: a window inside
each (zone, date), plus a window over one summary row per (zone, date) that
carries state from earlier dates.  Both windows stay bounded by one day of
rows or by the number of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions import date_of
from spotgrid.operators.profiles import END, START, ZONE


def history_gaps(prices: DataFrame) -> DataFrame:
    """Stretches inside each zone's history that no stored interval covers.

    A gap lies before a row whose start exceeds the largest end among all
    earlier rows of the zone; it runs from that end to the row's start.
    """
    rows = prices.select(ZONE, START, END, date_of(START).alias("_day"))
    prior_in_day = Window.partitionBy(ZONE, "_day").orderBy(START).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_reach_in_day", F.max(END).over(prior_in_day))
    days = rows.groupBy(ZONE, "_day").agg(F.max(END).alias("_day_reach"))
    prior_days = Window.partitionBy(ZONE).orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = days.select(ZONE, "_day", F.max("_day_reach").over(prior_days).alias("_carry"))
    reach = F.greatest(F.col("_reach_in_day"), F.col("_carry"))
    return (rows.join(carry, [ZONE, "_day"])
            .withColumn("gap_start", reach)
            .where(F.col(START) > F.col("gap_start"))
            .select(ZONE, "gap_start", F.col(START).alias("gap_end"),
                    F.timestamp_diff("MINUTE", F.col("gap_start"), F.col(START))
                    .alias("missing_minutes")))


def overlapping_intervals(prices: DataFrame) -> DataFrame:
    """Stored rows whose end lies after the start of the zone's next row."""
    rows = prices.select(ZONE, START, END, date_of(START).alias("_day"))
    in_day = Window.partitionBy(ZONE, "_day").orderBy(START)
    rows = rows.withColumn("_next_in_day", F.lead(START).over(in_day))
    days = rows.groupBy(ZONE, "_day").agg(F.min(START).alias("_first"))
    by_day = Window.partitionBy(ZONE).orderBy("_day")
    following = days.select(ZONE, "_day", F.lead("_first").over(by_day).alias("_next_day"))
    nxt = F.coalesce(F.col("_next_in_day"), F.col("_next_day"))
    return (rows.join(following, [ZONE, "_day"])
            .withColumn("next_start", nxt)
            .where(F.col(END) > F.col("next_start"))
            .select(ZONE, START, END, "next_start"))
