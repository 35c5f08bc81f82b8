"""Exact and approximate quantiles.

The exact median first counts each distinct value per group (a hash aggregate
with map-side combine), then adds the counts up by whole euro.  Only the values in
the euro that holds the middle are ranked, so no window holds all prices of a group.
Approximate quantiles use Spark's mergeable quantile sketch.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.operators.profiles import ZONE, priced


def exact_median(df: DataFrame, keys: Sequence[str], value: str,
                 alias: str = "median_price") -> DataFrame:
    """Exact median of ``value`` per group: the mean of the two middle values
    for an even count.  Groups without a non-null value are absent."""
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_euro", F.floor(value)))
    euros = counts.groupBy(*keys, "_euro").agg(F.sum("_c").alias("_in"))
    group = Window.partitionBy(*keys)
    # Places of the two middle values, which are one for an odd count.
    k1, k2 = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    holds = lambda k, after, upto: (F.col(after) < k) & (k <= F.col(upto))
    middle = (euros.withColumns({"_n": F.sum("_in").over(group), "_upto": F.sum("_in").over(group.orderBy("_euro"))})
              .withColumn("_before", F.col("_upto") - F.col("_in"))
              .where(holds(k1, "_before", "_upto") | holds(k2, "_before", "_upto"))
              .select(*keys, "_euro", "_n", "_before"))
    by_value = Window.partitionBy(*keys, "_euro").orderBy(value)
    ranked = (counts.join(middle, [*keys, "_euro"])
              .withColumn("_hi", F.col("_before") + F.sum("_c").over(by_value))
              .withColumn("_lo", F.col("_hi") - F.col("_c")))
    return (ranked.groupBy(*keys)
            .agg(F.max(F.when(holds(k1, "_lo", "_hi"), F.col(value))).alias("_v1"),
                 F.max(F.when(holds(k2, "_lo", "_hi"), F.col(value))).alias("_v2"))
            .select(*keys, ((F.col("_v1") + F.col("_v2")) / 2).alias(alias)))


# Relative rank error of the sketch is 1 / ACCURACY; 10,000 keeps it a hundred
# times inside a 1% rank tolerance.
ACCURACY = 10000


def approx_price_quantiles(prices: DataFrame) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per zone."""
    q = F.percentile_approx("p", [0.05, 0.5, 0.95], ACCURACY)
    return (priced(prices).where(F.col("p").isNotNull()).groupBy(ZONE)
            .agg(F.count("p").alias("n"), q.alias("_q"))
            .select(ZONE, "n", F.col("_q")[0].alias("p05"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")))


def approx_daytype_median(prices: DataFrame) -> DataFrame:
    """Approximate median price per zone for weekdays and weekends."""
    return (priced(prices, "weekend").where(F.col("p").isNotNull())
            .groupBy(ZONE, "is_weekend")
            .agg(F.count("p").alias("n"),
                 F.percentile_approx("p", 0.5, ACCURACY).alias("median_price")))


def approx_distinct_slots(slots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct interval starts per zone (HyperLogLog++)."""
    return slots.groupBy(ZONE).agg(
        F.approx_count_distinct("period_start", rsd).cast("double")
        .alias("distinct_slots"))
