"""Iterative three-sigma clipping per zone.

Each pass recomputes a zone's mean and sample deviation over the prices still
kept and drops those with ``abs(price - mean) > k * std``.  All zones iterate
together.  The kept rows are never rewritten: a zone's state holds the list of
(mean, std) bounds of its passes, and a price is kept while it satisfies every
one.  Prices repeat, so the passes read how often each zone had each price, not the
history.  One scan per pass computes both the removals of the new bound and the
statistics of what it keeps, so the loop stops after the first pass that
removes nothing in any zone.  The small per-zone state is written to a table
below the shared checkpoint folder every pass, which keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.operators.profiles import ZONE, priced
from spotgrid.session import materialize, new_work_dir

_BOUND = "array<struct<m:double,s:double>>"


def _kept(bounds_col, k: float):
    return F.forall(bounds_col, lambda b: F.abs(F.col("p") - b["m"]) <= F.lit(k) * b["s"])


def iterative_outlier_clipping(prices: DataFrame, k: float = 3.0) -> DataFrame:
    """Per zone: passes that removed something, prices removed, final mean and std."""
    spark = prices.sparkSession
    work = new_work_dir(spark, "clipping")
    rows = priced(prices).where(F.col("p").isNotNull()).select(ZONE, "p")
    values = materialize(rows.groupBy(ZONE, "p").agg(F.count("*").alias("c")), f"{work}/values")
    state = (rows.groupBy(ZONE)
             .agg(F.count("p").alias("n"), F.avg("p").alias("mean"),
                  F.stddev_samp("p").alias("std"))
             .select(ZONE, F.lit(0).alias("passes"), F.lit(0).cast("bigint").alias("removed"),
                     "n", "mean", "std", F.array().cast(_BOUND).alias("bounds"),
                     F.lit(False).alias("done")))
    state = materialize(state, f"{work}/pass=0")
    passes = 0
    while True:
        active = state.where(~F.col("done") & (F.col("n") >= 2) & (F.col("std") > 0))
        if active.isEmpty():
            break
        # Kept rows of the active zones under the earlier bounds, scored
        # against the candidate bound of this pass.
        cand = F.struct(F.col("mean").alias("m"), F.col("std").alias("s"))
        probe = active.select(ZONE, "bounds", cand.alias("_b"))
        scored = (values.join(probe, ZONE)
                  .where(_kept(F.col("bounds"), k))
                  .withColumn("_out", F.abs(F.col("p") - F.col("_b.m"))
                              > F.lit(k) * F.col("_b.s")))
        # Sums of differences from the last mean, which lose no digits.
        kept, diff = ~F.col("_out"), F.col("p") - F.col("_b.m")
        step = (scored.groupBy(ZONE)
                .agg(F.coalesce(F.sum(F.when(F.col("_out"), F.col("c"))), F.lit(0)).alias("_rm"),
                     F.coalesce(F.sum(F.when(kept, F.col("c"))), F.lit(0)).alias("_n"),
                     F.sum(F.when(kept, F.col("c") * diff)).alias("_d"),
                     F.sum(F.when(kept, F.col("c") * diff * diff)).alias("_dd"),
                     F.count_if(kept).alias("_prices"), F.first("_b.m").alias("_m"))
                .withColumn("_mean", F.col("_m") + F.try_divide("_d", "_n"))
                .withColumn("_std", F.when(F.col("_prices") == 1, F.lit(0.0)).otherwise(F.sqrt(F.greatest(
                    F.lit(0.0), F.try_divide(F.col("_dd") - F.try_divide(F.col("_d") * F.col("_d"), F.col("_n")),
                                             F.col("_n") - 1))))))
        nxt = state.join(step, ZONE, "left")
        moved = F.coalesce(F.col("_rm"), F.lit(0)) > 0
        stop = F.col("_rm").isNotNull() & (F.col("_rm") == 0)
        state = nxt.select(
            ZONE,
            F.when(moved, F.col("passes") + 1).otherwise(F.col("passes")).alias("passes"),
            F.when(moved, F.col("removed") + F.col("_rm")).otherwise(F.col("removed"))
            .alias("removed"),
            F.when(moved, F.col("_n")).otherwise(F.col("n")).alias("n"),
            F.when(moved, F.col("_mean")).otherwise(F.col("mean")).alias("mean"),
            F.when(moved, F.col("_std")).otherwise(F.col("std")).alias("std"),
            F.when(moved, F.array_append(
                F.col("bounds"), F.struct(F.col("mean").alias("m"), F.col("std").alias("s"))))
            .otherwise(F.col("bounds")).alias("bounds"),
            (F.col("done") | stop).alias("done"))
        passes += 1
        state = materialize(state, f"{work}/pass={passes}")
    return state.select(ZONE, "passes", "removed",
                        F.col("mean").alias("final_mean"),
                        F.when(F.col("n") >= 2, F.col("std")).alias("final_std"))
