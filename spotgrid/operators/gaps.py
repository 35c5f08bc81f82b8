"""Estimate the prices that a zone's history lacks.

A price is estimated as the zone's mean at that hour of day, moved by what linked zones tell about the
moment: a regression on their mean price, fitted within hours of day.  Both are taken over all
*other* dates.  Sums per zone, date and hour suffice for that, as those of one date can be
subtracted from the whole; they are decimals, so nothing of that date is left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid import session
from spotgrid.functions import date_of
from spotgrid.operators.decoupling import link_pairs
from spotgrid.operators.quarters import quarter_hour_history
from spotgrid.session import tasks_for

KEY = ["bidding_zone", "period_start"]
EXACT = "decimal(18,6)"


def gap_free_history(prices: DataFrame, links: DataFrame) -> DataFrame:
    """Every quarter hour between a zone's first and last, with its ``actual`` price or an ``estimate``.

    ``profile`` is the mean price of the same hour on all other dates.  Where that is missing there
    is no estimate; where no linked zone has a price, the estimate is the profile.
    """
    tasks = tasks_for(prices)
    quarters = quarter_hour_history(prices, tasks).select(*KEY, F.col("price_eur_mwh").alias("actual"))
    start, hour = F.col("period_start"), ["bidding_zone", "date", "hour"]
    spans = quarters.groupBy("bidding_zone").agg(F.min(start).alias("first"), F.max(start).alias("last"))
    days = spans.select("*", F.explode(F.sequence(date_of("first"), date_of("last"))).alias("date")).repartition(
        min(tasks, session.DIRECT_TASKS), "bidding_zone", "date")
    midnight = F.col("date").cast("timestamp_ntz")
    grid = days.select("bidding_zone", F.explode(F.sequence(
        F.greatest("first", midnight), F.least("last", midnight + F.expr("interval 1425 minutes")),
        F.expr("interval 15 minutes"))).alias("period_start"), F.lit(None).cast("double").alias("actual"))

    # A price tells about its own zone and the linked ones.  All zones of an hour meet in one task.
    pairs = link_pairs(links)
    linked = pairs.selectExpr("zone_lo as bidding_zone", "zone_hi as other").unionAll(
        pairs.selectExpr("zone_hi as bidding_zone", "zone_lo as other")).groupBy("bidding_zone").agg(F.collect_list("other").alias("others"))
    told = F.coalesce(F.when(F.col("actual").isNotNull(), F.col("others")), F.array().cast("array<string>"))
    own = F.col("source") == F.col("bidding_zone")
    rows = (quarters.unionByName(grid).withColumns({"date": date_of("period_start"), "hour": F.hour("period_start")})
            .repartition(2 * tasks, "date", "hour").join(F.broadcast(linked), "bidding_zone", "left")
            .select(F.col("bidding_zone").alias("source"), "date", "hour", "period_start", "actual",
                    F.explode(F.concat(F.array("bidding_zone"), told)).alias("bidding_zone"))
            .groupBy(*hour, "period_start")
            .agg(F.max(F.when(own, F.col("actual"))).alias("actual"), F.bool_or(own).alias("stored"),
                 F.avg(F.when(~own, F.col("actual").try_cast(EXACT))).cast(EXACT).alias("x"))
            .where("stored"))

    y, x = F.col("actual").try_cast(EXACT), F.col("x")
    both = x.isNotNull() & y.isNotNull()
    sums = {"priced": F.count(y), "total": F.sum(y), "n": F.count_if(both), "sx": F.sum(F.when(both, x)),
            "sy": F.sum(F.when(both, y)), "sxy": F.sum(x * y), "sxx": F.sum(F.when(both, x * x))}
    all_dates = Window.partitionBy("bidding_zone", "hour")
    others = (rows.groupBy(*hour).agg(*(s.alias(name) for name, s in sums.items()),
                                      F.collect_list(F.struct("period_start", "actual", "x")).alias("quarters"))
              .repartition(tasks, "bidding_zone", "hour").select(*hour, "quarters", *(
                  (F.sum(name).over(all_dates) - F.coalesce(name, F.lit(0))).cast("double").alias(name) for name in sums)))

    n = F.nullif("n", F.lit(0.0))
    same_date = Window.partitionBy("bidding_zone", "date").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    slope = (F.sum(F.col("sxy") - F.col("sx") * F.col("sy") / n).over(same_date)
             / F.nullif(F.sum(F.col("sxx") - F.col("sx") * F.col("sx") / n).over(same_date), F.lit(0.0)))
    learned = others.repartition(tasks, "bidding_zone", "date").select(
        "bidding_zone", "quarters", (F.col("total") / F.nullif("priced", F.lit(0.0))).alias("profile"),
        (F.col("sx") / n).alias("usual"), F.least(F.greatest(F.coalesce(slope, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)).alias("slope"))
    moved = F.coalesce(F.col("slope") * (x.cast("double") - F.col("usual")), F.lit(0.0))
    return (learned.select("*", F.inline("quarters")).withColumn("estimate", F.col("profile") + moved)
            .select(*KEY, F.coalesce("actual", "estimate").alias("price_eur_mwh"), "actual", "profile", "estimate"))
