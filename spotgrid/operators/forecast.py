"""Forecast the prices of the latest stored day from the days before it.

A zone's price at a time of day is usually near its *typical* price there, the median of the
last weeks.  Whole days lie above or below that, and part of such a shift carries over to the
next day: a regression per zone of each day's shift on that of the day before says how much.
Medians are taken over a few weeks of one slot or one day of one zone, and the regression
is an aggregate of sums, so no task ever holds the history of a zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.functions import clean_price, date_of
from spotgrid.operators.decoupling import PAIR_KEYS, link_pairs, link_spread
from spotgrid.operators.quarters import quarter_hour_history
from spotgrid.session import tasks_for

KEY = ["bidding_zone", "period_start"]


def price_forecast(prices: DataFrame, weeks: int = 4) -> DataFrame:
    """Per row of the latest date: ``actual``, the price a ``week_earlier`` and the ``forecast``.

    Missing prices teach nothing.  A time of day without a typical price takes the zone's mean; a zone
    without a price before the latest date has no forecast.
    """
    latest = prices.agg(F.max(date_of("period_start"))).first()[0]
    # Bounds on period_start reach the scan.
    midnight = lambda day: F.lit((day or dt.date(1970, 1, 1)).isoformat()).cast("timestamp_ntz")
    start, today = F.col("period_start"), midnight(latest)
    cleaned = prices.select(*KEY, clean_price().alias("price"))
    before = cleaned.where((start < today) & F.col("price").isNotNull())
    recent = (before.where(start >= midnight(latest and latest - dt.timedelta(weeks=weeks)))
              .withColumns({"date": date_of("period_start"), "slot": F.date_format("period_start", "HH:mm")}))

    typical = recent.groupBy("bidding_zone", "slot").agg(F.median("price").alias("typical"))
    shifts = (recent.join(typical, ["bidding_zone", "slot"])
              .groupBy("bidding_zone", "date").agg(F.median(F.col("price") - F.col("typical")).alias("shift")))
    following = shifts.select("bidding_zone", F.date_add("date", -1).alias("date"), F.col("shift").alias("next_shift"))
    carried = F.least(F.greatest(F.coalesce(F.regr_slope("next_shift", "shift"), F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    yesterday = F.col("date") == F.date_add(F.to_date(today), -1)
    moved = (shifts.join(following, ["bidding_zone", "date"], "left").groupBy("bidding_zone")
             .agg((carried * F.coalesce(F.max(F.when(yesterday, F.col("shift"))), F.lit(0.0))).alias("moved")))
    zones = before.groupBy("bidding_zone").agg(F.avg("price").alias("mean")).join(moved, "bidding_zone", "left")

    week_earlier = (cleaned.where((start >= today - F.expr("interval 7 days")) & (start < today - F.expr("interval 6 days")))
                    .select("bidding_zone", (start + F.expr("interval 7 days")).alias("period_start"), F.col("price").alias("week_earlier")))
    forecast = F.coalesce(F.col("typical"), F.col("mean")) + F.coalesce(F.col("moved"), F.lit(0.0))
    return (cleaned.where(start >= today).withColumn("slot", F.date_format("period_start", "HH:mm"))
            .join(week_earlier, KEY, "left").join(typical, ["bidding_zone", "slot"], "left").join(zones, "bidding_zone", "left")
            .select(*KEY, F.col("price").alias("actual"), "week_earlier", forecast.alias("forecast")))


def congestion_forecast(prices: DataFrame, links: DataFrame, threshold: float = 10.0, prior: float = 50.0) -> DataFrame:
    """Per linked pair and priced quarter hour of the latest date, the ``chance`` that the prices decouple.

    The chance is the pair's decoupled share at that hour on earlier dates, drawn towards its
    ``base_rate`` over all hours as if that had been seen ``prior`` times.  A pair without earlier
    prices takes the share of all pairs at that hour, or a half if there is none.
    """
    tasks = tasks_for(prices)
    quarters = quarter_hour_history(prices, tasks)
    latest = quarters.agg(F.max(date_of("period_start"))).first()[0]
    today = F.lit((latest or dt.date(1970, 1, 1)).isoformat()).cast("timestamp_ntz")
    rows = link_spread(quarters, link_pairs(links), tasks).where("price_diff is not null").select(
        *PAIR_KEYS, "period_start", F.hour("period_start").alias("hour"), (F.col("price_diff") > threshold).alias("decoupled"))

    hours = rows.where(F.col("period_start") < today).groupBy(*PAIR_KEYS, "hour").agg(
        F.count("*").alias("seen"), F.count_if("decoupled").alias("apart"))
    pairs = hours.groupBy(*PAIR_KEYS).agg((F.sum("apart") / F.sum("seen")).alias("base_rate"))
    everywhere = hours.groupBy("hour").agg((F.sum("apart") / F.sum("seen")).alias("share"))
    drawn = ((F.coalesce("apart", F.lit(0)) + prior * F.col("base_rate")) / (F.coalesce("seen", F.lit(0)) + prior))
    return (rows.where(F.col("period_start") >= today)
            .join(hours, [*PAIR_KEYS, "hour"], "left").join(pairs, [*PAIR_KEYS], "left").join(everywhere, "hour", "left")
            .select(*PAIR_KEYS, "period_start", "decoupled", "base_rate", F.coalesce(drawn, "share", F.lit(0.5)).alias("chance")))
