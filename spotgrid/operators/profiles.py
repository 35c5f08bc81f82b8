"""Price profiles, day types, trend, volatility and outliers.

Every operator takes a price table with the stored columns ``bidding_zone``,
``period_start``, ``period_end`` and ``price_eur_mwh`` and returns a DataFrame.
Null and NaN prices are *missing*: statistics skip them, row counts include
them.  Rows weigh equally whatever their length (an hourly row counts once).

All aggregations are hash aggregates with map-side partial aggregation, so a
zone holding a large share of the rows is pre-aggregated in every task before
the shuffle; no operator puts a whole zone into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions import (
    clean_price, date_of, exact_mean, hour_of, is_weekend, percent,
    round_half_even, weekday_name)
from spotgrid.session import materialize, new_work_dir

ZONE, START, END, PRICE = "bidding_zone", "period_start", "period_end", "price_eur_mwh"


def priced(prices: DataFrame, *extra: str) -> DataFrame:
    """Project zone, start and the cleaned price ``p`` plus calendar columns.

    ``extra`` names calendar columns to add: ``hour``, ``date``, ``weekend``.
    Only the columns needed downstream are read from the scan.
    """
    cols = [F.col(ZONE), F.col(START), clean_price(PRICE).alias("p")]
    if "hour" in extra:
        cols.append(hour_of(START).alias("hour"))
    if "date" in extra:
        cols.append(date_of(START).alias("date"))
    if "weekend" in extra:
        cols.append(is_weekend(START).alias("is_weekend"))
    return prices.select(*cols)


def calendar_features(prices: DataFrame) -> DataFrame:
    """Every stored row with ``hour``, English ``weekday`` name and ``is_weekend``.

    The price is passed through unchanged (NaN stays NaN).
    """
    return prices.select(
        ZONE, START, PRICE,
        hour_of(START).alias("hour"),
        weekday_name(START).alias("weekday"),
        is_weekend(START).alias("is_weekend"))


def dataset_summary(prices: DataFrame) -> DataFrame:
    """Row count (whatever the price) and the first and last interval start."""
    return prices.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(START).alias("first_start"),
        F.max(START).alias("last_start"))


def hourly_profile(prices: DataFrame) -> DataFrame:
    """Mean price per zone and hour of day."""
    return (priced(prices, "hour")
            .groupBy(ZONE, "hour")
            .agg(F.avg("p").alias("mean_price")))


def hourly_profile_wide(prices: DataFrame, zone_a: str, zone_b: str) -> DataFrame:
    """Hourly means of two zones side by side; one row per hour either zone has.

    Conditional aggregates take one exchange, where ``pivot`` would take two.
    """
    return (priced(prices, "hour")
            .where(F.col(ZONE).isin(zone_a, zone_b))
            .groupBy("hour")
            .agg(F.avg(F.when(F.col(ZONE) == zone_a, F.col("p"))).alias(zone_a),
                 F.avg(F.when(F.col(ZONE) == zone_b, F.col("p"))).alias(zone_b)))


def _extremes(prices: DataFrame, *keys: str) -> DataFrame:
    """Cheapest and dearest hour by mean; the earlier hour wins a tie.

    Hours are ranked by means in decimal arithmetic: sums of doubles differ in their
    last digits, which would break a tie at random.
    """
    means = (priced(prices, "hour").groupBy(*keys, "hour")
             .agg(F.avg("p").alias("mean_price"), exact_mean("p").alias("exact"))
             .where(F.col("mean_price").isNotNull()))
    cheap = F.struct(F.col("exact"), F.col("hour"))
    dear = F.struct(-F.col("exact"), F.col("hour"))
    return means.groupBy(*keys).agg(
        F.min_by("hour", cheap).alias("cheapest_hour"), F.min_by("mean_price", cheap).alias("cheapest_mean"),
        F.min_by("hour", dear).alias("dearest_hour"), F.min_by("mean_price", dear).alias("dearest_mean"))


def extreme_hours(prices: DataFrame, zone: str) -> DataFrame:
    """One row: the zone's cheapest and dearest hour of day with their means."""
    return _extremes(prices.where(F.col(ZONE) == zone))


def extreme_hours_all_zones(prices: DataFrame) -> DataFrame:
    """Cheapest and dearest hour of day for every zone with a mean."""
    return _extremes(prices, ZONE)


def daytype_stats(prices: DataFrame) -> DataFrame:
    """Mean, exact median and sample deviation per zone and weekend flag."""
    from spotgrid.operators.quantiles import exact_median
    base = priced(prices, "weekend")
    stats = (base.groupBy(ZONE, "is_weekend")
             .agg(F.avg("p").alias("mean_price"),
                  F.stddev_samp("p").alias("std_price")))
    med = exact_median(base, [ZONE, "is_weekend"], "p")
    return (stats.join(med, [ZONE, "is_weekend"], "left")
            .select(ZONE, "is_weekend", "mean_price", "median_price", "std_price"))


def _weekend_delta(base: DataFrame, *keys: str) -> DataFrame:
    aggs = [round_half_even(exact_mean(F.when(~F.col("is_weekend"), F.col("p"))), 2)
            .alias("weekday_mean"),
            round_half_even(exact_mean(F.when(F.col("is_weekend"), F.col("p"))), 2)
            .alias("weekend_mean")]
    grouped = base.groupBy(*keys).agg(*aggs) if keys else base.agg(*aggs)
    wd = F.col("weekday_mean").cast("decimal(38,2)")
    we = F.col("weekend_mean").cast("decimal(38,2)")
    change = F.try_divide((we - wd) * F.lit(100), wd)
    return grouped.withColumn("pct_change", round_half_even(change, 1))


def weekend_delta(prices: DataFrame, zone: str) -> DataFrame:
    """Percent change of the weekend mean against the weekday mean for one zone.

    Both means are rounded to 2 decimals half to even first and the change is
    computed from the rounded means, then rounded to 1 decimal.
    """
    return _weekend_delta(priced(prices.where(F.col(ZONE) == zone), "weekend"))


def weekend_delta_all_zones(prices: DataFrame) -> DataFrame:
    """:func:`weekend_delta` for every zone."""
    return _weekend_delta(priced(prices, "weekend"), ZONE).select(
        ZONE, "weekday_mean", "weekend_mean", "pct_change")


def _daytype_hourly(base: DataFrame, *keys: str) -> DataFrame:
    return base.groupBy(*keys, "hour").agg(
        F.avg(F.when(~F.col("is_weekend"), F.col("p"))).alias("weekday_mean"),
        F.avg(F.when(F.col("is_weekend"), F.col("p"))).alias("weekend_mean"))


def daytype_hourly_profile(prices: DataFrame, zone: str) -> DataFrame:
    """Mean price per hour for one zone, weekdays and weekends side by side."""
    return _daytype_hourly(priced(prices.where(F.col(ZONE) == zone), "hour", "weekend"))


def daytype_hourly_profile_all_zones(prices: DataFrame) -> DataFrame:
    """Mean price per zone and hour, weekdays and weekends side by side."""
    return _daytype_hourly(priced(prices, "hour", "weekend"), ZONE)


def daily_average(prices: DataFrame) -> DataFrame:
    """Mean price per zone and calendar date."""
    return (priced(prices, "date").groupBy(ZONE, "date")
            .agg(F.avg("p").alias("mean_price")))


def daily_average_wide(prices: DataFrame, zone_a: str, zone_b: str) -> DataFrame:
    """Daily means of two zones side by side; one row per date either zone has."""
    return (priced(prices, "date")
            .where(F.col(ZONE).isin(zone_a, zone_b))
            .groupBy("date")
            .agg(F.avg(F.when(F.col(ZONE) == zone_a, F.col("p"))).alias(zone_a),
                 F.avg(F.when(F.col(ZONE) == zone_b, F.col("p"))).alias(zone_b)))


def _trend(daily: DataFrame, days: int, *keys: str) -> DataFrame:
    """First-``days`` against last-``days`` priced dates.

    The window runs over one row per zone and date, so its partitions hold at
    most the number of dates in the history, never a zone's raw rows.
    """
    part = [F.col(k) for k in keys]
    asc = Window.partitionBy(*part).orderBy(F.col("date").asc())
    desc = Window.partitionBy(*part).orderBy(F.col("date").desc())
    ranked = (daily.where(F.col("mean_price").isNotNull())
              .withColumn("rn_first", F.row_number().over(asc))
              .withColumn("rn_last", F.row_number().over(desc)))
    aggs = [F.avg(F.when(F.col("rn_first") <= days, F.col("mean_price"))).alias("first_mean"),
            F.avg(F.when(F.col("rn_last") <= days, F.col("mean_price"))).alias("last_mean")]
    out = ranked.groupBy(*keys).agg(*aggs) if keys else ranked.agg(*aggs)
    return out.withColumn(
        "pct_change",
        F.try_divide(F.col("last_mean") - F.col("first_mean"), F.col("first_mean"))
        * F.lit(100.0))


def trend_change(prices: DataFrame, zone: str, days: int = 7) -> DataFrame:
    """Mean of the first and last ``days`` daily means of one zone, and the change."""
    return _trend(daily_average(prices.where(F.col(ZONE) == zone)), days)


def trend_change_all_zones(prices: DataFrame, days: int = 7) -> DataFrame:
    """:func:`trend_change` for every zone with a priced date."""
    return _trend(daily_average(prices), days, ZONE)


def daily_volatility(prices: DataFrame) -> DataFrame:
    """Daily minimum, maximum, sample deviation and range per zone."""
    return (priced(prices, "date").groupBy(ZONE, "date")
            .agg(F.min("p").alias("day_min"), F.max("p").alias("day_max"),
                 F.stddev_samp("p").alias("day_std"))
            .withColumn("day_range", F.col("day_max") - F.col("day_min")))


def zone_daily_summary(prices: DataFrame) -> DataFrame:
    """Per zone and date: rows, priced rows, mean, min, max, deviation, range."""
    return (priced(prices, "date").groupBy(ZONE, "date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("p").alias("priced"),
                 F.avg("p").alias("mean_price"),
                 F.min("p").alias("day_min"), F.max("p").alias("day_max"),
                 F.stddev_samp("p").alias("day_std"))
            .withColumn("day_range", F.col("day_max") - F.col("day_min")))


def _volatile_order():
    return [F.col("day_range").desc_nulls_last(), F.col("date").asc()]


def top_volatile_days(prices: DataFrame, zone: str, k: int = 10) -> DataFrame:
    """The ``k`` dates with the widest price range for one zone, ranked 1..k."""
    top = (daily_volatility(prices.where(F.col(ZONE) == zone))
           .orderBy(*_volatile_order()).limit(k))
    # The window runs over at most k rows left by the limit.
    return top.select(F.row_number().over(Window.orderBy(*_volatile_order())).alias("rank"),
                      "date", "day_min", "day_max", "day_range")


def top_volatile_days_per_zone(prices: DataFrame, k: int = 10) -> DataFrame:
    """For every zone the ``k`` widest-range dates, ranked within the zone.

    Ranks one row per zone and date; Spark applies the limit inside each
    partition before the window (``WindowGroupLimit``).
    """
    w = Window.partitionBy(ZONE).orderBy(*_volatile_order())
    return (daily_volatility(prices)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(ZONE, "rank", "date", "day_min", "day_max", "day_range"))


def zone_stats(prices: DataFrame) -> DataFrame:
    """Per-zone count, mean, sample deviation, min and max of non-missing prices.

    One row per zone: small, so adaptive execution broadcasts it when it is
    joined back to the rows.
    """
    return (priced(prices).groupBy(ZONE)
            .agg(F.count("p").alias("n"), F.avg("p").alias("mean"),
                 F.stddev_samp("p").alias("std"),
                 F.min("p").alias("min_p"), F.max("p").alias("max_p")))


def zone_zscore(prices: DataFrame) -> DataFrame:
    """Standard score of every stored price against its zone's whole history.

    Null when the price is missing, the zone has under two prices, or all its
    prices are equal (a tiny non-zero deviation from rounding is not trusted).
    The statistics are stored first: Spark then knows how small they are and
    need not shuffle the history by zone to join them.
    """
    stats = materialize(zone_stats(prices), new_work_dir(prices.sparkSession, "zone-stats"))
    rows = priced(prices)
    z = F.when((F.col("n") >= 2) & (F.col("min_p") < F.col("max_p")),
               F.try_divide(F.col("p") - F.col("mean"), F.col("std")))
    return (rows.join(stats, ZONE, "left")
            .select(ZONE, START, F.col("p").alias(PRICE), z.alias("z")))


def price_outliers(prices: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows of :func:`zone_zscore` with ``abs(z) > threshold``; no limit."""
    return zone_zscore(prices).where(F.abs(F.col("z")) > F.lit(float(threshold)))


def negative_price_days(prices: DataFrame) -> DataFrame:
    """Zone dates with a price below 0: how many such intervals and the day minimum."""
    return (priced(prices, "date").groupBy(ZONE, "date")
            .agg(F.count_if(F.col("p") < 0).alias("negative_intervals"),
                 F.min("p").alias("day_min"))
            .where(F.col("negative_intervals") > 0))


def negative_price_hours(prices: DataFrame) -> DataFrame:
    """Per zone and hour: rows, negative prices and their share of priced rows."""
    return (priced(prices, "hour").groupBy(ZONE, "hour")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("p") < 0).alias("negative"),
                 F.count("p").alias("_priced"))
            .select(ZONE, "hour", "rows", "negative",
                    percent("negative", "_priced").alias("negative_pct")))


def hourly_profile_by_region(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean price per market region and hour, pooling the region's zones.

    Rows of unregistered zones, or zones without a region, fall in the null
    region.  The registry has one row per zone, so the join is broadcast at
    run time when it is small.
    """
    regions = zones.select(ZONE, "market_region").dropDuplicates([ZONE])
    return (priced(prices, "hour").join(regions, ZONE, "left")
            .groupBy("market_region", "hour")
            .agg(F.avg("p").alias("mean_price"),
                 F.countDistinct(ZONE).alias("zones")))


def zone_quality_summary(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone: rows, missing and negative prices, hourly rows, span, registration."""
    p = clean_price(PRICE)
    per_zone = prices.groupBy(ZONE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p.isNull()).alias("missing_prices"),
        F.count_if(p < 0).alias("negative_prices"),
        F.count_if(F.timestamp_diff("MINUTE", F.col(START), F.col(END)) == 60)
        .alias("hourly_rows"),
        F.min(START).alias("first_start"), F.max(START).alias("last_start"))
    registered = zones.select(ZONE).distinct().withColumn("registered", F.lit(True))
    return (per_zone.join(registered, ZONE, "left")
            .withColumn("registered", F.coalesce(F.col("registered"), F.lit(False))))
