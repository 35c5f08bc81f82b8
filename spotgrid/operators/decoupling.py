"""Cross-zone spreads and decoupling.

A *pair row* aligns two zones' prices on an identical interval start:
``price_a``, ``price_b`` (null when absent or missing) and
``price_diff = abs(price_a - price_b)``.  Starts where both are missing are
dropped; one-sided rows stay and count in every denominator.  There is no
matching by overlap: an hourly row aligns only with the same start.

The two-zone operators take pair rows from :func:`zone_spread`; the link
operators take pair rows from :func:`link_spread`, which carry the pair's
``zone_lo`` and ``zone_hi`` as keys.  Every operator accepts ``keys`` so one
implementation serves both.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.functions import date_of, day_type, hour_of, percent
from spotgrid.operators.profiles import START, ZONE, priced
from spotgrid.session import in_small_parts, tasks_for

PAIR_KEYS = ("zone_lo", "zone_hi")


def _finish_pairs(grouped: DataFrame, *keys: str) -> DataFrame:
    return (grouped
            .where(F.col("price_a").isNotNull() | F.col("price_b").isNotNull())
            .select(*keys, START, "price_a", "price_b",
                    F.abs(F.col("price_a") - F.col("price_b")).alias("price_diff")))


def zone_spread(prices: DataFrame, zone_a: str, zone_b: str) -> DataFrame:
    """Pair rows of two zones; other zones play no part (the filter reaches the scan)."""
    grouped = (priced(prices).where(F.col(ZONE).isin(zone_a, zone_b))
               .groupBy(START)
               .agg(F.max(F.when(F.col(ZONE) == zone_a, F.col("p"))).alias("price_a"),
                    F.max(F.when(F.col(ZONE) == zone_b, F.col("p"))).alias("price_b")))
    return _finish_pairs(grouped)


def link_pairs(links: DataFrame) -> DataFrame:
    """Every unordered pair of distinct linked zones once, as ``zone_lo < zone_hi``.

    Links listed twice, in either direction, collapse; labels compare exactly
    (binary order, which is code-point order).
    """
    lo = F.least(F.col("zone_a"), F.col("zone_b"))
    hi = F.greatest(F.col("zone_a"), F.col("zone_b"))
    return (links.where(F.col("zone_a") != F.col("zone_b"))
            .select(lo.alias("zone_lo"), hi.alias("zone_hi")).distinct())


def link_spread(prices: DataFrame, pairs: DataFrame, tasks: int | None = None) -> DataFrame:
    """Pair rows for every linked pair, keyed by ``zone_lo, zone_hi``.

    Prices are first dealt out by their start to ``tasks`` tasks (by default, as many as the
    number of a stored table needs).  Then each is joined to the pairs its zone belongs to (one equi-join
    on the zone against a table with one row per pair side) and aligned per
    pair and start by a hash aggregate, where it lies.
    """
    if tasks is None:
        tasks = tasks_for(prices)
        prices = in_small_parts(prices, tasks, ZONE, START)
    sides = (pairs.select(F.col("zone_lo").alias(ZONE), "zone_lo", "zone_hi",
                          F.lit(True).alias("_is_lo"))
             .unionByName(pairs.select(F.col("zone_hi").alias(ZONE), "zone_lo", "zone_hi",
                                       F.lit(False).alias("_is_lo"))))
    grouped = (priced(prices).where("p is not null").select(ZONE, START, "p")
               .repartition(tasks, START).join(sides, ZONE)
               .groupBy(*PAIR_KEYS, START)
               .agg(F.max(F.when(F.col("_is_lo"), F.col("p"))).alias("price_a"),
                    F.max(F.when(~F.col("_is_lo"), F.col("p"))).alias("price_b")))
    return _finish_pairs(grouped, *PAIR_KEYS)


def _group(df: DataFrame, keys: Sequence[str], *aggs):
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def spread_tiers(pair: DataFrame, minor: float = 0.5, major: float = 10.0,
                 keys: Sequence[str] = ()) -> DataFrame:
    """Total pair rows and the count and share above each strict threshold.

    Thresholds are cumulative: a major gap is also a minor one.  Shares are
    null when there are no rows.
    """
    diff = F.col("price_diff")
    return (_group(pair, keys,
                   F.count(F.lit(1)).alias("total_intervals"),
                   F.count_if(diff > F.lit(float(minor))).alias("minor_intervals"),
                   F.count_if(diff > F.lit(float(major))).alias("major_intervals"))
            .withColumn("minor_pct", percent("minor_intervals", "total_intervals"))
            .withColumn("major_pct", percent("major_intervals", "total_intervals")))


def top_spreads(pair: DataFrame, major: float = 10.0, k: int = 10) -> DataFrame:
    """The ``k`` largest gaps above ``major``, ties broken by the earlier start."""
    order = [F.col("price_diff").desc(), F.col(START).asc()]
    top = pair.where(F.col("price_diff") > F.lit(float(major))).orderBy(*order).limit(k)
    # The window ranks at most k rows left by the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      START, "price_a", "price_b", "price_diff")


def decoupling_by_hour(pair: DataFrame, major: float = 10.0,
                       keys: Sequence[str] = (), spine: DataFrame | None = None) -> DataFrame:
    """For every hour 0..23 the decoupled count, all pair rows and the share.

    ``spine`` lists the key combinations that must appear (the linked pairs);
    without keys a single 24-hour spine is used.  Hours without rows show 0
    and a null share.
    """
    counts = (pair.withColumn("hour", hour_of(START))
              .groupBy(*keys, "hour")
              .agg(F.count_if(F.col("price_diff") > F.lit(float(major))).alias("_dec"),
                   F.count(F.lit(1)).alias("_n")))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    base = (spine.select(*keys, hours) if keys else
            pair.sparkSession.range(1).select(hours))
    joined = base.join(counts, [*keys, "hour"], "left")
    dec = F.coalesce(F.col("_dec"), F.lit(0)).alias("decoupled")
    n = F.coalesce(F.col("_n"), F.lit(0)).alias("intervals")
    return joined.select(*keys, "hour", dec, n,
                         percent(F.col("_dec"), F.col("_n")).alias("pct"))


def decoupling_top_days(pair: DataFrame, major: float = 10.0, k: int = 10) -> DataFrame:
    """The ``k`` dates with most decoupled intervals; dates with none are absent."""
    order = [F.col("decoupled").desc(), F.col("date").asc()]
    top = (pair.where(F.col("price_diff") > F.lit(float(major)))
           .groupBy(date_of(START).alias("date"))
           .agg(F.count(F.lit(1)).alias("decoupled"))
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "date", "decoupled")


def decoupling_day_coverage(pair: DataFrame, major: float = 10.0) -> DataFrame:
    """Distinct dates with a decoupled pair row, and distinct dates overall."""
    d = date_of(START)
    return pair.agg(
        F.countDistinct(F.when(F.col("price_diff") > F.lit(float(major)), d))
        .alias("affected_dates"),
        F.countDistinct(d).alias("total_dates"))


def decoupling_by_daytype(pair: DataFrame, major: float = 10.0,
                          keys: Sequence[str] = ()) -> DataFrame:
    """Decoupled and total pair rows and the share, for weekdays and weekends."""
    return (pair.groupBy(*keys, day_type(START).alias("day_type"))
            .agg(F.count_if(F.col("price_diff") > F.lit(float(major)))
                 .alias("decoupled_intervals"),
                 F.count(F.lit(1)).alias("total_intervals"))
            .withColumn("pct_decoupled",
                        percent("decoupled_intervals", "total_intervals")))


def link_daily_decoupling(pair: DataFrame, major: float = 10.0) -> DataFrame:
    """Per linked pair and date: pair rows, decoupled rows and the largest gap."""
    return (pair.groupBy(*PAIR_KEYS, date_of(START).alias("date"))
            .agg(F.count(F.lit(1)).alias("intervals"),
                 F.count_if(F.col("price_diff") > F.lit(float(major))).alias("decoupled"),
                 F.max("price_diff").alias("max_diff")))


def link_spread_tiers(pair: DataFrame, pairs: DataFrame, minor: float = 0.5,
                      major: float = 10.0) -> DataFrame:
    """:func:`spread_tiers` per linked pair; a pair without rows shows zeros."""
    tiers = spread_tiers(pair, minor, major, PAIR_KEYS)
    joined = pairs.join(tiers, list(PAIR_KEYS), "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return joined.select(*PAIR_KEYS, zero("total_intervals"), zero("minor_intervals"),
                         zero("major_intervals"), "minor_pct", "major_pct")


def hourly_spread_profile(pair: DataFrame) -> DataFrame:
    """Pair rows and mean absolute gap per hour of day."""
    return (pair.groupBy(hour_of(START).alias("hour"))
            .agg(F.count(F.lit(1)).alias("intervals"),
                 F.avg("price_diff").alias("mean_diff")))


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def decoupling_episodes(pair: DataFrame, major: float = 10.0, step_minutes: int = 15,
                        keys: Sequence[str] = ()) -> DataFrame:
    """Maximal runs of decoupled rows whose starts form an unbroken sequence.

    Gaps and islands without a global sort: a row's lattice index minus its
    rank among decoupled rows is constant along a run.  The rank is split in
    two levels -- a window within each day, plus a running count over one row
    per day -- so no window partition grows beyond one day of rows.
    Starts off the ``step_minutes`` lattice form their own residue classes.
    """
    minute = F.timestamp_diff("MINUTE", _epoch(), F.col(START))
    dec = (pair.where(F.col("price_diff") > F.lit(float(major)))
           .select(*keys, START, "price_diff",
                   F.floor(minute / step_minutes).alias("_idx"),
                   F.pmod(minute, F.lit(step_minutes)).alias("_res"),
                   date_of(START).alias("_day")))
    cls = [*keys, "_res"]
    in_day = Window.partitionBy(*cls, "_day").orderBy("_idx")
    ranked = dec.withColumn("_rn", F.row_number().over(in_day))
    per_day = dec.groupBy(*cls, "_day").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*cls).orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_day.select(*cls, "_day",
                             F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    islands = (ranked.join(offsets, [*cls, "_day"])
               .withColumn("_island", F.col("_idx") - (F.col("_rn") + F.col("_off"))))
    return (islands.groupBy(*cls, "_island")
            .agg(F.min(START).alias("episode_start"),
                 F.max(START).alias("_last"),
                 F.count(F.lit(1)).alias("intervals"),
                 F.max("price_diff").alias("max_diff"),
                 F.avg("price_diff").alias("mean_diff"))
            .select(*keys, "episode_start",
                    F.timestamp_add("MINUTE", F.lit(step_minutes), F.col("_last"))
                    .alias("episode_end"),
                    "intervals", "max_diff", "mean_diff"))


def link_price_correlation(pair: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per linked pair: starts where both zones are priced and the Pearson
    correlation of their prices there (null below two such starts or when a
    side never varies).  Ranks interconnections by how tightly they couple."""
    both = pair.where(F.col("price_a").isNotNull() & F.col("price_b").isNotNull())
    # Built from covariance and deviations: a constant side has deviation 0,
    # and try_divide turns that into a null correlation.
    stats = both.groupBy(*PAIR_KEYS).agg(
        F.count(F.lit(1)).alias("shared_intervals"),
        F.try_divide(F.covar_samp("price_a", "price_b"),
                     F.stddev_samp("price_a") * F.stddev_samp("price_b")).alias("_r"))
    r = F.col("_r")
    return (pairs.join(stats, list(PAIR_KEYS), "left")
            .select(*PAIR_KEYS, F.coalesce(F.col("shared_intervals"), F.lit(0))
                    .alias("shared_intervals"), r.alias("price_correlation")))
