"""Market analyses over the stored price history.

The coupled pair analysed by default is ``LUMA`` / ``ORSA``; every job takes
the zones and thresholds as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid.operators import clipping, coupling, coverage, decoupling as dc, forecast, gaps, profiles as pf, quantiles, quarters
from spotgrid.session import materialize, new_work_dir
from spotgrid.sources import tables

ZONE_A, ZONE_B = "LUMA", "ORSA"
MINOR, MAJOR = 0.5, 10.0


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.price_history(spark, tables_dir)


def calendar_features(spark, tables_dir):
    return pf.calendar_features(_history(spark, tables_dir))


def dataset_summary(spark, tables_dir):
    return pf.dataset_summary(_history(spark, tables_dir))


def hourly_profile(spark, tables_dir):
    return pf.hourly_profile(_history(spark, tables_dir))


def hourly_profile_wide(spark, tables_dir, zone_a=ZONE_A, zone_b=ZONE_B):
    return pf.hourly_profile_wide(_history(spark, tables_dir), zone_a, zone_b)


def extreme_hours(spark, tables_dir, zone=ZONE_A):
    return pf.extreme_hours(_history(spark, tables_dir), zone)


def extreme_hours_all_zones(spark, tables_dir):
    return pf.extreme_hours_all_zones(_history(spark, tables_dir))


def daytype_stats(spark, tables_dir):
    return pf.daytype_stats(_history(spark, tables_dir))


def weekend_delta(spark, tables_dir, zone=ZONE_A):
    return pf.weekend_delta(_history(spark, tables_dir), zone)


def weekend_delta_all_zones(spark, tables_dir):
    return pf.weekend_delta_all_zones(_history(spark, tables_dir))


def daytype_hourly_profile(spark, tables_dir, zone=ZONE_A):
    return pf.daytype_hourly_profile(_history(spark, tables_dir), zone)


def daytype_hourly_profile_all_zones(spark, tables_dir):
    return pf.daytype_hourly_profile_all_zones(_history(spark, tables_dir))


def daily_average(spark, tables_dir):
    return pf.daily_average(_history(spark, tables_dir))


def daily_average_wide(spark, tables_dir, zone_a=ZONE_A, zone_b=ZONE_B):
    return pf.daily_average_wide(_history(spark, tables_dir), zone_a, zone_b)


def trend_change(spark, tables_dir, zone=ZONE_A, days=7):
    return pf.trend_change(_history(spark, tables_dir), zone, days)


def trend_change_all_zones(spark, tables_dir, days=7):
    return pf.trend_change_all_zones(_history(spark, tables_dir), days)


def daily_volatility(spark, tables_dir):
    return pf.daily_volatility(_history(spark, tables_dir))


def zone_daily_summary(spark, tables_dir):
    return pf.zone_daily_summary(_history(spark, tables_dir))


def top_volatile_days(spark, tables_dir, zone=ZONE_A, k=10):
    return pf.top_volatile_days(_history(spark, tables_dir), zone, k)


def top_volatile_days_per_zone(spark, tables_dir, k=10):
    return pf.top_volatile_days_per_zone(_history(spark, tables_dir), k)


def zone_zscore(spark, tables_dir):
    return pf.zone_zscore(_history(spark, tables_dir))


def price_outliers(spark, tables_dir, threshold=3.0):
    return pf.price_outliers(_history(spark, tables_dir), threshold)


def negative_price_days(spark, tables_dir):
    return pf.negative_price_days(_history(spark, tables_dir))


def negative_price_hours(spark, tables_dir):
    return pf.negative_price_hours(_history(spark, tables_dir))


def hourly_profile_by_region(spark, tables_dir):
    return pf.hourly_profile_by_region(_history(spark, tables_dir),
                                       tables.market_zones(spark, tables_dir))


def zone_quality_summary(spark, tables_dir):
    return pf.zone_quality_summary(_history(spark, tables_dir),
                                   tables.market_zones(spark, tables_dir))


def approx_price_quantiles(spark, tables_dir):
    return quantiles.approx_price_quantiles(_history(spark, tables_dir))


def approx_daytype_median(spark, tables_dir):
    return quantiles.approx_daytype_median(_history(spark, tables_dir))


def history_gaps(spark, tables_dir):
    return coverage.history_gaps(_history(spark, tables_dir))


def overlapping_intervals(spark, tables_dir):
    return coverage.overlapping_intervals(_history(spark, tables_dir))


def iterative_outlier_clipping(spark, tables_dir, k=3.0):
    return clipping.iterative_outlier_clipping(_history(spark, tables_dir), k)


# --- two-zone decoupling -------------------------------------------------

def _pair(spark, tables_dir, zone_a, zone_b):
    return dc.zone_spread(_history(spark, tables_dir), zone_a, zone_b)


def zone_spread(spark, tables_dir, zone_a=ZONE_A, zone_b=ZONE_B):
    return _pair(spark, tables_dir, zone_a, zone_b)


def spread_tiers(spark, tables_dir, zone_a=ZONE_A, zone_b=ZONE_B, minor=MINOR, major=MAJOR):
    return dc.spread_tiers(_pair(spark, tables_dir, zone_a, zone_b), minor, major)


def top_spreads(spark, tables_dir, zone_a=ZONE_A, zone_b=ZONE_B, major=MAJOR, k=10):
    return dc.top_spreads(_pair(spark, tables_dir, zone_a, zone_b), major, k)


def decoupling_by_hour(spark, tables_dir, zone_a=ZONE_A, zone_b=ZONE_B, major=MAJOR):
    return dc.decoupling_by_hour(_pair(spark, tables_dir, zone_a, zone_b), major)


def decoupling_top_days(spark, tables_dir, zone_a=ZONE_A, zone_b=ZONE_B, major=MAJOR, k=10):
    return dc.decoupling_top_days(_pair(spark, tables_dir, zone_a, zone_b), major, k)


def decoupling_day_coverage(spark, tables_dir, zone_a=ZONE_A, zone_b=ZONE_B, major=MAJOR):
    return dc.decoupling_day_coverage(_pair(spark, tables_dir, zone_a, zone_b), major)


def decoupling_by_daytype(spark, tables_dir, zone_a=ZONE_A, zone_b=ZONE_B, major=MAJOR):
    return dc.decoupling_by_daytype(_pair(spark, tables_dir, zone_a, zone_b), major)


def hourly_spread_profile(spark, tables_dir, zone_a=ZONE_A, zone_b=ZONE_B):
    return dc.hourly_spread_profile(_pair(spark, tables_dir, zone_a, zone_b))


def decoupling_episodes(spark, tables_dir, zone_a=ZONE_A, zone_b=ZONE_B, major=MAJOR):
    return dc.decoupling_episodes(_pair(spark, tables_dir, zone_a, zone_b), major)


# --- every linked pair ---------------------------------------------------

def _links(spark, tables_dir):
    pairs = dc.link_pairs(tables.zone_links(spark, tables_dir))
    return pairs, dc.link_spread(_history(spark, tables_dir), pairs)


def link_spread_tiers(spark, tables_dir, minor=MINOR, major=MAJOR):
    pairs, rows = _links(spark, tables_dir)
    return dc.link_spread_tiers(rows, pairs, minor, major)


def link_decoupling_by_hour(spark, tables_dir, major=MAJOR):
    pairs, rows = _links(spark, tables_dir)
    return dc.decoupling_by_hour(rows, major, keys=dc.PAIR_KEYS, spine=pairs)


def link_decoupling_by_daytype(spark, tables_dir, major=MAJOR):
    _, rows = _links(spark, tables_dir)
    return dc.decoupling_by_daytype(rows, major, keys=dc.PAIR_KEYS)


def link_price_correlation(spark, tables_dir):
    pairs, rows = _links(spark, tables_dir)
    return dc.link_price_correlation(rows, pairs)


def link_daily_decoupling(spark, tables_dir, major=MAJOR):
    _, rows = _links(spark, tables_dir)
    return dc.link_daily_decoupling(rows, major)


def coupling_components(spark, tables_dir, tolerance=MINOR):
    return coupling.coupling_components(_history(spark, tables_dir),
                                        tables.zone_links(spark, tables_dir), tolerance)


def analysis_results(prices: DataFrame, zone_a: str = ZONE_A, zone_b: str = ZONE_B,
                     minor: float = MINOR, major: float = MAJOR) -> dict[str, DataFrame]:
    """Every market analysis over one scan of the history, by name.

    The scan's columns and the aligned pair are written once and read by all results,
    each of which stays a lazy DataFrame.
    """
    folder = new_work_dir(prices.sparkSession, "analyses")
    base = materialize(prices.select("bidding_zone", "period_start", "period_end", "price_eur_mwh"), f"{folder}/prices")
    pair = materialize(dc.zone_spread(base, zone_a, zone_b), f"{folder}/pair")
    return {
        "dataset_summary": pf.dataset_summary(base),
        "hourly_profile": pf.hourly_profile(base),
        "hourly_profile_wide": pf.hourly_profile_wide(base, zone_a, zone_b),
        "extreme_hours": pf.extreme_hours(base, zone_a),
        "zone_spread": pair,
        "spread_tiers": dc.spread_tiers(pair, minor, major),
        "top_spreads": dc.top_spreads(pair, major),
        "decoupling_by_hour": dc.decoupling_by_hour(pair, major),
        "decoupling_top_days": dc.decoupling_top_days(pair, major),
        "decoupling_day_coverage": dc.decoupling_day_coverage(pair, major),
        "decoupling_by_daytype": dc.decoupling_by_daytype(pair, major),
        "daytype_stats": pf.daytype_stats(base),
        "weekend_delta": pf.weekend_delta(base, zone_a),
        "daytype_hourly_profile": pf.daytype_hourly_profile(base, zone_a),
        "daily_average": pf.daily_average(base),
        "daily_average_wide": pf.daily_average_wide(base, zone_a, zone_b),
        "trend_change": pf.trend_change(base, zone_a),
        "daily_volatility": pf.daily_volatility(base),
        "top_volatile_days": pf.top_volatile_days(base, zone_a),
        "price_outliers": pf.price_outliers(base),
    }


def analysis_report(spark, tables_dir, zone_a=ZONE_A, zone_b=ZONE_B):
    """All analyses as one table: the analysis name and each result row as JSON."""
    results = analysis_results(_history(spark, tables_dir), zone_a, zone_b)
    parts = [df.select(F.lit(name).alias("analysis"),
                       F.to_json(F.struct(*df.columns)).alias("result"))
             for name, df in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_forecast(spark, tables_dir):
    """The latest stored day's prices, forecast from the days before it, beside the actual ones."""
    return forecast.price_forecast(_history(spark, tables_dir))


def quarter_hour_history(spark, tables_dir):
    """Every stored price on the quarter-hour grid, hourly prices repeated."""
    return quarters.quarter_hour_history(tables.price_history(spark, tables_dir))


def link_congestion_value(spark, tables_dir):
    """What each link's full capacity would have earned on the price gap, by month."""
    return quarters.link_congestion_value(tables.price_history(spark, tables_dir), tables.zone_links(spark, tables_dir))


def congestion_forecast(spark, tables_dir):
    """How likely each linked pair's prices are to decouple in the quarters of the latest day."""
    return forecast.congestion_forecast(tables.price_history(spark, tables_dir), tables.zone_links(spark, tables_dir))


def gap_free_history(spark, tables_dir):
    """Every zone's quarter-hour prices without gaps, missing ones estimated."""
    return gaps.gap_free_history(tables.price_history(spark, tables_dir), tables.zone_links(spark, tables_dir))
