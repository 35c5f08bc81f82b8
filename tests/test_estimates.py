"""Estimated prices and congestion chances: plain means, errors, and what they may learn from."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from spotgrid.operators.forecast import congestion_forecast
from spotgrid.operators.gaps import gap_free_history
from spotgrid.operators.quarters import quarter_hour_history
from spotgrid.sources import tables


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def stored(request, spark):
    """Prices and links."""
    folder = request.getfixturevalue(request.param)
    return tables.price_history(spark, folder), tables.zone_links(spark, folder)


def altered(prices, where):
    """Made-up prices where the condition holds, to see what they influence."""
    return prices.withColumn("price_eur_mwh", F.when(where, F.lit(500.25) - F.minute("period_start")).otherwise(F.col("price_eur_mwh")))


def test_gap_free_history(stored):
    prices, links = stored
    rows = {(r.bidding_zone, r.period_start): r for r in gap_free_history(prices, links).collect()}
    actual = {(r.bidding_zone, r.period_start): r.price_eur_mwh for r in quarter_hour_history(prices).collect()}
    by_hour, span = defaultdict(lambda: defaultdict(list)), defaultdict(list)
    for (zone, start), price in actual.items():
        span[zone].append(start)
        if price is not None:
            by_hour[zone, start.hour][start.date()].append(price)
    steps = {z: (max(s) - min(s)) // timedelta(minutes=15) + 1 for z, s in span.items()}
    assert len(rows) == sum(steps.values()) and actual.keys() <= rows.keys()

    totals = {k: (sum(map(sum, days.values())), sum(map(len, days.values()))) for k, days in by_hour.items()}
    errors = []
    for (zone, start), r in rows.items():
        own = by_hour[zone, start.hour].get(start.date(), [])
        total, count = totals.get((zone, start.hour), (0, 0))
        profile = (total - sum(own)) / (count - len(own)) if count > len(own) else None
        assert r.profile == (None if profile is None else pytest.approx(profile, abs=1e-5))
        assert (r.estimate is None) == (profile is None) and r.actual == actual.get((zone, start))
        assert r.price_eur_mwh == (r.estimate if r.actual is None else r.actual)
        if r.actual is not None and profile is not None:
            errors.append((abs(r.estimate - r.actual), abs(profile - r.actual)))
    assert sum(e for e, _ in errors) < sum(p for _, p in errors)


def test_an_estimate_ignores_its_own_zone_and_date(stored):
    prices, links = stored
    day = prices.agg(F.max(F.to_date("period_start"))).first()[0] - timedelta(days=2)
    own = (F.col("bidding_zone") == "LUMA") & (F.to_date("period_start") == F.lit(day))
    before, after = ({r.period_start: r.estimate for r in gap_free_history(p, links).where(own).collect()}
                     for p in (prices, altered(prices, own)))
    assert before and before == after


def test_congestion_forecast(stored):
    prices, links = stored
    latest = F.to_date("period_start") == F.lit(quarter_hour_history(prices).agg(F.max(F.to_date("period_start"))).first()[0])
    rows = congestion_forecast(prices, links).collect()
    assert rows and len({(r.zone_lo, r.zone_hi, r.period_start) for r in rows}) == len(rows)
    assert all(0 <= r.chance <= 1 for r in rows)
    known = [r for r in rows if r.base_rate is not None]
    assert sum((r.chance - r.decoupled) ** 2 for r in known) < sum((r.base_rate - r.decoupled) ** 2 for r in known)

    chances = {r[:3]: r.chance for r in rows}
    changed = congestion_forecast(altered(prices, latest), links.unionByName(links)).collect()
    assert all(r.chance == chances.get(r[:3], r.chance) for r in changed) and chances.keys() <= {r[:3] for r in changed}


def test_no_prices(stored):
    prices, links = stored
    assert gap_free_history(prices.limit(0), links).count() == congestion_forecast(prices.limit(0), links).count() == 0
