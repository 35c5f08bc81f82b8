"""Operators whose groups can grow large: long chains, many late landings, many prices."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from statistics import median

import pytest

from spotgrid.operators import coupling, quantiles

NOON = datetime(2026, 3, 1, 12)


@pytest.mark.parametrize("shuffled", [False, True])
def test_a_chain_of_a_thousand_zones_takes_few_rounds(spark, monkeypatch, shuffled):
    zones = [f"Z{k:04}" for k in range(1000)]
    chain = random.Random(1).sample(zones, len(zones)) if shuffled else zones
    prices = spark.createDataFrame([(z, NOON, 50.0) for z in [*chain, "alone"]],
                                   "bidding_zone string, period_start timestamp_ntz, price_eur_mwh double")
    links = spark.createDataFrame(list(zip(chain, chain[1:])), "zone_a string, zone_b string")
    written = []
    monkeypatch.setattr(coupling, "materialize", lambda df, path, write=coupling.materialize: written.append(path) or write(df, path))
    found = {tuple(row) for row in coupling.coupling_components(prices, links).collect()}
    assert found == {(z, NOON, "Z0000", 1000) for z in zones} | {("alone", NOON, "alone", 1)}
    assert len(written) < 20


def test_median_of_groups_of_any_shape(spark):
    chance = random.Random(3)
    groups = {"wide": [chance.gauss(0, 300) for _ in range(2001)], "within a euro": [chance.random() for _ in range(500)],
              "two": [-1e300, 7.0], "one": [float("inf")], "equal": [0.1] * 9, "halves": [1.0] * 5 + [900.0] * 5}
    rows = [(name, value) for name, values in groups.items() for value in [*values, None]] + [("none", None)]
    found = quantiles.exact_median(spark.createDataFrame(rows, "name string, value double").repartition(7), ["name"], "value")
    assert dict(map(tuple, found.collect())) == {name: median(values) for name, values in groups.items()}
