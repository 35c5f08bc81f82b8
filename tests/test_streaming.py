"""Streaming jobs over several micro-batches and restarts equal the batch result."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from spotgrid.operators import decoupling as dc
from spotgrid.operators import profiles as pf
from spotgrid.plans import market
from spotgrid.sources import tables
from spotgrid.streaming import analytics
from tests import brute_force as bf
from tests.compare import assert_same_rows
from tests.test_document_edges import doc, period


def _split(table_path: str, parts: int, sort_by: str | None = None, shuffle: bool = False):
    """Write a table as ``parts`` files in a scratch folder; return their paths."""
    t = pq.read_table(table_path)
    if sort_by:
        t = t.sort_by(sort_by)
    if shuffle:
        import numpy as np
        t = t.take(np.random.default_rng(7).permutation(t.num_rows))
    out = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    step = math.ceil(t.num_rows / parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


def _land(files, landing):
    for f in files:
        shutil.copy(f, landing)
        # distinct modification times keep the landing order
        os.utime(os.path.join(landing, os.path.basename(f)), None)


@pytest.fixture(scope="module")
def history_parts(sf001):
    return _split(tables.table_path(sf001, "price_history"), 5, shuffle=True)


def _paths():
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    return landing, analytics.StreamPaths(landing, f"{work}/ck", f"{work}/result")


def _restarting(spark, job, files, **kw):
    landing, paths = _paths()
    _land(files[:2], landing)
    job(spark, paths, max_files=1, **kw)
    _land(files[2:], landing)
    return job(spark, paths, max_files=1, **kw)


def test_streaming_hourly_profile(spark, sf001, history_parts):
    got = _restarting(spark, analytics.streaming_hourly_profile, history_parts)
    assert_same_rows(got.select("bidding_zone", "hour", "mean_price"),
                     pf.hourly_profile(tables.price_history(spark, sf001)))


def test_streaming_daily_volatility(spark, sf001, history_parts):
    got = _restarting(spark, analytics.streaming_daily_volatility, history_parts)
    want = pf.daily_volatility(tables.price_history(spark, sf001)).drop("day_std")
    assert_same_rows(got, want)


def test_streaming_spread_tiers(spark, sf001, history_parts):
    got = _restarting(spark, analytics.streaming_spread_tiers, history_parts,
                      zone_a="LUMA", zone_b="ORSA")
    want = market.spread_tiers(spark, sf001)
    assert_same_rows(got, want)


def test_streaming_document_audit(spark, odd):
    files = _split(tables.table_path(odd, "price_documents"), 4, sort_by="landed_at")
    got = _restarting(spark, analytics.streaming_document_audit, files)
    ver = bf.verdicts(odd)
    want = {}
    for d, v, periods in ver.values():
        key = (d["bidding_zone"], v)
        n, slots, last = want.get(key, (0, None, None))
        s = sum(b["n"] for b in periods) if v == "ok" else None
        slots = s if slots is None else (slots if s is None else slots + s)
        last = d["landed_at"] if last is None else max(last, d["landed_at"])
        want[key] = (n + 1, slots, last)
    rows = {(r.bidding_zone, r.verdict): (r.documents, r.slots, r.last_landed)
            for r in got.collect()}
    assert rows == want


def _hour(price):
    return doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z", "PT60M", [(1, price)]))


def _runs(spark, statuses):
    at = dt.datetime(2024, 1, 1)
    rows = [(run, "daily", at.date(), 7, 1, at, at, status) for run, status in statuses.items()]
    return lambda: spark.createDataFrame(rows, tables.FETCH_RUNS)


def _prices(job):
    return [r.price_eur_mwh for r in job.history().collect()]
