"""Remaining jobs against plain-Python statements of their rules."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime

import pytest

from spotgrid.plans import ingest, market
from spotgrid.sources import tables
from tests import brute_force as bf

FOLDERS = ["sf001", "odd"]


def _f(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


@pytest.fixture(scope="module", params=FOLDERS)
def tables_dir(request):
    return request.getfixturevalue(request.param)


def _applicable_slots(tables_dir):
    ver = bf.verdicts(tables_dir)
    pub = bf.publishable(tables_dir, ver)
    ok_runs = {rid for rid, (_, _, _, ok) in pub.items() if ok}
    return [s for d, v, periods in ver.values() if v == "ok" and d["run_id"] in ok_runs
            for s in bf.slots_of(d, periods)]


def test_late_documents(spark, tables_dir):
    docs = bf.distinct_docs(tables_dir)
    by_zone = defaultdict(list)
    for d in docs:
        by_zone[d["bidding_zone"]].append(d)
    want = {}
    for zone, ds in by_zone.items():
        for d in ds:
            n = sum(1 for e in ds if e["doc_seq"] > d["doc_seq"] and e["landed_at"] < d["landed_at"])
            if n:
                want[d["doc_seq"]] = n
    got = {r.doc_seq: r.overtaken_by for r in ingest.late_documents(spark, tables_dir).collect()}
    assert got == want


def test_revision_conflicts(spark, tables_dir):
    groups = defaultdict(list)
    for s in _applicable_slots(tables_dir):
        groups[(s["bidding_zone"], s["period_start"])].append(s)
    want = {}
    for key, ss in groups.items():
        if len(ss) < 2:
            continue
        order = lambda s: (s["doc_seq"], s["series_idx"], s["period_idx"])
        first, last = min(ss, key=order)["price_eur_mwh"], max(ss, key=order)["price_eur_mwh"]
        want[key] = (len(ss), len({s["doc_seq"] for s in ss}), first, last, first != last)
    got = {(r.bidding_zone, r.period_start): (r.revisions, r.documents, _f(r.first_price),
                                              _f(r.last_price), r.price_changed)
           for r in ingest.revision_conflicts(spark, tables_dir).collect()}
    assert got == want


def _change_log(tables_dir):
    hist = {(h["bidding_zone"], h["period_start"]): _f(h["price_eur_mwh"])
            for h in bf.load(tables_dir, "price_history")}
    out = {}
    for key, s in bf.winners(tables_dir).items():
        new = s["price_eur_mwh"]
        if key not in hist:
            out[key] = ("insert", None, new)
        elif hist[key] == new:
            out[key] = ("unchanged", hist[key], new)
        else:
            out[key] = ("update", hist[key], new)
    return out


def test_upsert_change_log(spark, tables_dir):
    got = {(r.bidding_zone, r.period_start): (r.change, _f(r.old_price), _f(r.new_price))
           for r in ingest.upsert_change_log(spark, tables_dir).collect()}
    assert got == _change_log(tables_dir)


def test_revision_impact_daily(spark, tables_dir):
    want = defaultdict(lambda: [0, 0, 0, 0.0])
    for (zone, start), (change, old, new) in _change_log(tables_dir).items():
        w = want[(zone, start.date())]
        w[["insert", "update", "unchanged"].index(change)] += 1
        if change == "update" and old is not None and new is not None:
            w[3] += abs(new - old)
    got = {(r.bidding_zone, r.date): [r.inserts, r.updates, r.unchanged, r.abs_change_sum]
           for r in ingest.revision_impact_daily(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][:3] == want[k][:3]
        assert math.isclose(got[k][3], want[k][3], rel_tol=1e-9, abs_tol=1e-9)


def test_ingest_audit(spark, tables_dir):
    ver = bf.verdicts(tables_dir)
    pub = bf.publishable(tables_dir, ver)
    want = {}
    for d, v, periods in ver.values():
        if not pub[d["run_id"]][3] or d["http_status"] != 200:
            continue
        key = (d["run_id"], d["bidding_zone"])
        parsed, starts = want.get(key, (0, set()))
        slots = bf.slots_of(d, periods) if v == "ok" else []
        want[key] = (parsed + len(slots), starts | {s["period_start"] for s in slots})
    want = {k: (p, p - len(s), len(s), p == 0) for k, (p, s) in want.items()}
    got = {(r.run_id, r.bidding_zone): (r.rows_parsed, r.duplicates_removed, r.rows_saved, r.empty)
           for r in ingest.ingest_audit(spark, tables_dir).collect()}
    assert got == want


def test_history_as_of(spark, tables_dir):
    cutoff = ingest.AS_OF
    docs = bf.distinct_docs(tables_dir)
    last_fetch = defaultdict(lambda: datetime.min)
    for d in docs:
        last_fetch[d["run_id"]] = max(last_fetch[d["run_id"]], d["fetched_at"])
    complete = {rid for rid, t in last_fetch.items() if t <= cutoff}
    batch = bf.winners(tables_dir, run_ids=complete, doc_filter=lambda d: d["fetched_at"] <= cutoff)
    want = sorted((h["bidding_zone"], h["period_start"], h["period_end"], _f(h["price_eur_mwh"]))
                  for h in bf.merged(tables_dir, batch).values())
    got = sorted((r.bidding_zone, r.period_start, r.period_end, _f(r.price_eur_mwh))
                 for r in ingest.history_as_of(spark, tables_dir).collect())
    assert got == want


def test_period_blocks_points_and_grid(spark, tables_dir):
    ver = bf.verdicts(tables_dir)
    blocks, points, grid = set(), set(), set()
    for d, v, periods in ver.values():
        if v != "ok":
            continue
        for b in periods:
            own = (d["doc_seq"], b["series_idx"], b["period_idx"])
            blocks.add((*own, b["start"], b["end"], b["m"], b["n"], len(b["points"])))
            points |= {(*own, b["start"], b["end"], b["m"], *p) for p in b["points"] or [(None, None, None)]}
        grid |= {(s["doc_seq"], s["series_idx"], s["period_idx"], s["position"], s["period_start"], s["period_end"])
                 for s in bf.slots_of(d, periods)}
    for job, columns, want in (
            (ingest.period_blocks, "block_start block_end resolution_minutes slot_count point_count", blocks),
            (ingest.parse_points, "block_start block_end resolution_minutes point_idx position price_eur_mwh", points),
            (ingest.expand_grid, "position period_start period_end", grid)):
        rows = job(spark, tables_dir).select("doc_seq", "series_idx", "period_idx", *columns.split()).collect()
        assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_coupling_components(spark, tables_dir):
    hist = bf.load(tables_dir, "price_history")
    links = bf.load(tables_dir, "zone_links")
    pairs = {tuple(sorted((l["zone_a"], l["zone_b"]))) for l in links if l["zone_a"] != l["zone_b"]}
    by_start = defaultdict(dict)
    for h in hist:
        p = _f(h["price_eur_mwh"])
        if p is not None:
            by_start[h["period_start"]][h["bidding_zone"]] = p
    want = {}
    for start, prices in by_start.items():
        parent = {z: z for z in prices}

        def find(z):
            while parent[z] != z:
                parent[z] = parent[parent[z]]
                z = parent[z]
            return z
        for a, b in pairs:
            if a in prices and b in prices and abs(prices[a] - prices[b]) <= 0.5:
                parent[find(a)] = find(b)
        comps = defaultdict(list)
        for z in prices:
            comps[find(z)].append(z)
        for members in comps.values():
            for z in members:
                want[(z, start)] = (min(members), len(members))
    got = {(r.bidding_zone, r.period_start): (r.component, r.component_size)
           for r in market.coupling_components(spark, tables_dir).collect()}
    assert got == want


def test_iterative_outlier_clipping(spark, tables_dir):
    import statistics
    by_zone = defaultdict(list)
    for h in bf.load(tables_dir, "price_history"):
        p = _f(h["price_eur_mwh"])
        if p is not None:
            by_zone[h["bidding_zone"]].append(p)
    want = {}
    for zone, vals in by_zone.items():
        passes = removed = 0
        while len(vals) >= 2:
            m, s = statistics.fmean(vals), statistics.stdev(vals)
            if s == 0:
                break
            kept = [v for v in vals if abs(v - m) <= 3 * s]
            if len(kept) == len(vals):
                break
            passes += 1
            removed += len(vals) - len(kept)
            vals = kept
        want[zone] = (passes, removed, statistics.fmean(vals),
                      statistics.stdev(vals) if len(vals) >= 2 else None)
    got = {r.bidding_zone: (r.passes, r.removed, r.final_mean, r.final_std)
           for r in market.iterative_outlier_clipping(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for z, (p, r, m, s) in want.items():
        gp, gr, gm, gs = got[z]
        assert (gp, gr) == (p, r), z
        assert math.isclose(gm, m, rel_tol=1e-9)
        assert (gs is None and s is None) or math.isclose(gs, s, rel_tol=1e-7)


def _ranked(values):
    return sorted(values)


def _rank_ok(values, v, q, n):
    """Some occurrence of v has an ascending rank within 1% of ceil(q * n)."""
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= tol for r in ranks)


def test_approx_price_quantiles(spark, tables_dir):
    by_zone = defaultdict(list)
    for h in bf.load(tables_dir, "price_history"):
        p = _f(h["price_eur_mwh"])
        if p is not None:
            by_zone[h["bidding_zone"]].append(p)
    rows = market.approx_price_quantiles(spark, tables_dir).collect()
    assert {r.bidding_zone for r in rows} == set(by_zone)
    for r in rows:
        vals = _ranked(by_zone[r.bidding_zone])
        assert r.n == len(vals)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(vals, v, q, len(vals)), (r.bidding_zone, q)


def test_approx_daytype_median(spark, tables_dir):
    groups = defaultdict(list)
    for h in bf.load(tables_dir, "price_history"):
        p = _f(h["price_eur_mwh"])
        if p is not None:
            groups[(h["bidding_zone"], h["period_start"].weekday() >= 5)].append(p)
    rows = market.approx_daytype_median(spark, tables_dir).collect()
    assert {(r.bidding_zone, r.is_weekend) for r in rows} == set(groups)
    for r in rows:
        vals = _ranked(groups[(r.bidding_zone, r.is_weekend)])
        assert r.n == len(vals) and _rank_ok(vals, r.median_price, 0.5, len(vals))


def test_approx_distinct_slots(spark, tables_dir):
    ver = bf.verdicts(tables_dir)
    exact = defaultdict(set)
    for d, v, periods in ver.values():
        if v == "ok":
            for s in bf.slots_of(d, periods):
                exact[s["bidding_zone"]].add(s["period_start"])
    got = {r.bidding_zone: r.distinct_slots
           for r in ingest.approx_distinct_slots(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for z, starts in exact.items():
        assert abs(got[z] - len(starts)) <= 0.05 * len(starts), z
