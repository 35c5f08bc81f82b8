"""The ingest chain against a plain-Python statement of its rules."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spotgrid.operators import forecast
from spotgrid.operators.documents import INVALID_VERDICTS
from spotgrid.plans import ingest, market
from spotgrid.sources import tables
from tests import brute_force as bf

FOLDERS = ["sf001", "odd"]


def _f(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, bf.verdicts(tables_dir)


def test_document_validation(spark, case):
    tables_dir, ver = case
    got = {r.doc_seq: (r.verdict, r.slot_count)
           for r in ingest.document_validation(spark, tables_dir).collect()}
    want = {seq: (v, sum(b["n"] for b in periods) if v == "ok" else None)
            for seq, (_, v, periods) in ver.items()}
    assert got == want


def test_forward_fill_slots(spark, case):
    tables_dir, ver = case
    got = sorted((r.doc_seq, r.series_idx, r.period_idx, r.position, r.period_start,
                  r.period_end, _f(r.price_eur_mwh))
                 for r in ingest.forward_fill_slots(spark, tables_dir).collect())
    want = sorted((s["doc_seq"], s["series_idx"], s["period_idx"], s["position"],
                   s["period_start"], s["period_end"], s["price_eur_mwh"])
                  for d, v, periods in ver.values() if v == "ok" for s in bf.slots_of(d, periods))
    assert got == want


def test_last_point_wins(spark, case):
    tables_dir, ver = case
    got = sorted((r.doc_seq, r.series_idx, r.period_idx, r.position, _f(r.price_eur_mwh), r.listed)
                 for r in ingest.last_point_wins(spark, tables_dir).collect())
    want = []
    for d, v, periods in ver.values():
        if v != "ok":
            continue
        for b in periods:
            last, listed = {}, {}
            for k, pos, price in b["points"]:
                last[pos] = price
                listed[pos] = listed.get(pos, 0) + 1
            want += [(d["doc_seq"], b["series_idx"], b["period_idx"], pos, last[pos], listed[pos])
                     for pos in last]
    assert got == sorted(want)


def test_publishable_runs(spark, case):
    tables_dir, ver = case
    got = {r.run_id: (r.zones_landed, r.invalid_documents, r.publishable)
           for r in ingest.publishable_runs(spark, tables_dir).collect()}
    want = {rid: (z, i, ok) for rid, (_, z, i, ok) in bf.publishable(tables_dir, ver).items()}
    assert got == want


def test_dedup_revisions(spark, case):
    tables_dir, _ = case
    got = sorted((r.bidding_zone, r.period_start, r.period_end, _f(r.price_eur_mwh), r.doc_seq)
                 for r in ingest.dedup_revisions(spark, tables_dir).collect())
    want = sorted((k[0], k[1], s["period_end"], s["price_eur_mwh"], s["doc_seq"])
                  for k, s in bf.winners(tables_dir).items())
    assert got == want


def _history_rows(df):
    return sorted((r.bidding_zone, r.period_start, r.period_end, _f(r.price_eur_mwh))
                  for r in df.collect())


def _expected(hist):
    return sorted((h["bidding_zone"], h["period_start"], h["period_end"], _f(h["price_eur_mwh"]))
                  for h in hist.values())


def test_backfill_ingest(spark, case):
    tables_dir, _ = case
    got = _history_rows(ingest.backfill_ingest(spark, tables_dir))
    want = _expected(bf.merged(tables_dir, bf.winners(tables_dir, kinds={"backfill"})))
    assert got == want


def test_upsert_prices_first_run(spark, case):
    tables_dir, ver = case
    pub = bf.publishable(tables_dir, ver)
    first = min(rid for rid, (_, _, _, ok) in pub.items() if ok)
    got = _history_rows(ingest.upsert_prices(spark, tables_dir))
    want = _expected(bf.merged(tables_dir, bf.winners(tables_dir, run_ids={first})))
    assert got == want


def test_repeated_backfill_changes_nothing(spark, sf0001, tmp_path):
    once, again = str(tmp_path / "once"), str(tmp_path / "again")
    first = ingest.backfill_ingest(spark, sf0001, work=once)
    assert _history_rows(ingest.backfill_ingest(spark, sf0001, first, again)) == _history_rows(first)
    ver = bf.verdicts(sf0001)
    invalid = {seq: v for seq, (_, v, _) in ver.items() if v in INVALID_VERDICTS}
    held = {r.doc_seq: r.verdict for r in spark.read.parquet(f"{once}/quarantine").collect()}
    assert held == invalid
    pub = bf.publishable(sf0001, ver)
    applied = {r.run_id for r in spark.read.parquet(f"{once}/runs").collect()}
    audit = spark.read.parquet(f"{once}/audit").collect()
    assert applied == {r.run_id for r in audit} and all(pub[r][3] for r in applied)
    assert all(r.rows_parsed == r.rows_saved + r.duplicates_removed for r in audit)


def test_each_run_date_continues_the_history_of_the_last(spark, case, tmp_path):
    tables_dir, ver = case
    days = defaultdict(set)
    for rid, (run, _, _, ok) in bf.publishable(tables_dir, ver).items():
        if ok:
            days[run["as_of"]].add(rid)
    hist = bf.merged(tables_dir, {})
    for day in sorted(days):
        for key, slot in bf.winners(tables_dir, run_ids=days[day]).items():
            hist.setdefault(key, dict(slot))["price_eur_mwh"] = slot["price_eur_mwh"]
    got = _history_rows(ingest.repeated_backfill(spark, tables_dir, str(tmp_path / "work"), repeats=2))
    assert got == _expected(hist)
    audits = spark.read.parquet(f"{tmp_path}/work/call-*/audit")
    assert {r.run_id for r in audits.collect()} == set().union(*days.values())


def test_price_versions(spark, case):
    tables_dir, ver = case
    pub, published = bf.publishable(tables_dir, ver), defaultdict(dict)
    for d, v, periods in ver.values():
        if v == "ok" and d["run_id"] in pub and pub[d["run_id"]][3]:
            for s in sorted(bf.slots_of(d, periods), key=lambda s: (s["series_idx"], s["period_idx"])):
                published[d["bidding_zone"], s["period_start"]][d["doc_seq"]] = (_f(s["price_eur_mwh"]), d["fetched_at"])
    stored = {key: [(_f(h["price_eur_mwh"]), None)] for key, h in bf.merged(tables_dir, {}).items()}
    want = {}
    for key in set(stored) | set(published):
        prices = stored.get(key, []) + [published[key][seq] for seq in sorted(published[key])]
        changes = [p for i, p in enumerate(prices) if i == 0 or p[0] != prices[i - 1][0]]
        for i, (price, known) in enumerate(changes):
            want[*key, i + 1] = (price, known, changes[i + 1][1] if i + 1 < len(changes) else None)
    got = {(r.bidding_zone, r.period_start, r.version): (_f(r.price_eur_mwh), r.known_from, r.known_to)
           for r in ingest.price_versions(spark, tables_dir).collect()}
    assert got == want
    last = {key[:2]: want[key][0] for key in sorted(want)}
    assert last == {key: _f(h["price_eur_mwh"]) for key, h in bf.merged(tables_dir, bf.winners(tables_dir)).items()}


ZONES = "bidding_zone string, domain_code string"


def _answers(bodies):
    """A fetch function with made-up answers ``{zone: (status, body)}``; a missing zone gets none."""
    def fetch(plan):
        found = [(r.bidding_zone, *bodies[r.bidding_zone]) for r in plan.collect() if r.bidding_zone in bodies]
        answers = plan.sparkSession.createDataFrame(found, "bidding_zone string, http_status int, xml string")
        now = F.localtimestamp()
        return plan.join(answers, "bidding_zone").select(
            F.monotonically_increasing_id().alias("doc_seq"), F.lit(7).cast("long").alias("run_id"), "bidding_zone", "domain_code",
            "window_start", "window_end", now.alias("fetched_at"), now.alias("landed_at"), "http_status", "xml")
    return fetch


def test_price_forecast_learns_only_from_earlier_days(spark, case):
    tables_dir, _ = case
    history = tables.price_history(spark, tables_dir)
    rows = market.price_forecast(spark, tables_dir).collect()
    stored = {k: _f(h["price_eur_mwh"]) for k, h in bf.merged(tables_dir, {}).items()}
    last = max(start.date() for _, start in stored)
    assert {(r.bidding_zone, r.period_start): (r.actual, r.week_earlier) for r in rows} == {
        (zone, start): (price, stored.get((zone, start - dt.timedelta(days=7))))
        for (zone, start), price in stored.items() if start.date() == last}
    known = {zone for (zone, start), price in stored.items() if start.date() < last and price is not None}
    assert all((r.forecast is not None and math.isfinite(r.forecast)) == (r.bidding_zone in known) for r in rows)
    both = [r for r in rows if None not in (r.actual, r.week_earlier, r.forecast)]
    assert both and sum(abs(r.forecast - r.actual) for r in both) <= sum(abs(r.week_earlier - r.actual) for r in both)
    other = history.withColumn("price_eur_mwh", F.when(F.to_date("period_start") < F.lit(last), F.col("price_eur_mwh")).otherwise(-1e6))
    changed = {(r.bidding_zone, r.period_start): r.forecast for r in forecast.price_forecast(other).collect()}
    assert changed == pytest.approx({(r.bidding_zone, r.period_start): r.forecast for r in rows})
    assert forecast.price_forecast(history.limit(0)).isEmpty()


def test_revision_latency(spark, case):
    tables_dir, ver = case
    pub = bf.publishable(tables_dir, ver)
    docs, prices = {}, {}
    for d, v, periods in ver.values():
        docs.setdefault(d["bidding_zone"], []).append(d)
        if v == "ok" and d["run_id"] in pub and pub[d["run_id"]][3]:
            for s in sorted(bf.slots_of(d, periods), key=lambda s: (s["series_idx"], s["period_idx"])):
                prices.setdefault((d["bidding_zone"], s["period_start"]), {})[d["doc_seq"]] = (
                    d["landed_at"], _f(s["price_eur_mwh"]))
    want = {}
    for zone, own in docs.items():
        delays = [(d["landed_at"] - d["fetched_at"]).total_seconds() for d in own]
        late = sum(any(e["doc_seq"] > d["doc_seq"] and e["landed_at"] < d["landed_at"] for e in own) for d in own)
        want[zone] = [len(own), sum(delays) / len(delays), max(delays), late, 0, 0]
    for (zone, _), by_doc in prices.items():
        for seq, (landed, price) in by_doc.items():
            stored = max((s for s, (t, _) in by_doc.items() if t < landed), default=-1)
            if stored > seq:
                want[zone][4] += 1
                want[zone][5] += by_doc[stored][1] != price
    got = {r[0]: list(r[1:]) for r in ingest.revision_latency(spark, tables_dir).collect()}
    assert set(got) == set(want)
    assert all(got[z] == pytest.approx(want[z]) for z in want)
    assert tables_dir.endswith("odd") or sum(w[4] for w in want.values()) > 0  # the odd tables hold none
