"""Plain-Python statement of the ingest rules, for comparison in tests only.

It parses each landed body with the standard library's ElementTree, one
document at a time, and applies the slot, revision and merge rules literally.
It is slow and single-threaded on purpose: it shares no code with the library.
"""

from __future__ import annotations

import math
import re
import xml.etree.ElementTree as ET
from datetime import datetime, timedelta

import pyarrow.parquet as pq

NS = "urn:iec62325.351:tc57wg16:451-3:publicationdocument:7:3"
Q = "{%s}" % NS
TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}Z$")
RES_RE = re.compile(r"^PT(\d+)M$")
INT_RE = re.compile(r"^[+-]?\d+$")
DEC_RE = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
INVALID = {"error_status", "malformed", "bad_resolution", "bad_value"}


def load(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _text(el, path):
    found = el.find(path)
    return None if found is None else (found.text or "").strip() if found.text is not None else ""


def _time(s):
    if s is None or not TIME_RE.match(s):
        return None
    try:
        return datetime.strptime(s, "%Y-%m-%dT%H:%MZ")
    except ValueError:
        return None


def classify(doc):
    """(verdict, periods) where periods is a list of decoded blocks for 'ok'."""
    if doc["http_status"] != 200:
        return "error_status", None
    body = doc["xml"]
    if body is None:
        return "malformed", None
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return "malformed", None
    periods = []
    for si, ts in enumerate(root.findall(f"{Q}TimeSeries")):
        for pi, p in enumerate(ts.findall(f"{Q}Period")):
            periods.append((si, pi, p))
    if not periods:
        return "no_data", None
    for _, _, p in periods:
        r = p.find(f"{Q}resolution")
        if r is not None and r.text is not None:
            m = RES_RE.match(r.text.strip())
            if not m or int(m.group(1)) <= 0:
                return "bad_resolution", None
    out = []
    for si, pi, p in periods:
        start = _text(p, f"{Q}timeInterval/{Q}start")
        end = _text(p, f"{Q}timeInterval/{Q}end")
        res = _text(p, f"{Q}resolution")
        if start is None or end is None or res is None:
            return "bad_value", None
        s, e = _time(start), _time(end)
        if s is None or e is None:
            return "bad_value", None
        pts = []
        for k, pt in enumerate(p.findall(f"{Q}Point")):
            pos, price = _text(pt, f"{Q}position"), _text(pt, f"{Q}price.amount")
            if pos is None or price is None or not INT_RE.match(pos):
                return "bad_value", None
            if DEC_RE.match(price):
                value = float(price)
            elif price.lower().lstrip("+-") == "nan":
                value = None
            else:
                return "bad_value", None
            pts.append((k, int(pos), value))
        m = int(RES_RE.match(res).group(1))
        minutes = (e - s).total_seconds() / 60
        n = max(0, math.floor(minutes / m))
        out.append(dict(series_idx=si, period_idx=pi, start=s, end=e, m=m, n=n, points=pts))
    return "ok", out


def distinct_docs(tables_dir):
    seen = {}
    for d in load(tables_dir, "price_documents"):
        seen.setdefault(d["doc_seq"], d)
    return list(seen.values())


def slots_of(doc, periods):
    rows = []
    for b in periods:
        last = {}
        for k, pos, price in b["points"]:
            if 1 <= pos <= b["n"]:
                last[pos] = price
        current = None
        for i in range(1, b["n"] + 1):
            if i in last:
                current = last[i]
            start = b["start"] + timedelta(minutes=(i - 1) * b["m"])
            rows.append(dict(doc_seq=doc["doc_seq"], run_id=doc["run_id"],
                             bidding_zone=doc["bidding_zone"], series_idx=b["series_idx"],
                             period_idx=b["period_idx"], position=i, period_start=start,
                             period_end=start + timedelta(minutes=b["m"]), price_eur_mwh=current))
    return rows


def verdicts(tables_dir):
    out = {}
    for d in distinct_docs(tables_dir):
        v, periods = classify(d)
        out[d["doc_seq"]] = (d, v, periods)
    return out


def publishable(tables_dir, ver):
    runs = load(tables_dir, "fetch_runs")
    result = {}
    for r in runs:
        docs = [(d, v) for d, v, _ in ver.values() if d["run_id"] == r["run_id"]]
        zones = {d["bidding_zone"] for d, v in docs if d["http_status"] == 200}
        invalid = sum(1 for d, v in docs if v in INVALID)
        ok = r["status"] == "completed" and len(zones) == r["zones_planned"] and invalid == 0
        result[r["run_id"]] = (r, len(zones), invalid, ok)
    return result


def winners(tables_dir, kinds=None, run_ids=None, doc_filter=None):
    ver = verdicts(tables_dir)
    pub = publishable(tables_dir, ver)
    chosen = {rid for rid, (r, _, _, ok) in pub.items()
              if ok and (kinds is None or r["run_kind"] in kinds)
              and (run_ids is None or rid in run_ids)}
    best = {}
    for d, v, periods in ver.values():
        if v != "ok" or d["run_id"] not in chosen:
            continue
        if doc_filter is not None and not doc_filter(d):
            continue
        for s in slots_of(d, periods):
            key = (s["bidding_zone"], s["period_start"])
            order = (s["doc_seq"], s["series_idx"], s["period_idx"])
            if key not in best or order > best[key][0]:
                best[key] = (order, s)
    return {k: s for k, (_, s) in best.items()}


def merged(tables_dir, batch):
    hist = {}
    for h in load(tables_dir, "price_history"):
        hist[(h["bidding_zone"], h["period_start"])] = dict(h)
    for key, s in batch.items():
        if key in hist:
            hist[key]["price_eur_mwh"] = s["price_eur_mwh"]
        else:
            hist[key] = dict(bidding_zone=key[0], period_start=key[1],
                             period_end=s["period_end"], price_eur_mwh=s["price_eur_mwh"])
    return hist
