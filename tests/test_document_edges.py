"""Edge cases of document validation, slot expansion, revisions and merging.

All documents here are small XML bodies made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from spotgrid.operators import documents as D

NS = D.PRICE_NAMESPACE
T = dt.datetime


def doc(*series, ns=NS, root="Publication_MarketDocument"):
    body = "".join(f"<TimeSeries>{s}</TimeSeries>" for s in series)
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<{root} xmlns="{ns}">{body}</{root}>'


def period(start, end, res="PT15M", points=()):
    pts = "".join(f"<Point><position>{p}</position><price.amount>{v}</price.amount></Point>"
                  if v is not None else f"<Point><position>{p}</position></Point>"
                  for p, v in points)
    return (f"<Period><timeInterval><start>{start}</start><end>{end}</end></timeInterval>"
            f"<resolution>{res}</resolution>{pts}</Period>")


def frame(spark, bodies, status=200):
    rows = [(i + 1, 1, "PT", "10YPT", "x", "y", T(2024, 1, 1), T(2024, 1, 1), status, b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_seq bigint, run_id bigint, bidding_zone string, "
                                 "domain_code string, window_start string, window_end string, "
                                 "fetched_at timestamp_ntz, landed_at timestamp_ntz, "
                                 "http_status int, xml string")


def verdicts(spark, bodies):
    v = D.validate_documents(frame(spark, bodies))
    return [(r.verdict, r.slot_count) for r in v.orderBy("doc_seq").collect()]


SPARSE = doc(
    period("2024-01-05T23:00Z", "2024-01-06T00:30Z", points=[
        (0, "777.00"), (2, "50.00"), (4, "10.00"), (4, "-1.30"), (9, "999.00")]),
    period("2024-01-06T00:00Z", "2024-01-06T00:45Z", points=[(2, "20.00")]))


def test_last_point_wins_counts_repeats(spark):
    lp = D.last_point_wins(D.blocks(D.validate_documents(frame(spark, [SPARSE]))))
    got = {(r.period_idx, r.series_idx, r.position): (r.price_eur_mwh, r.listed)
           for r in lp.collect()}
    assert got[(0, 0, 4)] == (-1.3, 2)
    assert got[(0, 0, 0)] == (777.0, 1)
    assert got[(0, 0, 9)] == (999.0, 1)
    assert len(got) == 5


HOUR = doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z"))
PREFIXED = HOUR.replace("<?", "<!").replace("</", "</p:").replace("<T", "<p:T").replace("<P", "<p:P").replace(
    "<t", "<p:t").replace("<s", "<p:s").replace("<e", "<p:e").replace("<r", "<p:r").replace("<!", "<?")


@pytest.mark.parametrize("body,expected", [
    (HOUR + "\n", ("ok", 4)),
    (HOUR + "\n<!-- end of file -->\n", ("ok", 4)),
    (HOUR + "\n<?checked yes?>", ("ok", 4)),
    (HOUR[:-1] + " >", ("ok", 4)),
    ("\ufeff" + HOUR, ("ok", 4)),
    (HOUR.replace("\n", "\n<!DOCTYPE Publication_MarketDocument>\n"), ("ok", 4)),
    (HOUR.replace("\n", "\n<!--" + "long comment " * 8000 + "-->\n"), ("ok", 4)),
    (HOUR.replace("\n", "\n" + "<!-- a -->\n" * 5000), ("ok", 4)),
    (PREFIXED.replace("xmlns=", "xmlns:p="), ("ok", 4)),
    (PREFIXED.replace(f'xmlns="{NS}"', f"xmlns:p = '{NS}'"), ("ok", 4)),
    (HOUR + "<extra/>", ("malformed", None)),
    (HOUR + "trailing text", ("malformed", None)),
    (HOUR + "<!-- never closed", ("malformed", None)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z")), ("ok", 4)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T00:50Z")), ("ok", 3)),
    (doc(period("2024-01-05T01:00Z", "2024-01-05T01:00Z")), ("ok", 0)),
    (doc(period("2024-01-05T02:00Z", "2024-01-05T01:00Z")), ("ok", 0)),
    (doc(period("2024-10-26T22:00Z", "2024-10-27T23:00Z")), ("ok", 100)),
    (doc(period("2024-03-30T23:00Z", "2024-03-31T22:00Z")), ("ok", 92)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T02:00Z", "PT60M")), ("ok", 2)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z", points=[(1, "NaN")])), ("ok", 4)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z", "PT1H")), ("bad_resolution", None)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z", "P1D")), ("bad_resolution", None)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z", "PT0M")), ("bad_resolution", None)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z", points=[(1, "1,30")])),
     ("bad_value", None)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z", points=[(1, "abc")])),
     ("bad_value", None)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z", points=[(1, "")])),
     ("bad_value", None)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z", points=[(1, None)])),
     ("bad_value", None)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z", points=[("x", "1.0")])),
     ("bad_value", None)),
    (doc(period("2024-01-05 00:00", "2024-01-05T01:00Z")), ("bad_value", None)),
    (doc(period("2024-02-30T00:00Z", "2024-03-01T01:00Z")), ("bad_value", None)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z"), ns="urn:other"), ("no_data", None)),
    (doc(), ("no_data", None)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z"))
     .replace("<Publication_MarketDocument xmlns=", "<p:Publication_MarketDocument xmlns:p=")
     .replace("</Publication_MarketDocument>", "</p:Publication_MarketDocument>")
     .replace("<TimeSeries>", "<p:TimeSeries>").replace("</TimeSeries>", "</p:TimeSeries>")
     .replace("<Period>", "<p:Period>").replace("</Period>", "</p:Period>")
     .replace("<timeInterval>", "<p:timeInterval>").replace("</timeInterval>", "</p:timeInterval>")
     .replace("<start>", "<p:start>").replace("</start>", "</p:start>")
     .replace("<end>", "<p:end>").replace("</end>", "</p:end>")
     .replace("<resolution>", "<p:resolution>").replace("</resolution>", "</p:resolution>"),
     ("ok", 4)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z"))
     .replace("<Publication_MarketDocument xmlns=\"" + NS, "<p:Publication_MarketDocument xmlns:p=\"urn:x")
     .replace("</Publication_MarketDocument>", "</p:Publication_MarketDocument>"),
     ("no_data", None)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z"))[:-40], ("malformed", None)),
    (doc(period("2024-01-05T00:00Z", "2024-01-05T01:00Z")) + "<extra/>", ("malformed", None)),
    ("<html><body>Bad request", ("malformed", None)),
    (None, ("malformed", None)),
])
def test_verdicts(spark, body, expected):
    assert verdicts(spark, [body]) == [expected]


def test_error_status_wins(spark):
    v = D.validate_documents(frame(spark, [SPARSE], status=503))
    assert [r.verdict for r in v.collect()] == ["error_status"]


def test_request_plan_windows(spark):
    from spotgrid.sources.requests import request_plan
    zones = spark.createDataFrame([("PT", "10YPT-REN------W"), ("ES", "10YES-REE------0")],
                                  "bidding_zone string, domain_code string")
    week = {tuple(r) for r in request_plan(zones, dt.date(2024, 1, 31), 7).collect()}
    assert week == {("PT", "10YPT-REN------W", "202401240000", "202401310000"),
                    ("ES", "10YES-REE------0", "202401240000", "202401310000")}
    back = {r.window_start for r in request_plan(zones, dt.date(2024, 1, 31), 21).collect()}
    assert back == {"202401100000"}


class EchoTransport:
    """A made-up service: answers with the requested area, or 429 for one zone."""

    def fetch(self, domain_code, window_start, window_end):
        if domain_code == "BUSY":
            return 429, None
        return 200, f"<doc area='{domain_code}' from='{window_start}' to='{window_end}'/>"


def test_fetch_documents_lands_every_request(spark):
    from spotgrid.sources.requests import fetch_documents, request_plan
    zones = spark.createDataFrame([("PT", "10YPT"), ("ES", "10YES"), ("XX", "BUSY")],
                                  "bidding_zone string, domain_code string")
    landed = fetch_documents(request_plan(zones, dt.date(2024, 1, 31), 7),
                             EchoTransport(), run_id=5, max_concurrency=2).collect()
    assert sorted((r.bidding_zone, r.http_status, r.run_id) for r in landed) == [
        ("ES", 200, 5), ("PT", 200, 5), ("XX", 429, 5)]
    assert all(r.landed_at >= r.fetched_at for r in landed)
    assert len({r.doc_seq for r in landed}) == 3


def test_fetch_doc_seq_unique_and_ordered_under_instant_fetches(spark):
    from spotgrid.sources.requests import fetch_documents, request_plan
    zones = spark.createDataFrame([(f"Z{i:03d}", f"10Y{i:03d}") for i in range(200)],
                                  "bidding_zone string, domain_code string")
    landed = fetch_documents(request_plan(zones, dt.date(2024, 1, 31), 7),
                             EchoTransport(), run_id=1, max_concurrency=4).collect()
    seqs = [r.doc_seq for r in landed]
    assert len(seqs) == 200 and len(set(seqs)) == 200
    millis = lambda ts: (ts - dt.datetime(2020, 1, 1)) // dt.timedelta(milliseconds=1)
    assert all(r.doc_seq >> 22 >= millis(r.fetched_at) for r in landed)
    tasks = {}
    for r in landed:
        tasks.setdefault(r.doc_seq % (1 << 22), []).append(r)
    for rows in tasks.values():
        by_fetch = sorted(rows, key=lambda r: (r.fetched_at, r.doc_seq))
        assert [r.doc_seq for r in by_fetch] == sorted(r.doc_seq for r in rows)
