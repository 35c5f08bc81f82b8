"""Properties of the slot rules on generated documents (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spotgrid.operators import documents as D
from tests import brute_force as bf
from tests.test_document_edges import doc, frame

BASE = dt.datetime(2024, 3, 30, 22, 0)

price_text = st.one_of(st.decimals(min_value=-500, max_value=5000, places=2).map(str),
                       st.just("NaN"))
point = st.tuples(st.integers(min_value=0, max_value=30), price_text)
period_spec = st.tuples(
    st.integers(min_value=0, max_value=96),          # start offset in 15-minute steps
    st.integers(min_value=-60, max_value=25 * 60),   # length in minutes
    st.sampled_from([15, 30, 60]),
    st.lists(point, max_size=12))


def _period(spec):
    start_off, minutes, m, points = spec
    s = BASE + dt.timedelta(minutes=15 * start_off)
    e = s + dt.timedelta(minutes=minutes)
    f = lambda t: t.strftime("%Y-%m-%dT%H:%MZ")
    return (f"<Period><timeInterval><start>{f(s)}</start><end>{f(e)}</end></timeInterval>"
            f"<resolution>PT{m}M</resolution>"
            + "".join(f"<Point><position>{p}</position><price.amount>{v}</price.amount></Point>"
                      for p, v in points) + "</Period>")


documents = st.lists(st.lists(st.lists(period_spec, min_size=1, max_size=2), min_size=1,
                              max_size=3), min_size=1, max_size=6)


def _bodies(docs):
    return [doc(*["".join(_period(p) for p in series) for series in d]) for d in docs]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(documents)
def test_forward_fill_matches_rule(spark, docs):
    bodies = _bodies(docs)
    df = frame(spark, bodies)
    got = sorted((r.doc_seq, r.series_idx, r.period_idx, r.position, r.period_start,
                  r.price_eur_mwh)
                 for r in D.forward_fill_slots(D.blocks(D.validate_documents(df))).collect())
    want = []
    for row in df.collect():
        verdict, periods = bf.classify(row.asDict())
        assert verdict == "ok"
        want += [(s["doc_seq"], s["series_idx"], s["period_idx"], s["position"],
                  s["period_start"], s["price_eur_mwh"]) for s in bf.slots_of(row.asDict(), periods)]
    assert got == sorted(want)
