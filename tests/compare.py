"""Compare a Spark result with a DuckDB result as unordered bags of rows."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd

TABLES = ["market_zones", "zone_links", "fetch_runs", "price_documents", "price_history"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return DuckResult([d[0] for d in cur.description], cur.fetchall())


class DuckResult:
    """Rows and column names of a DuckDB query, as native Python values."""

    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (datetime, date)):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    if hasattr(df, "toPandas"):
        cols = df.columns
        return [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    if isinstance(df, DuckResult):
        return [tuple(_norm(v) for v in r) for r in df.rows]
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    return a == b


def assert_same_rows(actual, expected, columns=None):
    a = sorted(rows_of(actual), key=_key)
    e = sorted(rows_of(expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            assert _close(x, y), f"{ra} != {re_}"
