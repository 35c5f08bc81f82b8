"""Vector searches against brute force, on small made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from spotgrid.llm import codebooks, neighbours, topk

SCHEMA = "vec_id long, embedding array<double>, v int, length int"


def vectors(spark, n=600, dims=8):
    X = np.random.default_rng(5).standard_normal((n, dims))
    X[n // 2:n // 2 + 50] = X[0]
    odd = [(None, [1.0] * dims), (n + 1, None), (n + 2, [None] * dims), (n + 3, [float("nan")] * dims), (n + 4, [1.0]), (0, X[0].tolist())]
    rows = [(i, x.tolist()) for i, x in enumerate(X)] + odd
    return X, spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)


def test_top_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(topk, "TILE", 4)  # many tiles, so that lists merge in more than one step
    X, df = vectors(spark)
    Z = np.floor(64 * X).astype(int)
    found = topk.top_inner_products(df, F.col("id") % 100 == 0, k=7).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 600, 100):
        best = sorted((-int(Z[q] @ Z[i]), i) for i in range(600) if i != q)[:7]
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert [tuple(r) for r in found] == expected
    assert topk.top_inner_products(df.limit(0), F.col("id") >= 0).count() == 0


def test_huge_components_do_not_lose_digits():
    big = np.array([[2 ** 40 + 1, 1], [2 ** 40, 3]])
    _, ids, scores = topk.best_of_tile(np.array([9]), np.array([[2 ** 20, 1]]), np.array([1, 2]), big, 2)
    assert ids.tolist() == [1, 2] and scores.tolist() == [2 ** 60 + 2 ** 20 + 1, 2 ** 60 + 3]


def test_neighbours_are_near_and_mostly_the_nearest(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 30)
    X, df = vectors(spark)
    rows = neighbours.nearest_neighbours(df, F.col("id") % 50 == 0, k=5).collect()
    hits = 0
    for q in range(0, 600, 50):
        own = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == q)
        distance = np.sqrt(((X - X[q]) ** 2).sum(1))
        assert len(own) == 5 and all(np.isclose(s, distance[i]) and i != q for _, i, s in own)
        best = sorted((d, i) for i, d in enumerate(distance) if i != q)[:5]
        hits += len({i for _, i in best} & {i for _, i, _ in own})
    assert hits >= 0.9 * 60
    assert neighbours.nearest_neighbours(df.limit(0), F.col("id") >= 0).count() == 0


def test_hilbert_curve_visits_each_cell_by_steps_of_one():
    cells = np.stack(np.meshgrid(*[range(8)] * 3), -1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def plain_codebooks(Z, parts, entries, rounds):
    """Codes, errors and entries by comparing every part with every entry."""
    cut = Z.reshape(len(Z), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        squares = ((cut[:, :, None] - books[None]) ** 2).sum(3)
        codes = squares.argmin(2)
        for part in range(parts):
            for entry in set(codes[:, part]) if not last else ():
                books[part, entry] = cut[codes[:, part] == entry, part].sum(0) // (codes[:, part] == entry).sum()
    return codes, squares.min(2).sum(1), books


def test_codes_are_those_of_the_nearest_entries(spark, tmp_path):
    X, df = vectors(spark)
    X = np.r_[X, X[:1]]  # the repeated row of id 0 is coded too
    Z = np.floor(np.clip(256 * X, -codebooks.LIMIT, codebooks.LIMIT)).astype(int)
    order = np.argsort(np.r_[np.arange(600), 0], kind="stable")
    codes, errors, entries = plain_codebooks(Z[order], 4, 64, 2)
    whole = codebooks.whole_vectors(df.where("vec_id is not null").withColumnRenamed("vec_id", "id"), F.col("embedding"), 4, 256.0)
    whole.write.parquet(f"{tmp_path}/whole")
    whole = spark.read.parquet(f"{tmp_path}/whole")
    books = codebooks.Codebooks.fit(whole, parts=4)
    assert (books.entries == entries).all()
    found = books.encode(whole.withColumn("code", F.lit("a column of the same name"))).orderBy("id").select("id", "code", "error").collect()
    assert [(r.id, r.code, r.error) for r in found] == [
        (int(np.r_[np.arange(600), 0][i]), c.tolist(), e) for i, c, e in zip(order, codes, errors)]
    none = whole.limit(0)
    assert codebooks.Codebooks.fit(none).encode(none).isEmpty()


def test_entry_trees_settle_ties_by_number():
    chance = np.random.default_rng(1)
    for spread in (1, 2, 5, 1000):  # small spreads give many equal entries and equal distances
        entries, queries = (chance.integers(-spread, spread + 1, (n, 3)) for n in (64, 2000))
        squares = codebooks.distances(queries, entries)
        numbers, nearest = codebooks.EntryTree(entries).nearest(queries)
        assert (numbers == squares.argmin(1)).all() and (nearest == squares.min(1)).all()
