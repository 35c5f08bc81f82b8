"""Exact top-k search by integer inner product, as tiled matrix products.

Vectors are scaled and rounded down to integers, so scores are exact and reruns agree.
Queries are dealt into blocks and candidates into tiles; each pair of block and tile
is one matrix product, of which every query keeps its best ``k``.  These short lists are
merged as a tree.  A task holds one block and one tile, whatever the table's size.

Defined results: vectors that are null or hold null, NaN or infinite components take no
part; rows equal in id count once; vectors of different lengths are never compared;
ties go to the smaller id; a query is not its own result; scores beyond the range of a
long are clipped to it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid import session
from spotgrid.llm.vectors import finite_vectors, matrix, renamed, top_rows

TILE, BLOCK = 8192, 1024
LONG = np.iinfo(np.int64)


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, tile: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best in one tile: query ids, candidate ids and scores.

    Candidates are sorted by id, and a candidate's place is made part of its key, so
    that partial selection settles ties exactly.
    """
    order = np.argsort(ids)
    ids, tile = ids[order], tile[order]
    n, found = len(ids), []
    largest = float(abs(queries).max(initial=0)) * float(abs(tile).max(initial=0)) * max(tile.shape[1], 1)
    exact = largest * 2 * n < 2 ** 53
    right = (tile.astype(float) if exact else tile.astype(object)).T
    for start in range(0, len(query_ids), 128):
        own_ids, left = query_ids[start:start + 128], queries[start:start + 128]
        scores = left.astype(float if exact else object) @ right
        if not exact:
            scores = np.array([[min(max(int(x), LONG.min), LONG.max) for x in row] for row in scores],
                              object).reshape(len(own_ids), n)
        keys = scores * n + np.arange(n - 1, -1, -1)
        own = np.minimum(np.searchsorted(ids, own_ids), n - 1)
        own = np.where(ids[own] == own_ids, own, -1)
        for row, at, query in zip(keys, own, own_ids):
            best = np.argpartition(-row, min(k, n - 1))[:k + 1] if n > k + 1 else np.arange(n)
            best = best[best != at]
            best = best[np.argsort(-row[best])][:k]
            found.append((np.full(len(best), query), ids[best], row[best] // n))
    return tuple(np.concatenate([f[i] for f in found]).astype(np.int64) for i in range(3))


def top_inner_products(rows: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best candidates of every query: ``query_id, rank, vec_id, score``.

    ``is_query`` is a condition on ``id``; all other rows, and all other queries, are candidates.
    """
    spark = rows.sparkSession
    whole = F.transform("v", lambda x: F.floor(F.lit(scale) * x))
    held = session.materialize(
        finite_vectors(rows, id_col, vector_col).select(
            "id", whole.alias("v"), F.size("v").alias("length"), F.coalesce(is_query, F.lit(False)).alias("is_query")),
        session.new_work_dir(spark, "integer-vectors"))
    n, n_queries = held.agg(F.count("*"), F.count_if("is_query")).first()
    tiles, blocks = max(1, -(-n // TILE)), max(1, -(-n_queries // BLOCK))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = held.where("is_query").select("length", dealt(blocks).alias("block"), everywhere(tiles).alias("tile"), "id", "v")
    candidates = held.select("length", everywhere(blocks).alias("block"), dealt(tiles).alias("tile"), "id", "v")

    def product(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.array([], np.int64)] * 3
        if len(left) and len(right):
            found = best_of_tile(left["id"].to_numpy(), matrix(left["v"]), right["other_id"].to_numpy(), matrix(right["other_v"]), k)
        tile = right["other_tile"][0].as_py() if len(right) else 0
        return pa.table({"query_id": found[0], "tile": np.full(len(found[0]), tile, np.int32),
                         "vec_id": found[1], "score": found[2]})

    keys = ["length", "block", "tile"]
    lists = queries.groupBy(*keys).cogroup(renamed(candidates).groupBy(*(f"other_{c}" for c in keys))).applyInArrow(
        product, "query_id long, tile int, vec_id long, score long")
    return top_rows(lists, k, F.desc("score"), tiles)
