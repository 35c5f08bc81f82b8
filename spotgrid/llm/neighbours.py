"""Approximate nearest neighbours by shifted space-filling curves.

Every vector is projected onto a few random directions, shifted, and given its place on a
Hilbert curve; this is done for several curves.  Spark range-partitions each curve
into blocks, a query is compared exactly with the blocks around its own, and the lists
of all curves are merged and ranked by true distance.

A wider ``window`` (the share of a curve searched on each side of a query) finds more
neighbours.  Vectors without structure, such as random directions in many dimensions,
need a wide one: with 8 curves, 0.1 finds about 96 % of the ten nearest among 10,000 to
50,000 random unit vectors of 64 dimensions.  Clustered data do with far less.

Defined results: vectors that are null, zero or hold null, NaN or infinite components take
no part; rows equal in id count once; vectors of different lengths are never compared;
ties go to the smaller id; a query is not its own result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid import session
from spotgrid.llm.vectors import finite_vectors, matrix, renamed, top_rows

BLOCK = 2048  # vectors in a block of a curve
DIRECTIONS, BITS = 3, 16
SAMPLE_ROWS = 10_000  # vectors whose spread sets the grid of the curves


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of grid cells, one row per cell.

    Gray-code corrections turn coordinates into the transposed index, whose bits are then
    interleaved (Skilling, "Programming the Hilbert curve", 2004).
    """
    x = cells.astype(np.uint64).T.copy()
    for bit in range(bits - 1, 0, -1):
        top, low = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for axis in x:
            is_set = (axis & top) != 0
            swap = np.where(is_set, 0, (x[0] ^ axis) & low).astype(np.uint64)
            x[0] ^= np.where(is_set, low, swap)
            axis ^= swap
    x[:] = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] & np.uint64(1 << bit)) != 0, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= flips
    keys = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << np.uint64(1)) | ((axis >> np.uint64(bit)) & np.uint64(1))
    return keys.astype(np.int64)


def curve_places(vectors: np.ndarray, curves: int, spread: float) -> np.ndarray:
    """One Hilbert key per vector and curve, from projections that depend on the curve's number only."""
    places = []
    for curve in range(curves):
        random = np.random.default_rng(curve)
        directions = np.linalg.qr(random.standard_normal((max(vectors.shape[1], DIRECTIONS), DIRECTIONS)))[0]
        shift = random.random(DIRECTIONS)
        grid = (vectors @ directions[:vectors.shape[1]] / (8 * spread) + 0.5 + 0.5 * shift) / 1.5
        places.append(hilbert_keys(np.clip(grid, 0, 1) * (2 ** BITS - 1), BITS))
    return np.stack(places, axis=1)


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, block: np.ndarray,
                     k: int) -> list[tuple[int, int, float]]:
    """``(query, candidate, distance)`` of each query's ``k`` nearest in a block.

    A matrix product shortlists all that may be among them; their distances are then
    computed from the differences.
    """
    squares, found = (block ** 2).sum(1), []
    rough = squares - 2 * queries @ block.T
    for query_id, query, row in zip(query_ids, queries, rough):
        row = np.where(ids == query_id, np.inf, row)
        margin = 1e-12 * (squares.max() + query @ query)
        limit = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
        near = np.flatnonzero((row <= limit + margin) & (ids != query_id))
        distance = np.sqrt(((block[near] - query) ** 2).sum(1))
        found += [(query_id, ids[near[i]], distance[i]) for i in np.lexsort((ids[near], distance))[:k]]
    return found


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 10, curves: int = 8, window: float = 0.1,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest found for every query: ``query_id, rank, vec_id, score`` (Euclidean distance).

    ``is_query`` is a condition on ``id``; all other rows, and all other queries, are candidates.
    """
    spark, folder = rows.sparkSession, session.new_work_dir(rows.sparkSession, "curves")
    held = session.materialize(
        finite_vectors(rows, id_col, vector_col).where(F.exists("v", lambda x: x != 0))
        .select("id", "v", F.coalesce(is_query, F.lit(False)).alias("is_query")), f"{folder}/vectors")
    deviation = F.sqrt(F.avg(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x) / F.size("v")))
    n, = held.agg(F.count("*")).first()
    spread = held.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).agg(deviation).first()[0] or 1.0

    @F.arrow_udf("array<long>")
    def places(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        keys = np.zeros((len(lengths), curves), np.int64)
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            keys[same] = curve_places(matrix(pa.chunked_array([vectors.take(pa.array(same))])), curves, spread)
        return pa.array(list(keys), pa.list_(pa.int64()))

    blocks = max(1, -(-n // BLOCK))
    placed = held.select("id", "v", "is_query", F.size("v").alias("length"), F.posexplode(places("v")).alias("curve", "place"))
    curved = session.materialize(
        placed.repartitionByRange(blocks * curves, "curve", "length", "place", "id")
        .withColumn("block", F.spark_partition_id()), f"{folder}/blocks")
    reach = int(np.ceil(window * (curved.agg(F.max("block")).first()[0] or 0) / curves)) + 1
    around = F.explode(F.sequence(F.col("block") - reach, F.col("block") + reach))
    queries = curved.where("is_query").select("curve", "length", around.alias("block"), "id", "v")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            found = nearest_in_block(left["id"].to_numpy(), matrix(left["v"]), right["other_id"].to_numpy(), matrix(right["other_v"]), k)
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ["curve", "length", "block"]
    lists = queries.groupBy(*keys).cogroup(
        renamed(curved).groupBy(*(f"other_{c}" for c in keys))
    ).applyInArrow(search, "query_id long, vec_id long, score double")
    return top_rows(lists.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), k, F.asc("score"))
