"""Shared steps of the vector searches: cleaning, tiles as matrices, merging of top lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FAN_IN = 64  # tiles whose top lists merge in one step


def finite_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, v`` (array<double>) of the rows that have an id and only finite components.

    Rows equal in id count once, with the smallest of their vectors.
    """
    v = F.transform(rows[vector_col], lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(rows[id_col].cast("long").alias("id"), v.alias("v"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull() & finite)
            .groupBy("id").agg(F.min("v").alias("v")))


def renamed(candidates: DataFrame) -> DataFrame:
    """Columns under new names, which a cogroup of two parts of one table needs to tell them apart."""
    return candidates.select(*(F.col(c).alias(f"other_{c}") for c in candidates.columns))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    if not len(vectors):
        return np.empty((0, 0))
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1) if len(flat) else np.empty((len(vectors), 0))


def top_rows(lists: DataFrame, k: int, best: Column, tiles: int = 1) -> DataFrame:
    """Merge top lists ``query_id, tile, vec_id, score`` as a tree; adds ``rank`` from 1.

    ``best`` orders scores, best first; ties go to the smaller ``vec_id``.
    """
    while True:
        last = tiles <= FAN_IN
        keys = ["query_id"] if last else ["query_id", F.floor(F.col("tile") / FAN_IN)]
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(best, "vec_id"))
        lists = lists.withColumn("rank", place).where(F.col("rank") <= k)
        if last:
            return lists.select("query_id", "rank", "vec_id", "score")
        lists = lists.withColumn("tile", F.floor(F.col("tile") / FAN_IN))
        tiles = -(-tiles // FAN_IN)
