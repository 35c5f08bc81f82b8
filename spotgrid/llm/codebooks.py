"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Components are scaled and rounded down to integers, so distances and sums are exact and
reruns agree.  Codebooks start from the vectors with the smallest ids and are refined by
rounds of assignment and averaging; a task adds up its own parts, so only one sum per entry
and task is shuffled.

Nearest entries are found with a GNAT (geometric near-neighbour access tree) over each
codebook: a node's split points know within which distances from them every child's
entries lie, so a query's distances to the split points rule out whole subtrees.  Those
bounds are rounded outwards and must be missed strictly; among what is left, integers decide.

Defined results: vectors that are null, hold null, NaN or infinite components or cannot be
cut into equal parts take no part, nor do those whose length differs from that of the smallest
id's vector; repeated rows are coded each; scaled components beyond 2^24 are clipped to it;
ties go to the entry with the lower number; with fewer vectors than entries there are as many entries as vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid.llm.batches import with_computed
from spotgrid.llm.vectors import matrix

DEGREE = 8  # split points of a node
LIMIT = 1 << 24
BATCH = 1 << 14  # vectors coded at once
MORE, LESS = 1 + 1e-12, 1 - 1e-12  # outweigh the rounding of square roots


@dataclass
class Node:
    """Split points with, per child and split point, the range of distances to the child's entries."""

    splits: np.ndarray
    children: list[tuple[Node, np.ndarray, np.ndarray]]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return ((a[:, None] - b) ** 2).sum(2)


class EntryTree:
    """The nearest of a codebook's entries, for many queries at once."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.root = self.node(np.arange(len(entries)))

    def node(self, members: np.ndarray) -> Node:
        """Split points far from each other; every other entry belongs to the nearest of them."""
        if len(members) <= DEGREE:
            return Node(members, [])
        apart = distances(self.entries[members], self.entries[members])
        chosen = [0]
        while len(chosen) < DEGREE:
            chosen.append(int(apart[chosen].min(0).argmax()))
            if chosen[-1] in chosen[:-1]:  # the others repeat these entries
                chosen = list(range(DEGREE))
        rest = np.setdiff1d(np.arange(len(members)), chosen)
        owner, children = apart[chosen][:, rest].argmin(0), []
        for k in np.unique(owner):
            own = rest[owner == k]
            reach = np.sqrt(apart[chosen][:, own])
            children.append((self.node(members[own]), reach.min(1) * LESS, reach.max(1) * MORE))
        return Node(members[chosen], children)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each query's nearest entry and the squared distance to it."""
        best = self.search(self.root, queries, np.full(len(queries), np.iinfo(np.int64).max))
        return best % len(self.entries), best // len(self.entries)

    def search(self, node: Node, queries: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Lower ``best`` (squared distance times entries, plus entry) by what a subtree holds."""
        squares = distances(queries, self.entries[node.splits])
        best = np.minimum(best, (squares * len(self.entries) + node.splits).min(1))
        away = np.sqrt(squares)
        for child, low, high in node.children:
            radius = np.sqrt(best // len(self.entries))[:, None] * MORE
            near = ((away * LESS - radius <= high) & (away * MORE + radius >= low)).all(1)
            if near.any():
                best[near] = self.search(child, queries[near], best[near])
        return best


def whole_vectors(rows: DataFrame, vector: Column, parts: int, scale: float) -> DataFrame:
    """``rows`` with ``v``, the vector in scaled integers; without those that cannot be coded."""
    x = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clipped = F.transform("v", lambda x: F.floor(F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), x * scale))))
    return (rows.withColumn("v", x).where(F.col("v").isNotNull() & finite & (F.size("v") > 0) & (F.size("v") % parts == 0))
            .withColumn("v", clipped))


class Codebooks:
    """Codebooks ``entries[part, entry, position]`` and the codes they give."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries

    @classmethod
    def fit(cls, vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks:
        """Learn from a stored table ``id, v`` of :func:`whole_vectors`."""
        by_id = vectors.orderBy(F.asc_nulls_last("id"), "v").select("v", F.size("v").alias("length"))
        smallest = by_id.first()
        if smallest is None:
            return cls(np.zeros((parts, 0, 0), np.int64))
        first = np.array([r.v for r in by_id.where(F.col("length") == smallest.length).limit(entries).collect()], np.int64)
        books = cls(first.reshape(len(first), parts, -1).transpose(1, 0, 2))
        for _ in range(rounds):
            books = books.refined(vectors)
        return books

    def assigned(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parts, entry numbers and squared distances of a column of vectors, by row and part."""
        cut = matrix(pa.chunked_array([vectors])).astype(np.int64).reshape(len(vectors), len(self.entries), -1)
        found = [EntryTree(book).nearest(cut[:, part]) for part, book in enumerate(self.entries)]
        return cut, *(np.stack(column, axis=1) for column in zip(*found))

    def usable(self, vectors: DataFrame) -> DataFrame:
        return vectors.where(F.size("v") == self.entries.shape[0] * self.entries.shape[2])

    def refined(self, vectors: DataFrame) -> Codebooks:
        """Each entry becomes the mean, rounded down, of the parts nearest to it; unused ones stay."""
        shape = self.entries.shape

        def sums(batches):
            total, count = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
            for batch in batches:
                cut, numbers, _ = self.assigned(batch["v"])
                for part in range(shape[0]):
                    np.add.at(total[part], numbers[:, part], cut[:, part])
                    np.add.at(count[part], numbers[:, part], 1)
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict({"place": used, "total": total.flat[used], "count": count.flat[used]})

        moved = (self.usable(vectors).select("v").mapInArrow(sums, "place long, total long, count long")
                 .groupBy("place").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).toArrow())
        entries = self.entries.copy()
        entries.flat[moved["place"].to_numpy()] = moved["total"].to_numpy() // moved["count"].to_numpy()
        return Codebooks(entries)

    def encode(self, vectors: DataFrame) -> DataFrame:
        """``vectors`` with ``code`` (array<int>, one entry number a part) and ``error``, the squared distance to the entries."""
        def coded(column: pa.Array) -> list[pa.Array]:
            _, numbers, squares = self.assigned(column)
            code = pa.FixedSizeListArray.from_arrays(pa.array(numbers.astype(np.int32).ravel()), numbers.shape[1])
            return [code.cast(pa.list_(pa.int32())), pa.array(squares.sum(1))]

        return with_computed(self.usable(vectors), "v", coded, "code array<int>, error long", at_once=BATCH)
