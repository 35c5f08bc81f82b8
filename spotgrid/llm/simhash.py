"""Near-duplicate documents by SimHash fingerprints.

``fingerprints`` gives every text a 64-bit SimHash of its word shingles.
``linked_groups`` finds which fingerprints differ in few bits.  The 64 bits are cut
into blocks; two fingerprints within the distance agree on at least
``agreeing`` whole blocks, so fingerprints are grouped on each choice of that many
blocks and only compared within a group.  A group hands on a spanning forest of
its links, never all of its pairs, and a group above ``TILE`` members is compared
tile by tile.  Links then join into connected components.

Defined results: a null or empty text, or one of white space only, has no words
and the fingerprint zero, which links like any other.  Texts of fewer words than a
shingle count as one shingle.  Equal texts always share a group.  Rows whose id is
null are fingerprinted and grouped, but are never the id of a group unless no
row of it has an id.
"""

from __future__ import annotations

from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid import session
from spotgrid.llm.components import star_roots

SEED = 42
TILE = 4096
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number."""
    tokens = (text or "").encode().translate(LOWER).split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[k:] for k in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, words: int = 3) -> Column:
    """long: the SimHash of a text column."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())

    return simhash(F.make_valid_utf8(text))


def block_plan(distance: int, fingerprints_held: int) -> list[list[tuple[int, int]]]:
    """Choices of bit ranges (start, width), on one of which any close pair agrees.

    Of ``distance + m`` blocks a pair within the distance agrees on ``m``.  A larger
    ``m`` makes longer keys but more of them, so the smallest is taken whose keys
    have about as many values as there are fingerprints: groups of unrelated
    fingerprints then stay small at any size of the table.
    """
    bits = log2(max(fingerprints_held, 2))
    m = next((m for m in range(1, 64 - distance) if 64 * m / (distance + m) >= bits
              or comb(distance + m + 1, m + 1) > 64), 1)
    cuts = [64 * k // (distance + m) for k in range(distance + m + 1)]
    return [[(cuts[k], cuts[k + 1] - cuts[k]) for k in chosen]
            for chosen in combinations(range(distance + m), m)]


def close_links(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """A spanning forest of the graph that links members at most ``distance`` bits apart."""
    links, unseen = [], np.unique(members.view(np.uint64))  # bitwise_count takes absolute values
    while len(unseen):
        reached, unseen = [unseen[0]], unseen[1:]
        while reached and len(unseen):
            node = reached.pop()
            near = np.bitwise_count(unseen ^ node) <= distance
            found, unseen = unseen[near], unseen[~near]
            links.extend((node, x) for x in found)
            reached.extend(found)
    return links


def block_links(held: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` within the distance."""
    plan = block_plan(distance, held.count())
    keys = [F.xxhash64(F.lit(k), *(F.shiftrightunsigned("fp", start).bitwiseAND((1 << width) - 1)
                                   for start, width in ranges)) for k, ranges in enumerate(plan)]
    keyed = held.select("fp", F.explode(F.array(*keys)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    tiles = F.ceil(F.col("members") / TILE)
    own = F.pmod(F.xxhash64("fp"), tiles)
    other = F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1))
    groups = (keyed.join(shared, "key").select("key", "fp", own.alias("own"), other.alias("other"))
              .groupBy("key", F.least("own", "other"), F.greatest("own", "other"))
              .agg(F.collect_list("fp").alias("members")))

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def links(groups: pa.Array) -> pa.Array:
        found = [close_links(g.values.to_numpy(), distance) for g in groups]
        pairs = np.array([p for g in found for p in g], np.uint64).reshape(-1, 2).view(np.int64)
        offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
            [pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"]))

    return groups.select(F.inline(links("members"))).distinct()


def linked_groups(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Group every row of ``prints(id, fp)``: columns ``id, fp, component``.

    ``component`` is the smallest id reachable over links of at most ``distance``
    differing bits.  ``prints`` is read several times and should be a stored table.
    """
    spark = prints.sparkSession
    held = session.materialize(prints.groupBy("fp").agg(F.min("id").alias("first")),
                               session.new_work_dir(spark, "fingerprints"))
    roots = star_roots(block_links(held.select("fp"), distance))
    rooted = (held.join(roots, held.fp == roots.node, "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    first = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(rooted.join(first, "root").select("fp", "component"), "fp") \
                 .select("id", "fp", "component")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``."""
    prints = session.materialize(
        docs.select(docs[id_col].alias("id"), fingerprints(docs[text_col], words).alias("fp")),
        session.new_work_dir(docs.sparkSession, "simhash"))
    return linked_groups(prints, distance).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def one_per_group(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays.

    Repeated rows of one id and text, and equal texts without an id, count as copies.  Rows
    that share an id but have unrelated texts are in different groups, and each may stay.
    """
    text_hash = F.xxhash64("text")
    keys = {"__no_id": F.col("doc_id").isNull(), "__key": F.coalesce("doc_id", text_hash), "__text": text_hash}
    marked = docs.withColumns(keys)
    prints = session.materialize(
        marked.select(F.struct(*keys).alias("id"), fingerprints(F.col("text"), words).alias("fp")),
        session.new_work_dir(docs.sparkSession, "simhash"))
    chosen = linked_groups(prints, distance).select("component.*").distinct()
    columns = [F.first(F.struct(*docs.columns)).alias("row")]
    return marked.join(chosen, [*keys]).groupBy(*keys).agg(*columns).select("row.*")
