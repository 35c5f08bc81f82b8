"""Connected components of an edge table, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid import session


def star_roots(edges: DataFrame) -> DataFrame:
    """Columns ``node, root``: the smallest id reachable from each node that is not a root.

    ``edges`` has two long columns ``a, b``; direction, repeats and loops do not
    matter.  Alternates the large-star and small-star steps: each node hands the
    smallest id it knows to its larger, then to its smaller neighbours, which turns
    any graph into stars in a number of rounds logarithmic in its size.  Minima
    are aggregated before they are joined back, so a hub's edges are never
    gathered in one task.  Each round is written to the shared checkpoint folder.
    """
    spark = edges.sparkSession
    folder = session.new_work_dir(spark, "components")

    def kept(step: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        table = session.materialize(step.where("a > b").distinct(), f"{folder}/{name}")
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
        return table, tuple(table.agg(F.count("*"), digest).first())

    flipped = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, digest = kept(flipped, "start")
    k = 0
    while digest[0]:
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest))
        before, (current, digest) = digest, kept(small, f"round-{k}")
        k += 1
        if digest == before:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
