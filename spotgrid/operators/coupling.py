"""Coupled areas: zones joined by a chain of links whose prices agree.

For every interval start the nodes are the zones with a price at exactly that
start, and an edge joins two linked zones whose prices differ by at most the
tolerance.  Connected components are found for all starts at once by contraction:
each round ties every node's neighbours to the smallest of them, first those
after the node, then those before it.  That about halves the length of chains, so the
number of rounds grows with the logarithm of the longest one.  Each round's edges are written
below the shared checkpoint folder, so lineage stays short and a lost executor costs one
round.  A window holds the links of one zone at one start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.operators import decoupling as dc
from spotgrid.operators.profiles import START, ZONE, priced
from spotgrid.session import in_small_parts, materialize, new_work_dir, tasks_for


def _contracted(edges: DataFrame) -> DataFrame:
    """One round over edges from a zone ``hi`` to a smaller one ``lo``; components stay the same."""
    def ends(a, b):
        return F.struct(F.col(a).alias("node"), F.col(b).alias("other"))

    around = Window.partitionBy(START, "node")
    later = (edges.select(START, F.explode(F.array(ends("hi", "lo"), ends("lo", "hi"))).alias("e")).select(START, "e.*")
             .withColumn("first", F.least("node", F.min("other").over(around)))
             .where(F.col("other") > F.col("node"))
             .select(START, F.col("other").alias("hi"), F.col("first").alias("lo")).distinct())
    first = F.min("lo").over(Window.partitionBy(START, "hi")).alias("first")
    return (later.select(START, F.array("hi", "lo").alias("nodes"), first)
            .select(START, F.explode("nodes").alias("hi"), F.col("first").alias("lo"))
            .where(F.col("hi") != F.col("lo")).distinct())


def _settled(edges: DataFrame) -> bool:
    """Whether every zone is tied to one other at most, which is tied to no smaller one."""
    ends = edges.select(START, F.explode(F.create_map("hi", F.lit(1), "lo", F.lit(0))).alias("node", "tied"))
    ties = ends.groupBy(START, "node").agg(F.sum("tied").alias("ties"), F.min("tied").alias("least"))
    return ties.where((F.col("ties") > 1) | ((F.col("ties") > 0) & (F.col("least") == 0))).isEmpty()


def coupling_components(prices: DataFrame, links: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """One row per priced zone and start: its component's smallest zone and size."""
    work, tasks = new_work_dir(prices.sparkSession, "coupling"), tasks_for(prices)
    prices = in_small_parts(prices, tasks, ZONE, START)
    nodes = priced(prices).where("p is not null").select(ZONE, START)
    coupled = (dc.link_spread(prices, dc.link_pairs(links), tasks)
               .where(F.col("price_diff") <= F.lit(float(tolerance)))
               .select(START, F.col("zone_hi").alias("hi"), F.col("zone_lo").alias("lo")))
    edges, rounds = materialize(coupled, f"{work}/round=0"), 0
    # Everything about a start stays in one task.
    while not _settled(edges := edges.repartition(tasks, START)):
        rounds += 1
        edges = materialize(_contracted(edges), f"{work}/round={rounds}")
    size = (F.count("*").over(Window.partitionBy(START, "lo")) + 1).alias("size")
    areas = (edges.select(START, F.array("hi", "lo").alias("zones"), F.col("lo").alias("first"), size)
             .select(F.explode("zones").alias(ZONE), START, "first", "size"))
    return (nodes.unionByName(areas, allowMissingColumns=True).repartition(tasks, START).groupBy(ZONE, START)
            .agg(F.coalesce(F.max("first"), ZONE).alias("component"), F.coalesce(F.max("size"), F.lit(1)).cast("bigint").alias("component_size")))
