"""Deal documents into shards of bounded size by extendible hashing.

A shard holds the documents whose hashes start with its bits.  Only a shard above the byte
limit is split, on one more bit, until every shard fits; shards that fit never move.
Bytes are summed in one pass for the next ``LEVEL`` bits of all oversized shards, so few
passes are needed, and only over the documents of oversized shards.

Defined results: a null text has no bytes.  Repeated rows are dealt apart like others, since
the lower half of a hash comes from the row's number.  A document larger than the limit is
alone in its shard.  An empty table has no shards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotgrid import session

LEVEL = 8


def prefix(depth: int, hash_: str | Column = "hash") -> Column:
    """The first ``depth`` bits of a 64-bit hash, as a number."""
    return F.shiftrightunsigned(hash_, 64 - depth) if depth else F.lit(0).cast("long")


def shards(sized: DataFrame, limit: int) -> DataFrame:
    """The shards of a stored table ``sized(hash, bytes)``: ``depth, bits, shard_bytes, documents``."""
    folder = session.new_work_dir(sized.sparkSession, "shards")
    measures = [F.sum("bytes").alias("shard_bytes"), F.count("*").alias("documents")]
    fits = (F.col("shard_bytes") <= limit) | (F.col("documents") == 1)
    whole = session.materialize(
        sized.agg(*measures).where("documents > 0").select(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("bits"),
                                                           "shard_bytes", "documents"), f"{folder}/depth-0")
    found, large, depth = [whole.where(fits)], whole.where(~fits), 0
    while depth < 64 and not large.isEmpty():
        inside = sized.join(large.select("bits"), prefix(depth) == F.col("bits"), "left_semi")
        cells = inside.groupBy(prefix(depth + LEVEL).alias("cell")).agg(*measures)
        # Each cell counts towards its own shard and those that it is split from.
        above = F.explode(F.transform(F.sequence(F.lit(0), F.lit(LEVEL - 1)), lambda up: F.struct(
            (F.lit(depth + LEVEL) - up).alias("depth"), F.call_function("shiftright", F.col("cell"), up).alias("bits"))))
        split = (cells.withColumn("at", above).groupBy("at.depth", "at.bits")
                 .agg(F.sum("shard_bytes").alias("shard_bytes"), F.sum("documents").alias("documents")))
        split = session.materialize(split, f"{folder}/depth-{depth + LEVEL}")
        parents = split.where(~fits).select((F.col("depth") + 1).alias("depth"), F.explode(F.array(
            F.shiftleft("bits", 1), F.shiftleft("bits", 1) + 1)).alias("bits"))
        reachable = split.where(F.col("depth") == depth + 1).unionByName(
            split.join(parents, ["depth", "bits"], "left_semi"))
        depth += LEVEL
        found.append(reachable.where(fits if depth < 64 else fits | (F.col("depth") == 64)))
        large = reachable.where(~fits & (F.col("depth") == depth))
    return reduce(DataFrame.unionByName, found)


def sharded(docs: DataFrame, limit: int) -> DataFrame:
    """The shard of every document: ``doc_id, bytes, shard`` (its bits as text) and ``shard_bytes``."""
    spark = docs.sparkSession
    folder = session.new_work_dir(spark, "sharded")
    low = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND((1 << 32) - 1)
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 32), 32)
    sized = session.materialize(
        docs.select("doc_id", high.bitwiseOR(low).alias("hash"),
                    F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")), f"{folder}/documents")
    directory = session.materialize(shards(sized, limit), f"{folder}/directory")
    depths = sorted(r.depth for r in directory.select("depth").distinct().collect())  # at most 65
    if not depths:
        return sized.select("doc_id", "bytes", F.lit("").alias("shard"), "bytes").toDF("doc_id", "bytes", "shard", "shard_bytes")
    places = F.explode(F.array(*(F.struct(F.lit(d).alias("depth"), prefix(d).alias("bits")) for d in depths)))
    return (sized.select("doc_id", "bytes", places.alias("place")).select("doc_id", "bytes", "place.*")
            .join(directory, ["depth", "bits"])
            .select("doc_id", "bytes", F.substr(F.lpad(F.bin("bits"), 64, "0"), 65 - F.col("depth")).alias("shard"), "shard_bytes"))


def write_shards(docs: DataFrame, limit: int, path: str) -> None:
    """Write the documents to a new table with a folder per shard; rows of one id share a shard."""
    shard = sharded(docs, limit).groupBy("doc_id").agg(F.min("shard").alias("shard"))
    shard = shard.select(F.col("doc_id").alias("of_doc"), F.concat(F.lit("b"), "shard").alias("shard"))
    (docs.join(shard, docs.doc_id.eqNullSafe(shard.of_doc)).drop("of_doc")
     .repartition("shard").write.partitionBy("shard").parquet(path))
