"""Mix sources to target weights by hash thresholds.

Each document has a fixed hash.  A source whose target is a fraction of its size tries its
documents in the order of that hash and takes each that still fits the budget, so a very
long document is passed over and what it would have used goes to later ones.  Reruns agree,
and no table is sorted: words are summed by source and hash bucket, all documents before the
bucket where the budget runs out are taken, the next few are tried one by one, and the rest of
the source follows with the budget left, without the documents that are larger.

Defined results: a null text has size 0; a null source is a source of its own.  Rows
equal in id and text share a hash and are taken together.  A source without words
has the target 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spotgrid import session

HASH_BITS, LEVEL_BITS = 60, 12
FEW = 256  # documents from a boundary on that are tried one by one


def word_count(text: Column) -> Column:
    """long: the number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_hash(doc_id: Column, text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - HASH_BITS)


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``.

    ``share`` times all words are dealt out by weight; no source gets more than
    ``most`` times its size, and what it leaves is dealt out among the others.  With the
    sources in order of how soon they are full, the highest level reached when all
    before one are full is the common one.  There is one row per source.
    """
    full = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_first())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everywhere) * F.lit(float(share))
              - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everywhere))
            .withColumn("target", F.least(full, F.col("weight") * F.col("level"))).drop("level"))


def stretches(sized: DataFrame, todo: DataFrame) -> DataFrame:
    """Add to ``todo(source, budget, low, high)`` how far its documents fit: ``cut, left, stop``.

    Of the documents hashed from ``low`` to ``high``, those no larger than the budget are summed
    by hash bucket.  All before ``cut`` fit and leave ``left``.  Those from there to ``stop`` are
    few and not settled; if the bucket at ``cut`` has many, it is the ``crowded`` one.
    """
    step = F.greatest(F.shiftright(F.col("high") - F.col("low"), LEVEL_BITS), F.lit(1).cast("long"))
    counts = (fitting(sized, todo.withColumn("step", step), "low", "high", "budget")
              .groupBy("source", "budget", "step", F.expr("low + (hash - low) div step * step").alias("start"))
              .agg(F.sum("size").alias("words"), F.count("*").alias("documents")))
    of_source = Window.partitionBy("source")
    so_far, seen = (F.sum(c).over(of_source.orderBy("start")) for c in ("words", "documents"))
    summed = counts.withColumns({"so_far": so_far, "seen": seen})
    first = F.min(F.when(F.col("so_far") > F.col("budget"), F.struct(
        "start", (F.col("so_far") - F.col("words")).alias("words"), (F.col("seen") - F.col("documents")).alias("seen"))))
    few = F.col("seen") - F.col("first.seen") <= FEW
    cuts = (summed.withColumn("first", first.over(of_source)).groupBy(F.col("source").alias("cut_source")).agg(
        F.first("first").alias("first"), F.sum("words").alias("words"), F.first("step").alias("step"),
        F.max(F.when((F.col("start") >= F.col("first.start")) & few, F.col("start") + F.col("step"))).alias("few_to")))
    return todo.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        "source", "budget", "low", F.coalesce("first.start", "high").alias("cut"),
        (F.col("budget") - F.coalesce("first.words", "words", F.lit(0))).alias("left"),
        F.least("high", F.coalesce("few_to", F.col("first.start") + F.col("step"), "high")).alias("stop"),
        F.coalesce(F.col("first").isNotNull() & F.col("few_to").isNull() & (F.col("step") > 1), F.lit(False)).alias("crowded"))


def fitting(sized: DataFrame, parts: DataFrame, low: str, high: str, budget: str) -> DataFrame:
    """The documents of each source's hash range that are no larger than its budget."""
    parts = parts.withColumnRenamed("source", "part_source")
    return sized.join(parts, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("hash") >= F.col(low))
                      & (F.col("hash") < F.col(high)) & (F.col("size") <= F.col(budget)))


def singly_taken(sized: DataFrame, parts: DataFrame) -> DataFrame:
    """``single_source, singly``: the hashes from ``cut`` to ``stop`` that still fit, in hash order, and the budget then."""
    rows = (fitting(sized, parts, "cut", "stop", "left")
            .groupBy("source", "left", "hash").agg(F.sum("size").alias("size"))
            .groupBy("source", "left").agg(F.sort_array(F.collect_list(F.struct("hash", "size"))).alias("rows")))

    def take(state: Column, row: Column) -> Column:
        return F.when(row["size"] <= state["budget"], F.struct(
            (state["budget"] - row["size"]).alias("budget"),
            F.array_append(state["taken"], row["hash"]).alias("taken"))).otherwise(state)

    start = F.struct(F.col("left").alias("budget"), F.array().cast("array<bigint>").alias("taken"))
    return rows.select(F.col("source").alias("single_source"), F.aggregate("rows", start, take).alias("singly"))


def fill(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """The documents that fit each source's budget, tried in hash order: ``source, ranges, singles``.

    A document is taken if its hash is in ``singles``, or in one of ``ranges(low, high, largest)``
    and it has at most ``largest`` words.
    """
    folder, end = session.new_work_dir(sized.sparkSession, "mixing"), F.lit(1 << HASH_BITS)
    todo, done = budgets.select("source", "budget", F.lit(0).cast("long").alias("low"), end.alias("high")), []
    while not done or not todo.isEmpty():
        parts = session.materialize(stretches(sized, todo), f"{folder}/stretches-{len(done)}")
        singles = singly_taken(sized, parts.where("not crowded and cut < stop"))
        done.append(session.materialize(
            parts.join(singles, F.col("source").eqNullSafe(F.col("single_source")), "left").drop("single_source"),
            f"{folder}/taken-{len(done)}"))
        # A crowded bucket is searched in finer ones; otherwise the rest of the source is next.
        todo = done[-1].where(F.col("crowded") | (F.col("stop") < end)).select(
            "source", F.coalesce("singly.budget", "left").alias("budget"),
            F.when(F.col("crowded"), F.col("cut")).otherwise(F.col("stop")).alias("low"),
            F.when(F.col("crowded"), F.col("stop")).otherwise(end).alias("high"))
    taken = F.struct("low", F.col("cut").alias("high"), F.col("budget").alias("largest"))
    return reduce(DataFrame.unionByName, done).groupBy("source").agg(
        F.collect_list(F.when(F.col("low") < F.col("cut"), taken)).alias("ranges"),
        F.flatten(F.collect_list("singly.taken")).alias("singles"))


def mixture(sized: DataFrame, weights: Column, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: ``source, source_size, target, whole, ranges, singles``.

    ``sized(source, hash, size)`` is a stored table.  ``weights`` is an expression over
    ``place``, the source's position by code point from 0, null last, and ``source``.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("place", place).withColumn("weight", weights))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    aims = session.materialize(
        targets(sources, share, most).withColumn("whole", whole)
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")),
        session.new_work_dir(sized.sparkSession, "mixing-targets"))
    extra = fill(sized, aims.where("budget > 0")).withColumnRenamed("source", "extra_source")
    plan = aims.join(extra, F.col("source").eqNullSafe(F.col("extra_source")), "left").select(
        "source", "source_size", "target", "whole", "ranges", "singles")
    # As a stored table its size is known, so a join with it need not shuffle the documents by source.
    return session.materialize(plan, session.new_work_dir(sized.sparkSession, "mixture"))


def copies(hash_: Column, size: Column) -> Column:
    """long: how often the mixture takes the document of a hash and size, beside its source's row."""
    extra = F.array_contains("singles", hash_) | F.exists(
        "ranges", lambda r: (hash_ >= r.low) & (hash_ < r.high) & (size <= r.largest))
    return F.col("whole") + F.coalesce(extra, F.lit(False)).cast("long")


def sized_documents(docs: DataFrame) -> DataFrame:
    """The stored columns ``doc_id, source, hash, size`` of ``docs(doc_id, source, text)``."""
    return session.materialize(
        docs.select("doc_id", "source", document_hash(docs.doc_id, docs.text).alias("hash"),
                    word_count(docs.text).alias("size")),
        session.new_work_dir(docs.sparkSession, "sizes"))


def mixed(docs: DataFrame, weights: Column, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents as the mixture takes them: left out, once, or repeated."""
    plan = mixture(sized_documents(docs), weights, share, most).select(
        F.col("source").alias("mix_source"), "whole", "ranges", "singles")
    taken = docs.select(F.struct("*").alias("row"), F.col("source").alias("of_source"),
                        document_hash(docs.doc_id, docs.text).alias("hash"), word_count(docs.text).alias("size"))
    return (taken.join(plan, F.col("of_source").eqNullSafe(F.col("mix_source")))
            .select("row", F.explode(F.array_repeat(F.lit(0), copies(F.col("hash"), F.col("size")).cast("int"))))
            .select("row.*"))
