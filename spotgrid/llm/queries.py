"""Jobs over a folder of corpus tables: each reads whole tables and returns one row per document or query."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid import session
from spotgrid.llm import bpe, codebooks, collocations, licences, mixing, neighbours, pieces, quality, secret_scan, sharding, simhash, topk

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = [5, 2, 1]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(spark: SparkSession, folder: str | None = None) -> bpe.Tokenizer:
    """The 50k byte-level tokenizer of a folder, by default the one TOKENIZER_DIR names."""
    return bpe.Tokenizer(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def source_weights() -> Column:
    """The weight of the source at ``place``."""
    return F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)),
                        (F.pmod(F.col("place"), F.lit(len(SOURCE_WEIGHTS))) + 1).cast("int"))


def digests(encoded: DataFrame, separator: str) -> DataFrame:
    """Token count and digests of ids and text of documents that were encoded and decoded again."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", separator), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to byte-level BPE and decode it again."""
    return digests(tokenizer(spark).round_trip(table(spark, tables_dir, "documents").select("doc_id", "text")), ",")


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to SentencePiece pieces and decode it again."""
    model = pieces.PieceTokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    return digests(model.round_trip(table(spark, tables_dir, "documents").select("doc_id", "text")), " ")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), words=3, distance=3)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mixture of the sources takes."""
    sized = mixing.sized_documents(table(spark, tables_dir, "documents"))
    plan = mixing.mixture(sized, source_weights(), share=1.5, most=2.0).withColumnRenamed("source", "mix_source")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("mix_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * mixing.copies(F.col("hash"), F.col("size"))).alias("taken"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned without the held-out fifth."""
    docs, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = quality.QualityModel(docs, labels.where(~quality.held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", quality.held_out(docs.doc_id).alias("held_out"), model.score(docs.text).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_FROM).cast("int"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and positions."""
    return secret_scan.scan_digest(table(spark, tables_dir, "documents"))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector with all others."""
    return topk.top_inner_products(table(spark, tables_dir, "embeddings"), F.col("id") % 20 == 0, k=20, scale=64.0)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest neighbours found for every hundredth vector among all others."""
    return neighbours.nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("id") % 100 == 0,
                                         k=10, curves=8, window=0.1)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words most belong together."""
    return collocations.collocations(table(spark, tables_dir, "documents"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every vector, with its squared error and that of all vectors of its label."""
    folder = session.new_work_dir(spark, "vector-codes")
    rows = table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), "label", "embedding")
    whole = codebooks.whole_vectors(rows, F.col("embedding"), parts=16, scale=256.0).select("id", "label", "v")
    whole = session.materialize(whole, f"{folder}/vectors")
    books = codebooks.Codebooks.fit(whole, parts=16, entries=64, rounds=2)
    coded = session.materialize(books.encode(whole).drop("v"), f"{folder}/codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    hex_code = F.array_join(F.transform("code", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")), "")
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"), hex_code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def licence_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents state, with how closely they match a known notice."""
    return licences.licence_matches(table(spark, tables_dir, "documents"), licences.template_table(spark), threshold=0.8)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, no shard above 16 MiB of text unless it is one document."""
    return sharding.sharded(table(spark, tables_dir, "documents"), limit=16 << 20)
