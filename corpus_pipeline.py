"""Prepare the documents of a corpus for language-model training, stage by stage.

Poor texts go, one of each group of near copies stays, secrets are masked, the sources are
mixed to their weights, and what is left is encoded.  Each stage is a function of
(spark, docs, sf_dir); its result is written as Parquet and read again as the next one's
documents, so a lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotgrid import session
from spotgrid.llm import mixing, quality, queries, secret_scan, simhash


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the table ``labels`` rejects."""
    model = quality.QualityModel(docs, queries.table(spark, sf_dir, "labels"))
    return docs.where(model.score(docs.text) >= quality.KEEP_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.one_per_group(docs, words=3, distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by its kind."""
    masked = docs.withColumn("text", secret_scan.mask_secrets(docs.text))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until each source has its share of words."""
    return mixing.mixed(docs, queries.source_weights(), share=1.5, most=2.0)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into token ids."""
    encoded = queries.tokenizer(spark).encode(docs.select("doc_id", "source", "text"))
    return encoded.select("doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", drop_near_copies),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the encoded corpus."""
    docs, folder = queries.table(spark, sf_dir, "documents"), session.new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = session.materialize(stage(spark, docs, sf_dir), f"{folder}/stage-{k}")
    return docs
