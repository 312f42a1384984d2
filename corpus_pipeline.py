"""Prepares a document table for language-model training, in stages that each write their result.

    run(spark, folder) -> DataFrame

applies the stages to folder/documents.parquet. Every stage is written as
Parquet under the checkpoint folder and read again by the next one, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm import decontamination, near_duplicates, packing, quality, secret_scan
from relevo.session import limit_text_batches, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model rejects. It is fitted to the rated documents of the folder."""
    limit_text_batches(spark)
    rated = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = quality.fit_grades(rated, quality.rated_quality(spark.read.parquet(f"{sf_dir}/labels.parquet")), n_grades=3)
    return quality.grade_documents(docs, model).where("accepted").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest doc_id, of each group of near copies."""
    limit_text_batches(spark)
    groups = near_duplicates.group_near_duplicates(docs, size=5, percent=80)
    return docs.join(groups.where("not kept").select("doc_id").hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a passage of a benchmark item."""
    limit_text_batches(spark)
    found = decontamination.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where("found.n_hit = 0").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every credential inside the texts by [secret]; n_chars follows the new text."""
    limit_text_batches(spark)
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assigns all documents to training sequences of 4,096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.cut_documents(docs, vocabulary, capacity=4096, end_id=1), capacity=4096)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret redaction", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
