"""Queries comparing stored embedding vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.functions.vectors import as_doubles, cosine_similarity, euclidean_distance
from relevo.sources.tables import read_table

EMBEDDINGS = "embeddings"


def consecutive_vectors(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Pairs each vector with the one whose key is one higher (an equi-join on key + 1)."""
    a = embeddings.select(F.col(key).alias("vec_id_a"), as_doubles(vector).alias("a"))
    b = embeddings.select(F.col(key).alias("vec_id_b"), as_doubles(vector).alias("b"))
    return a.join(b, F.col("vec_id_b") == F.col("vec_id_a") + 1, "inner")


def embedding_cosine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine similarity of each stored vector with the next one."""
    pairs = consecutive_vectors(read_table(spark, base_dir, EMBEDDINGS))
    return pairs.select("vec_id_a", "vec_id_b", cosine_similarity("a", "b").alias("cosine"))


def embedding_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Euclidean distance of each stored vector to the next one, the shorter zero-padded."""
    pairs = consecutive_vectors(read_table(spark, base_dir, EMBEDDINGS))
    return pairs.select("vec_id_a", "vec_id_b", euclidean_distance("a", "b").alias("distance"))
