"""Small samples to train on that cost little to choose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_by_hash(rows: DataFrame, value: str, key: str | Column, size: int) -> DataFrame:
    """`value` of `size` rows with different keys, those with the smallest key hashes, or of all if there are fewer.

    Only hashes travel to find the limit, and then the chosen values, so the
    sample costs the same however long the values are. Of rows with one key the
    smallest value counts, so the sample repeats from any layout of the input.
    """
    hashed = rows.select(F.xxhash64(key).alias("_hash"), value)
    least = hashed.select("_hash").distinct().orderBy("_hash").limit(size)
    limit = least.agg(F.max("_hash")).first()[0]
    chosen = hashed.where(F.col("_hash") <= F.lit(limit).cast("long"))
    return chosen.groupBy("_hash").agg(F.min(value).alias(value)).drop("_hash")
