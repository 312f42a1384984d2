"""Skew handling for equi-joins on a popular key.

Product popularity is Zipf-like: a handful of products can carry a large share
of all search pairs. A plain sort-merge join sends every pair of one product to
one task. `hot_key_splits` finds the keys whose row count exceeds an average
shuffle partition and decides into how many parts each should be cut;
`salted_left_join` then spreads the big side of those keys over that many
salts and replicates the small side's rows of those keys only.

The list of hot keys is bounded: at most `partitions` keys can each hold
more than 1/`partitions` of the rows, so collecting it to the driver is safe.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


# Keys with fewer rows than this fit one task comfortably and are never split.
MIN_ROWS_PER_PART = 100_000


def hot_key_splits(df: DataFrame, key: str, partitions: int | None = None,
                   max_splits: int | None = None, min_rows_per_part: int = MIN_ROWS_PER_PART) -> dict:
    """Maps each hot key to the number of parts its rows should be cut into.

    A key is hot when it holds more rows than an average shuffle partition
    (total / partitions) and more than `min_rows_per_part`; it gets one part
    per such share, at most `max_splits`. Counting uses partial aggregation,
    so only one row per key and task is shuffled; tables too small to hold a
    hot key stop after the total count.
    """
    parts = partitions or default_partitions(df)
    cap = max_splits or parts
    keyed = df.select(key).where(F.col(key).isNotNull())
    total = keyed.count()
    if total == 0 or parts <= 1 or total <= min_rows_per_part:
        return {}
    threshold = max(total / parts, float(min_rows_per_part))
    hot = (
        keyed.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > F.lit(threshold))
        .collect()
    )
    splits = {}
    for row in hot:
        n = min(cap, math.ceil(row["n"] / threshold))
        if n >= 2:
            splits[row[key]] = n
    return splits


def _split_count(key: str, splits: Mapping) -> Column:
    if not splits:
        return F.lit(1)
    pairs: list[Column] = []
    for k, n in sorted(splits.items()):
        pairs.extend([F.lit(k), F.lit(int(n))])
    return F.coalesce(F.create_map(*pairs)[F.col(key)], F.lit(1))


def salt_big_side(df: DataFrame, key: str, splits: Mapping, salt_by: Sequence[str]) -> DataFrame:
    """Adds a salt in [0, parts) from a hash of `salt_by`; 0 for keys that are not hot.

    The hash makes the salt deterministic, so recomputed tasks give the same rows.
    """
    n = _split_count(key, splits)
    return df.withColumn(SALT, F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), n).cast("int"))


def replicate_small_side(df: DataFrame, key: str, splits: Mapping) -> DataFrame:
    """Repeats each row of a hot key once per salt; other rows get salt 0."""
    n = _split_count(key, splits)
    return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), n - 1)))


def salted_left_join(left: DataFrame, right: DataFrame, key: str, splits: Mapping,
                     salt_by: Sequence[str]) -> DataFrame:
    """Left outer equi-join on `key`, with hot keys spread over several tasks.

    The left side must already carry the salt column if it was salted before
    (several joins can share one salt, and then the left side is shuffled once).
    The salt column stays on the result so that later joins can reuse it.
    Without hot keys this is a plain left join on `key`.
    """
    if not splits and SALT not in left.columns:
        return left.join(right, key, "left")
    if SALT not in left.columns:
        left = salt_big_side(left, key, splits, salt_by)
    return left.join(replicate_small_side(right, key, splits), [key, SALT], "left")


def left_join_hot(left: DataFrame, right: DataFrame, key: str, salt_by: Sequence[str]) -> DataFrame:
    """Left outer equi-join that looks for the hot keys of `left` itself and splits them."""
    return salted_left_join(left, right, key, hot_key_splits(left, key), salt_by).drop(SALT)
