"""Operators on search-pair tables: union, copy removal, labels and splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR_COLUMNS = ("id", "product_uid", "product_title", "search_term", "searched_at", "logged_at")


def labelled_rows(train_pairs: DataFrame) -> DataFrame:
    """Labelled pairs in the common pair layout, with `labelled` true."""
    cols = [F.col(c) for c in PAIR_COLUMNS]
    return train_pairs.select(*cols, F.col("relevance"), F.lit(True).alias("labelled"))


def unlabelled_rows(test_pairs: DataFrame) -> DataFrame:
    """Unlabelled pairs in the common pair layout: null `relevance`, `labelled` false."""
    cols = [F.col(c) for c in PAIR_COLUMNS]
    return test_pairs.select(
        *cols, F.lit(None).cast("string").alias("relevance"), F.lit(False).alias("labelled")
    )


def label_pairs(train_pairs: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Stacks labelled and unlabelled pairs with a `labelled` flag."""
    return labelled_rows(train_pairs).unionByName(unlabelled_rows(test_pairs))


def earliest_copies(pairs: DataFrame, key: str = "id", order: str = "logged_at",
                    tie_breakers: tuple[str, ...] = ()) -> DataFrame:
    """Keeps, per key, the row with the earliest `order` value (the first delivered copy).

    A row_number window filtered to 1 lets Spark insert a per-partition group
    limit before the shuffle, so re-delivered copies are dropped map-side.
    Copies of a pair differ in their logging time, so no tie-breaker is needed
    by default; passing none also lets Catalyst prune unused columns from the
    scan.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_breakers])
    return pairs.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def parse_relevance(text: Column | str) -> Column:
    """The text grade as a double after trimming ASCII white space; null when not a number."""
    t = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(t, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")
    numeric = trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return F.when(numeric, trimmed.try_cast("double"))


def holdout_bucket(key: Column | str, seed: int = 42) -> Column:
    """0..99 from the first 8 hex digits of md5('<key>:<seed>'), read as unsigned."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(k.cast("string"), F.lit(f":{seed}")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100)).cast("int")


def holdout_side(key: Column | str, train_share: int = 70, seed: int = 42) -> Column:
    """'train' for a key whose bucket is below `train_share`, else 'holdout'; stable across runs."""
    return F.when(holdout_bucket(key, seed) < train_share, "train").otherwise("holdout")


def split_holdout(df: DataFrame, key: str | None = "id", train_share: int = 70, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Splits rows into disjoint train and hold-out sides.

    With a key the sides come from a hash of the key: they do not depend on
    partitioning and all rows of one key land on the same side. Without one,
    Spark's seeded randomSplit is used, which repeats only for the same
    partitioning of the input.
    """
    if key is None:
        train, holdout = df.randomSplit([train_share / 100, 1 - train_share / 100], seed)
        return train, holdout
    side = holdout_side(key, train_share, seed)
    return df.where(side == "train"), df.where(side == "holdout")
