"""Operators on the product catalogue: attribute rows and descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.functions.keys import whole_number
from relevo.functions.text import MISSING_TEXT, fill_missing_text, is_missing_text, remove_stop_words, tokenize

BRAND_ATTRIBUTE = "MFG Brand Name"


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drops rows in which every column is null; all other rows, repeats included, stay."""
    return df.dropna(how="all")


def cast_key(df: DataFrame, col: str = "product_uid") -> DataFrame:
    """Turns a float- or text-typed key (100001.0, '100001.0') back into a 64-bit integer."""
    return df.withColumn(col, whole_number(col))


def normalize_values(attributes: DataFrame, col: str = "value", missing: str = MISSING_TEXT) -> DataFrame:
    """Attribute values as text, a null or missing-value text becoming `missing`."""
    return attributes.withColumn(col, fill_missing_text(F.col(col).cast("string"), missing))


def select_attribute(attributes: DataFrame, name: str = BRAND_ATTRIBUTE, alias: str = "brand",
                     key: str = "product_uid") -> DataFrame:
    """Key and value of the rows whose attribute name equals `name` exactly.

    Values are normalized; rows without a key are dropped since they can never join.
    """
    rows = attributes.where((F.col("name") == name) & F.col(key).isNotNull())
    return rows.select(F.col(key), fill_missing_text(F.col("value")).alias(alias))


def brand_rows(attributes: DataFrame) -> DataFrame:
    """One row per brand attribute row: product_uid, brand."""
    return select_attribute(attributes, BRAND_ATTRIBUTE, "brand")


def concat_attributes(attributes: DataFrame, name_contains: Sequence[str] = ("brand",),
                      key: str = "product_uid") -> DataFrame:
    """Per product, all values of attributes whose name contains a keyword (any case).

    Values are sorted by code point and joined by one space, repeats included.
    Rows are first counted per (product, value), so only distinct values of a
    product travel to the final group; a product with many repeated rows does
    not grow the collected list.
    """
    name = F.lower(F.col("name"))
    matches = F.lit(False)
    for word in name_contains:
        matches = matches | name.contains(word.lower())
    rows = drop_blank_rows(attributes).where(F.col(key).isNotNull() & matches)
    values = rows.select(F.col(key), fill_missing_text(F.col("value")).alias("value"))
    counted = values.groupBy(key, "value").agg(F.count(F.lit(1)).alias("n"))
    grouped = counted.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("value", "n"))).alias("vals"),
        F.sum("n").cast("int").alias("n_values"),
    )
    repeated = F.flatten(F.transform("vals", lambda v: F.array_repeat(v["value"], v["n"].cast("int"))))
    return grouped.select(key, F.array_join(repeated, " ").alias("brand_text"), "n_values")


def description_tokens(descriptions: DataFrame, text_col: str = "product_description") -> DataFrame:
    """Tokens of each description row with English stop words removed, and their count."""
    tokens = remove_stop_words(tokenize(F.col(text_col)))
    return descriptions.select("product_uid", tokens.alias("tokens")).withColumn(
        "n_tokens", F.size("tokens").cast("int")
    )


def product_text_status(descriptions: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per product, how many description and brand rows it has and how many are usable.

    Columns: product_uid, desc_rows, desc_usable, brand_rows, brand_usable. Both
    sides are counted with partial aggregation before the shuffle and joined
    on one row per product.
    """
    desc = (
        descriptions.where(F.col("product_uid").isNotNull())
        .groupBy("product_uid")
        .agg(
            F.count(F.lit(1)).alias("desc_rows"),
            F.count(F.when(~is_missing_text("product_description"), 1)).alias("desc_usable"),
        )
    )
    brands = (
        attributes.where((F.col("name") == BRAND_ATTRIBUTE) & F.col("product_uid").isNotNull())
        .groupBy("product_uid")
        .agg(
            F.count(F.lit(1)).alias("brand_rows"),
            F.count(F.when(~is_missing_text("value"), 1)).alias("brand_usable"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return desc.join(brands, "product_uid", "full").select(
        "product_uid",
        F.coalesce("desc_rows", zero).alias("desc_rows"),
        F.coalesce("desc_usable", zero).alias("desc_usable"),
        F.coalesce("brand_rows", zero).alias("brand_rows"),
        F.coalesce("brand_usable", zero).alias("brand_usable"),
    )
