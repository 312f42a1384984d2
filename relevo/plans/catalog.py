"""Queries over the product catalogue: attribute rows, brands and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.functions.text import is_missing_text
from relevo.operators import catalog as cat
from relevo.session import scratch_path
from relevo.sources.tables import ATTRIBUTES, DESCRIPTIONS, read_table


def _attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ATTRIBUTES)


def _descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, DESCRIPTIONS)


def drop_blank_attribute_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute rows with at least one non-null column, repeats kept."""
    return cat.drop_blank_rows(_attributes(spark, base_dir))


def normalize_attribute_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-blank attribute rows with every missing value replaced by the 'nan' marker."""
    return cat.normalize_values(cat.drop_blank_rows(_attributes(spark, base_dir)))


def brand_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """product_uid and normalized brand of every exact 'MFG Brand Name' row."""
    return cat.brand_rows(_attributes(spark, base_dir))


def product_brand_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, all values of brand-like attributes, sorted and space-joined."""
    return cat.concat_attributes(_attributes(spark, base_dir), ("brand",))


def attribute_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per product with its brand, colour family and material.

    A single grouped aggregate (partial aggregation per task) replaces a
    pivot; several values of one name resolve to the smallest.
    """
    rows = cat.normalize_values(cat.drop_blank_rows(_attributes(spark, base_dir)))
    rows = rows.where(F.col("product_uid").isNotNull())

    def value_of(name: str):
        return F.min(F.when(F.col("name") == name, F.col("value")))

    return rows.groupBy("product_uid").agg(
        value_of(cat.BRAND_ATTRIBUTE).alias("brand"),
        value_of("Color Family").alias("color_family"),
        value_of("Material").alias("material"),
        F.count(F.lit(1)).cast("int").alias("n_attributes"),
    )


def attribute_name_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct products per attribute name, with the name's share of all rows."""
    rows = cat.drop_blank_rows(_attributes(spark, base_dir))
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product_uid").alias("products"),
    )
    return counts.withColumn("share", F.col("rows") / total)


def validate_attributes(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Profiles attribute rows per name and quarantines blank and keyless rows.

    Rows are first counted per distinct (name, product_uid, value), so a
    popular name is reduced map-side before its final group; `repeated` is
    the rows beyond the first of each combination. Blank and keyless rows are
    written as Parquet to `quarantine_dir`, which must not exist yet (a fresh
    folder under the session's checkpoint directory by default).
    """
    attrs = _attributes(spark, base_dir)
    target = quarantine_dir or scratch_path(spark, "attribute_quarantine")
    attrs.where(F.col("product_uid").isNull()).write.parquet(target)

    combos = attrs.groupBy("name", "product_uid", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("product_uid").isNull() & F.col("value").isNull() & F.col("name").isNull()
    return combos.groupBy("name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("product_uid").isNull(), F.col("n")).otherwise(0)).alias("null_uid"),
        F.sum(F.when(is_missing_text("value"), F.col("n")).otherwise(0)).alias("missing_value"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank"),
    ).select(
        "name",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "null_uid", "missing_value", "repeated", "blank")],
    )


def conflicting_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with two or more distinct usable description texts.

    Texts are compared through their SHA-256 digest, so the shuffle carries
    32 bytes per row instead of the whole text.
    """
    desc = _descriptions(spark, base_dir).where(F.col("product_uid").isNotNull())
    digest = F.when(~is_missing_text("product_description"), F.sha2(F.col("product_description"), 256))
    per_text = desc.groupBy("product_uid", digest.alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    per_product = per_text.groupBy("product_uid").agg(
        F.count("digest").cast("int").alias("n_texts"),
        F.sum("n").cast("int").alias("n_rows"),
    )
    return per_product.where(F.col("n_texts") >= 2)


def description_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop-word-free tokens of every description row and their count."""
    return cat.description_tokens(_descriptions(spark, base_dir))


def description_length_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, empties, maximum, total and exact lower percentiles of description token counts."""
    sizes = cat.description_tokens(_descriptions(spark, base_dir)).select("n_tokens")

    def pct(p: float):
        return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY n_tokens)").cast("int")

    return sizes.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("n_tokens") == 0, 1)).alias("empty"),
        F.max("n_tokens").cast("int").alias("max_tokens"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("bigint").alias("total_tokens"),
        pct(0.5).alias("p50"),
        pct(0.9).alias("p90"),
        pct(0.99).alias("p99"),
    )

