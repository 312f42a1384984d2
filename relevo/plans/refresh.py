"""Stored match scores that follow the catalogue.

Scoring is the costly part, so a new catalogue only has the pairs of those
products scored again whose texts changed. The scores are published together
with digests of the texts they were made from, which tell what has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.operators.enrich import brands_side, descriptions_side
from relevo.operators.features import LEXICAL_FEATURES
from relevo.operators.skew import SALT, salted_left_join
from relevo.plans.common import SearchInputs
from relevo.session import materialize
from relevo.sources.published import publish, published

SCORE_COLUMNS = ("id", "labelled", *LEXICAL_FEATURES)
CATALOGUE_SCORES = ("brand_match", "description_match")


def text_digests(src: SearchInputs) -> DataFrame:
    """(product_uid, digest, n): how often each product has each description and brand text."""
    descriptions = descriptions_side(src.descriptions).select("product_uid", F.lit("description").alias("field"), F.col("description").alias("text"))
    brands = brands_side(src.attributes).select("product_uid", F.lit("brand").alias("field"), F.col("brand").alias("text"))
    digest = F.sha2(F.concat_ws(":", "field", "text"), 256)
    return descriptions.unionByName(brands).groupBy("product_uid", digest.alias("digest")).agg(F.count(F.lit(1)).alias("n"))


def store_match_scores(src: SearchInputs, table_dir: str) -> str:
    """Scores every kept pair and publishes the scores under `table_dir`."""

    def write(run: str) -> None:
        src.lexical_rows().select("product_uid", *SCORE_COLUMNS).write.parquet(f"{run}/scores")
        text_digests(src).write.parquet(f"{run}/texts")

    return publish(src.spark, table_dir, write)


def read_match_scores(src: SearchInputs, table_dir: str) -> DataFrame:
    """The lexical features published last, one row for each enriched pair."""
    return src.spark.read.parquet(f"{published(src.spark, table_dir)}/scores").select(*SCORE_COLUMNS)


def refresh_match_scores(src: SearchInputs, table_dir: str) -> DataFrame:
    """Brings the stored scores up to the catalogue of `src` and returns the pairs whose scores changed.

    The pairs must be those that were stored. Of a pair's rows the highest scores
    count: those before are named old_brand_match and old_description_match. New
    scores, digests and the list of changes are published together, so a run that
    fails leaves the old table, and running it again gives the same result.
    """
    spark = src.spark
    before = published(spark, table_dir)
    texts = materialize(text_digests(src), "text_digests")
    counts = texts.unionByName(spark.read.parquet(f"{before}/texts").withColumn("n", -F.col("n")))
    differing = counts.groupBy("product_uid", "digest").agg(F.sum("n").alias("n")).where("n != 0")
    changed = materialize(differing.select("product_uid").distinct().withColumn("changed", F.lit(True)), "changed_products")

    def marked(rows: DataFrame) -> DataFrame:
        return salted_left_join(rows, changed, "product_uid", src.product_splits, ("id",)).drop(SALT)

    stored = marked(spark.read.parquet(f"{before}/scores"))
    pairs = marked(src.kept_pairs()).where("changed").drop("changed")

    def best(rows: DataFrame, prefix: str = "") -> DataFrame:
        return rows.groupBy("id").agg(*[F.max(name).alias(prefix + name) for name in CATALOGUE_SCORES])

    def write(run: str) -> None:
        scored = materialize(src.lexical_rows_of(pairs).select("product_uid", *SCORE_COLUMNS), "changed_scores")
        stored.where("changed is null").drop("changed").unionByName(scored).write.parquet(f"{run}/scores")
        texts.write.parquet(f"{run}/texts")
        both = best(stored.where("changed"), "old_").join(best(scored), "id")
        differs = [F.col(name) != F.col(f"old_{name}") for name in CATALOGUE_SCORES]
        columns = [column for name in CATALOGUE_SCORES for column in (f"old_{name}", name)]
        both.where(differs[0] | differs[1]).select("id", *columns).write.parquet(f"{run}/changes")

    return spark.read.parquet(f"{publish(spark, table_dir, write)}/changes")
