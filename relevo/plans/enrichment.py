"""Queries over enriched pairs: joins, word-match features and coverage reports.

Every function takes a SparkSession and the folder holding the input tables
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.functions.text import NO_BRAND, token_match_score, tokenize
from relevo.operators.catalog import concat_attributes, product_text_status
from relevo.operators.enrich import (
    attach_brands,
    attach_descriptions,
    brands_side,
    descriptions_side,
    enrich_with_sides,
    restrict_to_products,
)
from relevo.operators.features import FEATURE_SET_A, LEXICAL_FEATURES, with_pair_tokens
from relevo.operators.model import assemble_features
from relevo.operators.pairs import parse_relevance, unlabelled_rows
from relevo.operators.skew import salted_left_join
from relevo.plans.common import inputs, numeric_label
from relevo.session import materialize

ENRICHED_COLUMNS = ("id", "labelled", "product_uid", "search_term", "product_title", "description", "brand")


def enrich_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept pair with its product description and brand, marker-filled."""
    src = inputs(spark, base_dir)
    return src.enriched(src.kept_pairs()).select(*ENRICHED_COLUMNS)


def join_pair_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unlabelled pair row (copies kept) left-joined to its description rows."""
    src = inputs(spark, base_dir)
    rows = attach_descriptions(
        unlabelled_rows(src.test_pairs), descriptions_side(src.descriptions), src.product_splits
    )
    return rows.select("id", "logged_at", "product_uid", "description")


def join_pair_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unlabelled pair row (copies kept) left-joined to its brand rows."""
    src = inputs(spark, base_dir)
    rows = attach_brands(unlabelled_rows(src.test_pairs), brands_side(src.attributes), src.product_splits)
    return rows.select("id", "logged_at", "product_uid", "brand")


def brand_match_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-match score of each kept pair's search phrase against its brand text."""
    src = inputs(spark, base_dir)
    rows = with_pair_tokens(src.enriched(src.kept_pairs(), descriptions=False, text=True, tokens=True))
    score = token_match_score("query_tokens", "brand_tokens", ignore_case=False)
    return rows.select("id", "brand", score.alias("brand_match"))


def brand_text_match_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-match score of each kept pair's phrase against all brand-like attribute values of its product.

    Uses the per-product text of every attribute whose name mentions brand
    (any case), so 'mfg brand name' and compatible-brand rows count too; a
    product without such rows gets the 'empty' marker. The per-product table
    has one row per product, so pairs are not multiplied.
    """
    src = inputs(spark, base_dir)
    texts = concat_attributes(src.attributes, ("brand",)).select(
        "product_uid", "brand_text", tokenize("brand_text").alias("brand_text_tokens")
    )
    joined = salted_left_join(src.kept_pairs(), texts, "product_uid", src.product_splits, ("id",)).drop("_salt")
    rows = with_pair_tokens(joined).withColumns(
        {
            "brand_text": F.coalesce("brand_text", F.lit(NO_BRAND)),
            "brand_text_tokens": F.coalesce("brand_text_tokens", F.array(F.lit(NO_BRAND))),
        }
    )
    score = token_match_score("query_tokens", "brand_text_tokens", ignore_case=False)
    return rows.select("id", "brand_text", score.alias("brand_text_match"))


def description_match_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-match score of each kept pair's search phrase against its stop-word-free description."""
    src = inputs(spark, base_dir)
    rows = with_pair_tokens(src.enriched(src.kept_pairs(), brands=False, text=False, tokens=True))
    score = token_match_score("query_tokens", "description_tokens", ignore_case=False)
    return rows.select("id", score.alias("description_match"))


def lexical_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four word-match features of every enriched pair row."""
    return inputs(spark, base_dir).lexical_rows().select("id", "labelled", *LEXICAL_FEATURES)


def zero_match_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept pairs whose phrase matches nothing in title, brand or description on any row."""
    rows = inputs(spark, base_dir).lexical_rows()
    total = F.col("title_match") + F.col("brand_match") + F.col("description_match")
    # A kept id names one product, so grouping by (product_uid, id) reuses the
    # join's partitioning on product_uid instead of shuffling again by id.
    per_id = rows.groupBy("product_uid", "id").agg(
        F.max(total).alias("best"),
        F.any_value("labelled").alias("labelled"),
        F.any_value("search_term").alias("search_term"),
    )
    return per_id.where(F.col("best") == 0).select("id", "labelled", "product_uid", "search_term")


def _pairs_with_status(src) -> DataFrame:
    """Kept pairs with their product's description and brand row counts.

    The status table has one row per product, so the join does not multiply
    pairs; hot products are salted like the enrichment joins.
    """
    status = product_text_status(src.descriptions, src.attributes)
    joined = salted_left_join(src.kept_pairs(), status, "product_uid", src.product_splits, ("id",))
    zero = F.lit(0).cast("bigint")
    return joined.drop("_salt").withColumns(
        {c: F.coalesce(F.col(c), zero) for c in ("desc_rows", "desc_usable", "brand_rows", "brand_usable")}
    ).withColumn(
        "rows_out", F.greatest(F.col("desc_rows"), F.lit(1)) * F.greatest(F.col("brand_rows"), F.lit(1))
    )


def enrichment_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per labelled flag: kept pairs, pairs falling back to markers, and multiplied pairs."""
    rows = _pairs_with_status(inputs(spark, base_dir))
    return rows.groupBy("labelled").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("desc_rows") == 0, 1)).alias("no_description"),
        F.count(F.when((F.col("desc_rows") > 0) & (F.col("desc_usable") == 0), 1)).alias("nan_description"),
        F.count(F.when(F.col("brand_rows") == 0, 1)).alias("no_brand"),
        F.count(F.when((F.col("brand_rows") > 0) & (F.col("brand_usable") == 0), 1)).alias("nan_brand"),
        F.count(F.when(F.col("rows_out") > 1, 1)).alias("multiplied"),
    )


def scored_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the scoring job emits for unlabelled pairs, counted without materializing them."""
    rows = _pairs_with_status(inputs(spark, base_dir)).where(~F.col("labelled"))
    return rows.agg(
        F.coalesce(F.sum("rows_out"), F.lit(0)).cast("bigint").alias("scored_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count(F.when(F.col("rows_out") > 1, 1)).alias("multiplied_ids"),
    )


def products_without_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searched products that have neither a usable description nor a usable brand."""
    src = inputs(spark, base_dir)
    searched = (
        src.all_rows()
        .where(F.col("product_uid").isNotNull())
        .select("product_uid", "id")
        .distinct()
        .groupBy("product_uid")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    status = product_text_status(src.descriptions, src.attributes)
    joined = searched.join(status, "product_uid", "left")
    missing = (F.coalesce(F.col("desc_usable"), F.lit(0)) == 0) & (F.coalesce(F.col("brand_usable"), F.lit(0)) == 0)
    return joined.where(missing).select("product_uid", "pairs")


def preview_pairs(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first `n` enriched labelled rows by id, brand and description.

    Enrichment never drops an id, so the first rows come from the `n`
    smallest ids (a top-n, reduced per task), found once. The catalogue is first cut to
    those pairs' products by a broadcast semi-join on at most `n` keys, so
    the descriptions are not shuffled to enrich a handful of pairs.
    """
    src = inputs(spark, base_dir)
    first_ids = materialize(src.kept_pairs(labelled=True).orderBy("id").limit(n), "first_pairs")
    rows = enrich_with_sides(
        first_ids,
        restrict_to_products(descriptions_side(src.descriptions), first_ids),
        restrict_to_products(brands_side(src.attributes), first_ids),
        splits={},
    )
    return rows.orderBy("id", "brand", "description").limit(n).select(
        "id", "product_uid", "search_term", "product_title", "description", "brand"
    )


def brand_relevance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand text: labelled rows, mean grade, mean brand match and share of matching rows."""
    src = inputs(spark, base_dir)
    rows = with_pair_tokens(src.enriched(src.kept_pairs(labelled=True), descriptions=False, text=True, tokens=True))
    rows = rows.withColumns(
        {
            "brand_match": token_match_score("query_tokens", "brand_tokens", ignore_case=False),
            "label": parse_relevance("relevance"),
        }
    )
    return (
        numeric_label(rows)
        .groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.avg("label").alias("mean_relevance"),
            F.avg("brand_match").alias("mean_brand_match"),
            (F.count(F.when(F.col("brand_match") > 0, 1)) / F.count(F.lit(1))).alias("share_matched"),
        )
    )


def feature_label_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of each lexical feature with the grade over labelled rows.

    One global aggregate computes all four correlations with partial
    aggregation; a constant feature or label gives null.
    """
    rows = numeric_label(inputs(spark, base_dir).lexical_rows(labelled=True))
    aggs = [F.count(F.lit(1)).alias("n")]
    for name in LEXICAL_FEATURES:
        x = F.col(name).cast("double")
        defined = (F.stddev_pop(x) > 0) & (F.stddev_pop("label") > 0)
        aggs.append(F.when(defined, F.corr(x, "label")).alias(name))
    wide = rows.agg(*aggs)
    stacked = ", ".join(f"'{name}', `{name}`" for name in LEXICAL_FEATURES)
    return wide.selectExpr(f"stack({len(LEXICAL_FEATURES)}, {stacked}) AS (feature, correlation)", "n").select(
        "feature", "n", F.col("correlation").cast("double").alias("correlation")
    )


def assemble_feature_set_a(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lexical features packed in model order, with the parsed label of labelled rows."""
    rows = inputs(spark, base_dir).lexical_rows()
    packed = assemble_features(rows, FEATURE_SET_A, "feature_vector")
    return packed.select(
        "id",
        "labelled",
        vector_to_array("feature_vector").alias("features"),
        F.when(F.col("labelled"), F.col("label")).alias("label"),
    )


def whitespace_score_inflation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched pairs of which a match score changes when empty tokens, left by stray spaces, are taken out.

    An empty token matches every word. Each score stands next to its clean twin.
    """
    rows = inputs(spark, base_dir).lexical_rows()
    fields = ("title", "brand", "description")
    clean = {f"_{name}": F.filter(f"{name}_tokens", lambda t: t != "") for name in ("query", *fields)}
    scores = {f"clean_{name}_match": token_match_score("_query", f"_{name}", ignore_case=False) for name in fields}
    changed = [F.col(f"{name}_match") != F.col(f"clean_{name}_match") for name in fields]
    columns = [column for name in fields for column in (f"{name}_match", f"clean_{name}_match")]
    return rows.withColumns(clean).withColumns(scores).where(changed[0] | changed[1] | changed[2]).select("id", "labelled", *columns)
