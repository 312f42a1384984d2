"""Search queries: the catalogue's best matches for typed phrases, spelling suggestions, and algorithms compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.functions.text import normalize_phrase
from relevo.operators.model import predict
from relevo.operators.search import letter_words, search_titles, suggest_words, word_products
from relevo.operators.skew import hot_key_splits
from relevo.plans.common import SearchInputs, inputs
from relevo.plans.modeling import fit_models, pair_feature_rows
from relevo.session import materialize


def catalogue_titles(src: SearchInputs) -> DataFrame:
    """(product_uid, product_title): each product's title in the pair logged first."""
    first = F.min(F.struct("logged_at", "id", "product_title")).alias("first")
    titles = src.all_rows().where(F.col("product_uid").isNotNull()).groupBy("product_uid").agg(first)
    return titles.select("product_uid", "first.product_title")


def typed_phrases(pairs: DataFrame) -> DataFrame:
    """The distinct normalized search phrases of a pair table, without null and empty ones."""
    return pairs.select(normalize_phrase("search_term").alias("phrase")).where(F.col("phrase") != "").distinct()


def search_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-matching products for every phrase that customers typed."""
    src = inputs(spark, base_dir)
    return search_titles(typed_phrases(src.all_rows()), catalogue_titles(src))


def correct_search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every search word that no product text holds: how many pairs use it and the word probably meant."""
    src = inputs(spark, base_dir)
    texts = [
        src.all_rows().select("product_uid", F.col("product_title").alias("text")),
        src.descriptions.select("product_uid", F.col("product_description").alias("text")),
        src.attributes.select("product_uid", F.col("value").alias("text")),
    ]
    catalogue = materialize(word_products(texts[0].unionByName(texts[1]).unionByName(texts[2])), "catalogue_words")
    searched = src.kept_pairs().select(F.explode(letter_words("search_term")).alias("word"))
    unknown = searched.groupBy("word").agg(F.count(F.lit(1)).alias("pairs")).join(catalogue, "word", "left_anti")
    return suggest_words(unknown, catalogue).select("word", "pairs", "suggestion", "suggestion_products")


def compare_search_algorithms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted relevance of the results shown today and of those found by matching title words.

    One row per algorithm, `shown` and `word_match`: the phrases compared, the
    products in its lists, the mean relevance of its lists and the phrases for
    which its list is the better one. The model grades every (phrase, product) once.
    """
    src = inputs(spark, base_dir)
    titles = materialize(catalogue_titles(src), "catalogue_titles")
    asked = typed_phrases(src.test_pairs)
    matched = search_titles(asked, titles).select("phrase", "product_uid")
    shown = src.test_pairs.select(normalize_phrase("search_term").alias("phrase"), "product_uid").distinct()
    shown = shown.join(matched.select("phrase").distinct(), "phrase", "left_semi")
    lists = shown.withColumn("algorithm", F.lit("shown")).unionByName(matched.withColumn("algorithm", F.lit("word_match")))
    lists = materialize(lists.groupBy("phrase", "product_uid").agg(F.collect_set("algorithm").alias("algorithms")), "result_lists")

    embeddings, model, _ = fit_models(src, labelled=True)
    # The results take the form of unlabelled pairs that were never logged.
    never = F.lit(None).cast("timestamp")
    pairs = lists.join(titles, "product_uid").select(
        F.xxhash64("phrase", "product_uid").alias("id"), "product_uid", "product_title", F.col("phrase").alias("search_term"),
        never.alias("searched_at"), never.alias("logged_at"), F.lit(None).cast("string").alias("relevance"),
        F.lit(False).alias("labelled"), "algorithms",
    )
    keep = ("search_term", "product_uid", "algorithms")
    features = pair_feature_rows(src, embeddings, pairs=pairs, splits=hot_key_splits(pairs, "product_uid"), keep=keep)
    graded = predict(model, features).groupBy("search_term", "product_uid", "algorithms").agg(F.avg("prediction").alias("relevance"))
    per_list = graded.select("search_term", "relevance", F.explode("algorithms").alias("algorithm"))
    names = ("shown", "word_match")
    of_name = {name: F.col("algorithm") == name for name in names}
    phrases = per_list.groupBy("search_term").agg(
        *[F.count(F.when(of_name[name], 1)).alias(f"{name}_results") for name in names],
        *[F.avg(F.when(of_name[name], F.col("relevance"))).alias(name) for name in names],
    )
    rows = [
        F.struct(
            F.lit(name).alias("algorithm"), F.col(f"{name}_results").alias("results"), F.col(name).alias("relevance"),
            (F.col(name) > F.col(other) + 1e-9).cast("long").alias("won"),
        )
        for name, other in (names, names[::-1])
    ]
    return phrases.select(F.inline(F.array(*rows))).groupBy("algorithm").agg(
        F.count(F.lit(1)).alias("phrases"),
        F.sum("results").alias("results"),
        F.avg("relevance").alias("mean_relevance"),
        F.sum("won").alias("phrases_won"),
    )
