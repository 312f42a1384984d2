"""Full-text relevance: how well a product's whole text answers a phrase, with rare words counting more."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relevo.functions.text import is_missing_text, tokenize
from relevo.operators.skew import left_join_hot
from relevo.session import materialize

# How soon repeats of a word stop counting, and how far long texts are discounted (BM25).
SATURATION = 1.2
LENGTH_SHARE = 0.75


def index_texts(texts: DataFrame) -> DataFrame:
    """(product_uid, token, times, length): how often each product's texts hold a token, and all their tokens.

    `texts` has (product_uid, text). Repeated and missing texts of a product count once and not at all.
    The texts themselves are dealt by product, so their many tokens need not be shuffled.
    """
    distinct = texts.where(F.col("product_uid").isNotNull() & ~is_missing_text("text")).select("product_uid", "text").distinct()
    dealt = distinct.repartition("product_uid")
    held = dealt.select("product_uid", F.explode(tokenize("text", drop_empty=True)).alias("token"))
    counted = held.groupBy("product_uid", "token").agg(F.count(F.lit(1)).alias("times"))
    return counted.withColumn("length", F.sum("times").over(Window.partitionBy("product_uid")))


def score_full_text(pairs: DataFrame, index: DataFrame, products: int) -> DataFrame:
    """(id, score) of pairs (id, product_uid, search_term) with distinct ids, by an index of the products' texts.

    `products` is the number of all products, with and without text. A phrase
    scores 0 if its product holds none of its words. Only words that phrases ask
    of a product are weighed, each once; popular words and products are split.
    """
    words = F.array_distinct(tokenize("search_term", drop_empty=True))
    asked = pairs.select("id", "product_uid", F.explode_outer(words).alias("token"))
    wanted = asked.where(F.col("token").isNotNull()).select("product_uid", "token").distinct()
    found = materialize(index.join(wanted, ["product_uid", "token"], "left_semi"), "asked_words")
    # Counted for all words, as that shuffles a row for each word of a task instead of the index.
    holders = index.groupBy("token").agg(F.count(F.lit(1)).alias("holders"))

    total = index.select(F.sum("times")).scalar()
    rarity = F.log(1 + (products - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    size = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") * products / total
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * size)
    place = F.concat_ws(" ", "product_uid", "token").alias("place")
    weights = left_join_hot(found, holders, "token", ("product_uid",)).select(place, weight.alias("weight"))

    weighed = left_join_hot(asked.select("id", place), weights, "place", ("id",))
    return weighed.groupBy("id").agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("score"))
