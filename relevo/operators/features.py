"""Per-pair features: word-match scores, query length and word-vector comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.functions.text import query_length, token_match_score, tokenize
from relevo.functions.vectors import cosine_similarity, euclidean_distance

LEXICAL_FEATURES = ("title_match", "brand_match", "description_match", "query_length")
VECTOR_FEATURES = ("title_distance", "brand_distance", "title_cosine", "brand_cosine")
# All eight features in model vector order.
ALL_FEATURES = LEXICAL_FEATURES + VECTOR_FEATURES
# The two feature subsets the parameter grid compares.
FEATURE_SET_A = ("title_match", "brand_match", "description_match", "query_length")
FEATURE_SET_B = ("title_match", "title_distance", "brand_distance", "title_cosine", "brand_cosine")
FEATURE_SETS = {"A": FEATURE_SET_A, "B": FEATURE_SET_B, "all": ALL_FEATURES}


def with_pair_tokens(df: DataFrame) -> DataFrame:
    """Adds `query_tokens` and `title_tokens`, computed once per row in their own projection."""
    return df.withColumns({"query_tokens": tokenize("search_term"), "title_tokens": tokenize("product_title")})


def lexical_features(enriched: DataFrame) -> DataFrame:
    """Adds the four word-match features to rows enriched with tokens.

    Needs `search_term`, `product_title`, `brand_tokens` and
    `description_tokens`. Query and title tokens are computed once per row in
    their own projection; tokens are lower case already, so the match score
    compares them as they are.
    """
    tokens = with_pair_tokens(enriched)
    q = F.col("query_tokens")
    return tokens.withColumns(
        {
            "title_match": token_match_score(q, F.col("title_tokens"), ignore_case=False),
            "brand_match": token_match_score(q, F.col("brand_tokens"), ignore_case=False),
            "description_match": token_match_score(q, F.col("description_tokens"), ignore_case=False),
            "query_length": query_length("search_term"),
        }
    )


def vector_features(df: DataFrame, query: str = "query_vector", title: str = "title_vector",
                    brand: str = "brand_vector") -> DataFrame:
    """Adds distances and cosines between the query vector and the title and brand vectors.

    A zero norm gives a cosine of 0.0 so that every feature is finite.
    """
    return df.withColumns(
        {
            "title_distance": euclidean_distance(query, title),
            "brand_distance": euclidean_distance(query, brand),
            "title_cosine": F.coalesce(cosine_similarity(query, title), F.lit(0.0)),
            "brand_cosine": F.coalesce(cosine_similarity(query, brand), F.lit(0.0)),
        }
    )
