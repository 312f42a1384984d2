"""Column-level functions: text tokens, match scores and vector measures."""

from relevo.functions.text import (
    ENGLISH_STOP_WORDS,
    MISSING_TEXT,
    MISSING_VALUE_TEXTS,
    NO_BRAND,
    fill_missing_text,
    is_missing_text,
    normalize_phrase,
    query_length,
    remove_stop_words,
    token_match_score,
    tokenize,
)
from relevo.functions.vectors import cosine_similarity, dot, euclidean_distance

__all__ = [
    "ENGLISH_STOP_WORDS",
    "MISSING_TEXT",
    "MISSING_VALUE_TEXTS",
    "NO_BRAND",
    "cosine_similarity",
    "dot",
    "euclidean_distance",
    "fill_missing_text",
    "is_missing_text",
    "normalize_phrase",
    "query_length",
    "remove_stop_words",
    "token_match_score",
    "tokenize",
]
