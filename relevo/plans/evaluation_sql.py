"""Reference SQL (DuckDB) for the evaluation queries that need no model."""

from __future__ import annotations

from relevo.plans.duckdb_text import ALL_ROWS, KEPT, parse_relevance, tokenize, with_ctes

LABEL_NOISE_LIMIT = with_ctes(ALL_ROWS, KEPT) + f"""
, labels AS (
    SELECT list_filter({tokenize('search_term')}, lambda t: t <> '') AS words, product_uid, {parse_relevance('relevance')} AS label
    FROM kept WHERE labelled
), grouped AS (
    SELECT label - avg(label) OVER same AS error, count(*) OVER same AS n
    FROM labels WHERE len(words) > 0 AND label IS NOT NULL
    WINDOW same AS (PARTITION BY words, product_uid)
), sums AS (
    SELECT count(*) AS ids, coalesce(round(sum(1 / n)), 0)::BIGINT AS groups, sum(error * error) AS squares
    FROM grouped WHERE n > 1
)
SELECT groups, ids, CASE WHEN groups > 0 THEN sqrt(squares / (ids - groups)) END AS noise_rmse FROM sums
"""
