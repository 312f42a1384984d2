"""Reference SQL (DuckDB) for the pair-table queries, over views named like the input tables."""

from __future__ import annotations

from relevo.plans.duckdb_text import (
    ALL_ROWS,
    KEPT,
    holdout_side,
    match_score,
    parse_relevance,
    query_length,
    tokenize,
    with_ctes,
)

_UTC_DAY = "CAST(timezone('UTC', {ts}) AS DATE)"


def _day(ts: str) -> str:
    return _UTC_DAY.format(ts=ts)


_KEPT_LABELS = f"""kept_labels AS (
    SELECT *, {parse_relevance('relevance')} AS label FROM train_pairs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY logged_at) = 1
)"""

CAST_RELEVANCE = f"""
SELECT id, logged_at, {parse_relevance('relevance')} AS relevance FROM train_pairs
"""

SEARCH_TERM_WORD_COUNT = with_ctes(ALL_ROWS) + f"""
SELECT id, logged_at, {query_length('search_term')} AS query_length FROM all_rows
"""

TOKENIZE_SEARCH_TERMS = with_ctes(ALL_ROWS) + f"""
SELECT id, logged_at, {tokenize('search_term')} AS tokens FROM all_rows
"""

TITLE_MATCH_SCORE = with_ctes(ALL_ROWS) + f"""
SELECT id, logged_at, {match_score(tokenize('search_term'), tokenize('product_title'))} AS title_match
FROM all_rows
"""

KEYED_HOLDOUT_SPLIT = f"""
SELECT id, {holdout_side('id')} AS side FROM (SELECT DISTINCT id FROM train_pairs)
"""

TITLE_VARIANTS = with_ctes(ALL_ROWS) + """
SELECT product_uid, count(*)::INTEGER AS n_titles, list_sort(list(product_title)) AS titles
FROM (SELECT DISTINCT product_uid, product_title FROM all_rows
      WHERE product_uid IS NOT NULL AND product_title IS NOT NULL)
GROUP BY product_uid HAVING count(*) >= 2
"""

DAILY_SEARCH_VOLUME = with_ctes(ALL_ROWS, KEPT) + f"""
SELECT {_day('searched_at')} AS day, count(*) AS searches, count(*) FILTER (WHERE labelled) AS labelled,
       count(DISTINCT product_uid) AS distinct_products
FROM kept GROUP BY 1
"""

LATE_ARRIVAL_REPORT = with_ctes(ALL_ROWS) + f"""
, delays AS (
    SELECT {_day('logged_at')} AS day, epoch_us(logged_at) - epoch_us(searched_at) AS delay
    FROM all_rows WHERE searched_at IS NOT NULL
)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE delay > 3600000000) AS late_1h,
       count(*) FILTER (WHERE delay > 86400000000) AS late_1d,
       floor(max(delay) / 1000000)::BIGINT AS max_delay_seconds
FROM delays GROUP BY day
"""

RELEVANCE_DISTRIBUTION = with_ctes(_KEPT_LABELS) + """
SELECT label AS relevance, count(*) AS pairs, count(*) / (SELECT count(*) FROM kept_labels) AS share
FROM kept_labels GROUP BY label
"""

RELEVANCE_BY_QUERY_LENGTH = with_ctes(_KEPT_LABELS) + f"""
SELECT {query_length('search_term')} AS query_length, count(*) AS pairs, avg(label) AS mean_relevance,
       min(label) AS min_relevance, max(label) AS max_relevance
FROM kept_labels WHERE label IS NOT NULL GROUP BY 1
"""

CONSTANT_BASELINE_RMSE = with_ctes(_KEPT_LABELS) + """
SELECT 2.0::DOUBLE AS guess, count(*) AS n, sqrt(avg((label - 2.0) * (label - 2.0))) AS rmse,
       avg(label) AS mean_label
FROM kept_labels WHERE label IS NOT NULL
"""

_TOKEN_ROWS = """token_rows AS (
    SELECT id, unnest(tokens) AS token FROM (SELECT id, {tokens} AS tokens FROM {source})
)"""

QUERY_VOCABULARY = with_ctes(_KEPT_LABELS, _TOKEN_ROWS.format(tokens=tokenize("search_term"), source="kept_labels")) + """
SELECT token, count(*) AS occurrences, count(DISTINCT id) AS pairs FROM token_rows GROUP BY token
"""

UNSEEN_QUERY_WORDS = with_ctes(ALL_ROWS, KEPT) + f"""
, train_tokens AS (
    SELECT DISTINCT unnest({tokenize('search_term')}) AS token FROM kept WHERE labelled
),
test_rows AS (SELECT id, {tokenize('search_term')} AS tokens FROM kept WHERE NOT labelled),
test_tokens AS (SELECT id, unnest(tokens) AS token FROM test_rows),
flagged AS (
    SELECT t.id, t.token, v.token IS NULL AS unseen FROM test_tokens t
    LEFT JOIN train_tokens v ON v.token = t.token
)
SELECT (SELECT count(*) FROM flagged) AS test_tokens,
       (SELECT count(*) FROM flagged WHERE unseen) AS unseen_tokens,
       (SELECT count(DISTINCT token) FROM flagged WHERE unseen) AS distinct_unseen,
       (SELECT count(*) FROM test_rows r
        WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.id = r.id AND NOT f.unseen)) AS pairs_all_unseen
"""

TOP_PRODUCTS_BY_SEARCHES = with_ctes(ALL_ROWS) + """
, per_product AS (
    SELECT product_uid, count(DISTINCT id) AS pairs, arg_min(product_title, id) AS product_title
    FROM all_rows WHERE product_uid IS NOT NULL GROUP BY product_uid
)
SELECT (row_number() OVER (ORDER BY pairs DESC, product_uid))::INTEGER AS rank, product_uid, product_title,
       pairs, pairs / (SELECT count(DISTINCT id) FROM all_rows) AS share
FROM per_product ORDER BY pairs DESC, product_uid LIMIT 20
"""

TOP_QUERY_TOKENS = with_ctes(ALL_ROWS, KEPT, _TOKEN_ROWS.format(tokens=tokenize("search_term"), source="kept")) + """
, freq AS (
    SELECT token, count(*) AS occurrences, count(DISTINCT id) AS pairs FROM token_rows
    WHERE token <> '' GROUP BY token
)
SELECT (row_number() OVER (ORDER BY occurrences DESC, token))::INTEGER AS rank, token, occurrences, pairs
FROM freq ORDER BY occurrences DESC, token LIMIT 50
"""

VALIDATE_PAIRS = with_ctes(ALL_ROWS) + f"""
, checked AS (
    SELECT CASE WHEN labelled THEN 'train' ELSE 'test' END AS source, id, logged_at,
           list_sort(list_filter([
               CASE WHEN search_term IS NULL THEN 'null_search_term' END,
               CASE WHEN search_term IS NOT NULL AND {query_length('search_term')} = 0 THEN 'blank_search_term' END,
               CASE WHEN searched_at IS NULL THEN 'null_searched_at' END,
               CASE WHEN epoch_us(logged_at) - epoch_us(searched_at) > 3600000000 THEN 'late' END,
               CASE WHEN logged_at > min(logged_at) OVER (PARTITION BY labelled, id) THEN 'repeated_id' END,
               CASE WHEN labelled AND {parse_relevance('relevance')} IS NULL THEN 'bad_relevance' END,
               CASE WHEN labelled AND ({parse_relevance('relevance')} < 1 OR {parse_relevance('relevance')} > 3)
                    THEN 'relevance_out_of_range' END
           ], lambda c: c IS NOT NULL)) AS problems
    FROM all_rows
)
SELECT source, id, logged_at, problems FROM checked WHERE len(problems) > 0
"""
