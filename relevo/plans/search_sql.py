"""Reference SQL (DuckDB) for the catalogue search, comparing every phrase with every title."""

from __future__ import annotations

from relevo.plans.duckdb_text import ALL_ROWS, match_score, tokenize, with_ctes

SEARCH_CATALOGUE = with_ctes(ALL_ROWS) + f"""
, titles AS (
    SELECT product_uid, {tokenize('product_title')} AS title_tokens FROM all_rows
    QUALIFY row_number() OVER (PARTITION BY product_uid ORDER BY logged_at, id, product_title) = 1
), phrases AS (
    SELECT DISTINCT list_filter({tokenize('search_term')}, lambda t: t <> '') AS words FROM all_rows
), found AS (
    SELECT array_to_string(words, ' ') AS phrase, product_uid,
           {match_score('words', 'title_tokens')} AS title_match
    FROM phrases, titles WHERE len(words) > 0 AND list_has_all(title_tokens, words)
)
SELECT phrase, (row_number() OVER (PARTITION BY phrase ORDER BY title_match DESC, product_uid))::INTEGER AS rank,
       product_uid, title_match, count(*) OVER (PARTITION BY phrase) AS matches
FROM found QUALIFY rank <= 10
"""
