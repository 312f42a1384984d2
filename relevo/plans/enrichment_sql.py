"""Reference SQL (DuckDB) for the enrichment queries, over views named like the input tables."""

from __future__ import annotations

from relevo.plans.duckdb_text import (
    ALL_ROWS,
    BRANDS,
    DESCS,
    ENRICHED,
    KEPT,
    LEXICAL,
    fill_missing,
    is_missing,
    match_score,
    parse_relevance,
    remove_stop_words,
    tokenize,
    with_ctes,
)

_STATUS = f"""dstat AS (
    SELECT product_uid, count(*) AS desc_rows,
           count(*) FILTER (WHERE NOT {is_missing('product_description')}) AS desc_usable
    FROM product_descriptions WHERE product_uid IS NOT NULL GROUP BY product_uid
),
bstat AS (
    SELECT product_uid, count(*) AS brand_rows,
           count(*) FILTER (WHERE NOT {is_missing('value')}) AS brand_usable
    FROM product_attributes WHERE name = 'MFG Brand Name' AND product_uid IS NOT NULL
    GROUP BY product_uid
),
status AS (
    SELECT k.id, k.labelled, coalesce(d.desc_rows, 0) AS desc_rows, coalesce(d.desc_usable, 0) AS desc_usable,
           coalesce(b.brand_rows, 0) AS brand_rows, coalesce(b.brand_usable, 0) AS brand_usable,
           greatest(coalesce(d.desc_rows, 0), 1) * greatest(coalesce(b.brand_rows, 0), 1) AS rows_out
    FROM kept k
    LEFT JOIN dstat d ON d.product_uid = k.product_uid
    LEFT JOIN bstat b ON b.product_uid = k.product_uid
)"""

ENRICH_PAIRS = with_ctes(ALL_ROWS, KEPT, DESCS, BRANDS, ENRICHED) + """
SELECT id, labelled, product_uid, search_term, product_title, description, brand FROM enriched
"""

JOIN_PAIR_DESCRIPTIONS = with_ctes(DESCS) + """
SELECT p.id, p.logged_at, p.product_uid, coalesce(d.description, 'nan') AS description
FROM test_pairs p LEFT JOIN descs d ON d.product_uid = p.product_uid
"""

JOIN_PAIR_BRANDS = with_ctes(BRANDS) + """
SELECT p.id, p.logged_at, p.product_uid, coalesce(b.brand, 'empty') AS brand
FROM test_pairs p LEFT JOIN brands b ON b.product_uid = p.product_uid
"""

BRAND_MATCH_SCORE = with_ctes(ALL_ROWS, KEPT, BRANDS) + f"""
SELECT id, brand, {match_score(tokenize('search_term'), tokenize('brand'))} AS brand_match
FROM (SELECT k.id, k.search_term, coalesce(b.brand, 'empty') AS brand
      FROM kept k LEFT JOIN brands b ON b.product_uid = k.product_uid)
"""

BRAND_TEXT_MATCH_SCORE = with_ctes(ALL_ROWS, KEPT) + f"""
, texts AS (
    SELECT product_uid, string_agg({fill_missing('value')}, ' ' ORDER BY {fill_missing('value')}) AS brand_text
    FROM product_attributes
    WHERE product_uid IS NOT NULL AND contains(lower(name), 'brand')
    GROUP BY product_uid
)
SELECT id, brand_text, {match_score(tokenize('search_term'), tokenize('brand_text'))} AS brand_text_match
FROM (SELECT k.id, k.search_term, coalesce(t.brand_text, 'empty') AS brand_text
      FROM kept k LEFT JOIN texts t ON t.product_uid = k.product_uid)
"""

DESCRIPTION_MATCH_SCORE = with_ctes(ALL_ROWS, KEPT, DESCS) + f"""
SELECT id, {match_score(tokenize('search_term'), remove_stop_words(tokenize('description')))} AS description_match
FROM (SELECT k.id, k.search_term, coalesce(d.description, 'nan') AS description
      FROM kept k LEFT JOIN descs d ON d.product_uid = k.product_uid)
"""

LEXICAL_FEATURES = with_ctes(ALL_ROWS, KEPT, DESCS, BRANDS, ENRICHED, LEXICAL) + """
SELECT id, labelled, title_match, brand_match, description_match, query_length FROM lexical
"""

ZERO_MATCH_PAIRS = with_ctes(ALL_ROWS, KEPT, DESCS, BRANDS, ENRICHED, LEXICAL) + """
SELECT id, any_value(labelled) AS labelled, any_value(product_uid) AS product_uid,
       any_value(search_term) AS search_term
FROM lexical GROUP BY id
HAVING max(title_match + brand_match + description_match) = 0
"""

ENRICHMENT_COVERAGE = with_ctes(ALL_ROWS, KEPT, _STATUS) + """
SELECT labelled, count(*) AS pairs,
       count(*) FILTER (WHERE desc_rows = 0) AS no_description,
       count(*) FILTER (WHERE desc_rows > 0 AND desc_usable = 0) AS nan_description,
       count(*) FILTER (WHERE brand_rows = 0) AS no_brand,
       count(*) FILTER (WHERE brand_rows > 0 AND brand_usable = 0) AS nan_brand,
       count(*) FILTER (WHERE rows_out > 1) AS multiplied
FROM status GROUP BY labelled
"""

SCORED_ROW_COUNT = with_ctes(ALL_ROWS, KEPT, _STATUS) + """
SELECT coalesce(sum(rows_out), 0)::BIGINT AS scored_rows, count(*) AS distinct_ids,
       count(*) FILTER (WHERE rows_out > 1) AS multiplied_ids
FROM status WHERE NOT labelled
"""

PRODUCTS_WITHOUT_TEXT = with_ctes(ALL_ROWS, KEPT, _STATUS) + """
, searched AS (
    SELECT product_uid, count(DISTINCT id) AS pairs FROM all_rows
    WHERE product_uid IS NOT NULL GROUP BY product_uid
)
SELECT s.product_uid, s.pairs
FROM searched s
LEFT JOIN dstat d ON d.product_uid = s.product_uid
LEFT JOIN bstat b ON b.product_uid = s.product_uid
WHERE coalesce(d.desc_usable, 0) = 0 AND coalesce(b.brand_usable, 0) = 0
"""

PREVIEW_PAIRS = with_ctes(ALL_ROWS, KEPT, DESCS, BRANDS, ENRICHED) + """
SELECT id, product_uid, search_term, product_title, description, brand
FROM enriched WHERE labelled ORDER BY id, brand, description LIMIT 5
"""

BRAND_RELEVANCE_SUMMARY = with_ctes(ALL_ROWS, KEPT, BRANDS) + f"""
, scored AS (
    SELECT brand, {match_score(tokenize('search_term'), tokenize('brand'))} AS brand_match,
           {parse_relevance('relevance')} AS label
    FROM (SELECT k.search_term, k.relevance, coalesce(b.brand, 'empty') AS brand
          FROM kept k LEFT JOIN brands b ON b.product_uid = k.product_uid WHERE k.labelled)
)
SELECT brand, count(*) AS pairs, avg(label) AS mean_relevance, avg(brand_match) AS mean_brand_match,
       count(*) FILTER (WHERE brand_match > 0) / count(*) AS share_matched
FROM scored WHERE label IS NOT NULL GROUP BY brand
"""

_CORR_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS feature, count(*) AS n, "
    f"CASE WHEN stddev_pop({name}) > 0 AND stddev_pop(label) > 0 THEN corr({name}, label) END AS correlation "
    f"FROM labelled_rows"
    for name in ("title_match", "brand_match", "description_match", "query_length")
)

FEATURE_LABEL_CORRELATION = with_ctes(ALL_ROWS, KEPT, DESCS, BRANDS, ENRICHED, LEXICAL) + f"""
, labelled_rows AS (
    SELECT title_match::DOUBLE AS title_match, brand_match::DOUBLE AS brand_match,
           description_match::DOUBLE AS description_match, query_length::DOUBLE AS query_length,
           {parse_relevance('relevance')} AS label
    FROM lexical WHERE labelled AND {parse_relevance('relevance')} IS NOT NULL
)
{_CORR_ROWS}
"""

ASSEMBLE_FEATURE_SET_A = with_ctes(ALL_ROWS, KEPT, DESCS, BRANDS, ENRICHED, LEXICAL) + f"""
SELECT id, labelled,
       [title_match::DOUBLE, brand_match::DOUBLE, description_match::DOUBLE, query_length::DOUBLE] AS features,
       CASE WHEN labelled THEN {parse_relevance('relevance')} END AS label
FROM lexical
"""

_NOT_EMPTY = "list_filter({}, lambda w: w <> '')"
_CLEAN_SCORES = ",\n           ".join(
    f"{match_score('q', tokens)} AS {name}_match, "
    f"{match_score(_NOT_EMPTY.format('q'), _NOT_EMPTY.format(tokens))} AS clean_{name}_match"
    for name, tokens in (("title", "t"), ("brand", "b"), ("description", "d"))
)

WHITESPACE_SCORE_INFLATION = with_ctes(ALL_ROWS, KEPT, DESCS, BRANDS, ENRICHED) + f"""
, tokens AS (
    SELECT id, labelled, {tokenize('search_term')} AS q, {tokenize('product_title')} AS t, {tokenize('brand')} AS b,
           {remove_stop_words(tokenize('description'))} AS d
    FROM enriched
), scores AS (
    SELECT id, labelled, {_CLEAN_SCORES} FROM tokens
)
SELECT * FROM scores
WHERE title_match <> clean_title_match OR brand_match <> clean_brand_match OR description_match <> clean_description_match
"""
