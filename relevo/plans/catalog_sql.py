"""Reference SQL (DuckDB) for the catalogue queries, over views named like the input tables."""

from __future__ import annotations

from relevo.plans.duckdb_text import fill_missing, is_missing, remove_stop_words, tokenize, with_ctes

_KEPT_ATTRS = """kept_attrs AS (
    SELECT * FROM product_attributes
    WHERE product_uid IS NOT NULL OR name IS NOT NULL OR value IS NOT NULL
)"""

_NORMALIZED = f"""normalized AS (
    SELECT product_uid, name, {fill_missing('value')} AS value FROM kept_attrs
)"""

_DESC_TOKENS = f"""desc_tokens AS (
    SELECT product_uid, {remove_stop_words(tokenize('product_description'))} AS tokens
    FROM product_descriptions
)"""

DROP_BLANK_ATTRIBUTE_ROWS = with_ctes(_KEPT_ATTRS) + """
SELECT product_uid, name, value FROM kept_attrs
"""

NORMALIZE_ATTRIBUTE_VALUES = with_ctes(_KEPT_ATTRS, _NORMALIZED) + """
SELECT product_uid, name, value FROM normalized
"""

BRAND_ROWS = f"""
SELECT product_uid, {fill_missing('value')} AS brand FROM product_attributes
WHERE name = 'MFG Brand Name' AND product_uid IS NOT NULL
"""

PRODUCT_BRAND_TEXT = with_ctes(_KEPT_ATTRS, _NORMALIZED) + """
SELECT product_uid, string_agg(value, ' ' ORDER BY value) AS brand_text, count(*)::INTEGER AS n_values
FROM normalized
WHERE product_uid IS NOT NULL AND contains(lower(name), 'brand')
GROUP BY product_uid
"""

ATTRIBUTE_PIVOT = with_ctes(_KEPT_ATTRS, _NORMALIZED) + """
SELECT product_uid,
       min(value) FILTER (WHERE name = 'MFG Brand Name') AS brand,
       min(value) FILTER (WHERE name = 'Color Family') AS color_family,
       min(value) FILTER (WHERE name = 'Material') AS material,
       count(*)::INTEGER AS n_attributes
FROM normalized WHERE product_uid IS NOT NULL GROUP BY product_uid
"""

ATTRIBUTE_NAME_COUNTS = with_ctes(_KEPT_ATTRS) + """
SELECT name, count(*) AS rows, count(DISTINCT product_uid) AS products,
       count(*) / (SELECT count(*) FROM kept_attrs) AS share
FROM kept_attrs GROUP BY name
"""

VALIDATE_ATTRIBUTES = f"""
WITH per_name AS (
    SELECT name, count(*) AS rows,
           count(*) FILTER (WHERE product_uid IS NULL) AS null_uid,
           count(*) FILTER (WHERE {is_missing('value')}) AS missing_value,
           count(*) FILTER (WHERE product_uid IS NULL AND name IS NULL AND value IS NULL) AS blank
    FROM product_attributes GROUP BY name
),
combos AS (
    SELECT name, count(*) AS n_distinct FROM (SELECT DISTINCT name, product_uid, value FROM product_attributes)
    GROUP BY name
)
SELECT p.name, p.rows, p.null_uid, p.missing_value, p.rows - c.n_distinct AS repeated, p.blank
FROM per_name p JOIN combos c ON c.name IS NOT DISTINCT FROM p.name
"""

CONFLICTING_DESCRIPTIONS = f"""
SELECT product_uid,
       count(DISTINCT CASE WHEN NOT {is_missing('product_description')} THEN product_description END)::INTEGER AS n_texts,
       count(*)::INTEGER AS n_rows
FROM product_descriptions WHERE product_uid IS NOT NULL
GROUP BY product_uid
HAVING count(DISTINCT CASE WHEN NOT {is_missing('product_description')} THEN product_description END) >= 2
"""

DESCRIPTION_TOKENS = with_ctes(_DESC_TOKENS) + """
SELECT product_uid, tokens, len(tokens)::INTEGER AS n_tokens FROM desc_tokens
"""

DESCRIPTION_LENGTH_PROFILE = with_ctes(_DESC_TOKENS) + """
, sizes AS (SELECT len(tokens)::INTEGER AS n FROM desc_tokens),
hist AS (SELECT n, count(*) AS c FROM sizes GROUP BY n),
cdf AS (SELECT n, sum(c) OVER (ORDER BY n) / (SELECT count(*) FROM sizes) AS share FROM hist)
SELECT (SELECT count(*) FROM sizes) AS rows,
       (SELECT count(*) FROM sizes WHERE n = 0) AS empty,
       (SELECT max(n) FROM sizes) AS max_tokens,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM sizes) AS total_tokens,
       (SELECT min(n) FROM cdf WHERE share >= 0.5) AS p50,
       (SELECT min(n) FROM cdf WHERE share >= 0.9) AS p90,
       (SELECT min(n) FROM cdf WHERE share >= 0.99) AS p99
"""
