"""Reference SQL (DuckDB) for the product queries."""

from __future__ import annotations

from relevo.plans.duckdb_text import ALL_ROWS, KEPT, is_missing, tokenize, with_ctes

PRODUCTS = """products AS (
    SELECT product_uid FROM all_rows UNION SELECT product_uid FROM product_descriptions
    UNION SELECT product_uid FROM product_attributes
)"""

TITLES = """titles AS (
    SELECT product_uid, product_title FROM all_rows
    QUALIFY row_number() OVER (PARTITION BY product_uid ORDER BY logged_at, id, product_title) = 1
)"""


def words(text: str) -> str:
    return f"list_filter({tokenize(text)}, lambda t: t <> '')"


PRODUCT_DOCUMENTS = with_ctes(ALL_ROWS, KEPT, PRODUCTS, TITLES) + f"""
, described AS (
    SELECT product_uid, list_sort(list(DISTINCT product_description)) AS descriptions
    FROM product_descriptions WHERE NOT {is_missing('product_description')} GROUP BY product_uid
), named AS (
    SELECT product_uid, name, list_sort(list(DISTINCT value)) AS texts
    FROM product_attributes WHERE name IS NOT NULL AND NOT {is_missing('value')} GROUP BY product_uid, name
), facts AS (
    SELECT product_uid, list((name, texts) ORDER BY name) AS attributes FROM named GROUP BY product_uid
), shown AS (
    SELECT product_uid, count(*) AS searches FROM kept GROUP BY product_uid
)
SELECT product_uid, product_title AS title, coalesce(descriptions, []) AS descriptions,
       coalesce(attributes, []) AS attributes, coalesce(searches, 0) AS searches
FROM products LEFT JOIN titles USING (product_uid) LEFT JOIN described USING (product_uid)
LEFT JOIN facts USING (product_uid) LEFT JOIN shown USING (product_uid)
WHERE product_uid IS NOT NULL
"""

FULL_TEXT_RELEVANCE = with_ctes(ALL_ROWS, KEPT, PRODUCTS, TITLES) + f"""
, texts AS (
    SELECT product_uid, product_title AS text FROM titles
    UNION SELECT product_uid, product_description FROM product_descriptions
    UNION SELECT product_uid, value FROM product_attributes
), held AS (
    SELECT product_uid, unnest({words('text')}) AS token
    FROM texts WHERE product_uid IS NOT NULL AND NOT {is_missing('text')}
), counted AS (
    SELECT product_uid, token, count(*) AS f FROM held GROUP BY ALL
), lengths AS (
    SELECT product_uid, count(*) AS l FROM held GROUP BY ALL
), holders AS (
    SELECT token, count(*) AS d FROM counted GROUP BY ALL
), totals AS (
    SELECT n, (SELECT count(*) FROM held) / n AS a FROM (SELECT count(product_uid) AS n FROM products)
), asked AS (
    SELECT id, product_uid, unnest(list_distinct({words('search_term')})) AS token FROM kept
), scores AS (
    SELECT id, sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))) AS score
    FROM asked JOIN counted USING (product_uid, token) JOIN lengths USING (product_uid) JOIN holders USING (token), totals
    GROUP BY id
)
SELECT id, coalesce(score, 0)::DOUBLE AS score FROM kept LEFT JOIN scores USING (id)
"""

ASKED_FACETS = with_ctes(ALL_ROWS, KEPT) + f"""
, facets AS (
    SELECT DISTINCT product_uid, name AS facet, array_to_string({words('value')}, ' ') AS value
    FROM product_attributes
    WHERE product_uid IS NOT NULL AND name IN ('MFG Brand Name', 'Color Family', 'Material') AND NOT {is_missing('value')}
), phrases AS (
    SELECT id, product_uid, array_to_string({words('search_term')}, ' ') AS phrase FROM kept
), asked AS (
    SELECT phrase, facet, list_sort(list(value)) AS asked
    FROM (SELECT DISTINCT phrase FROM phrases), (SELECT DISTINCT facet, value FROM facets WHERE value <> '')
    WHERE contains(' ' || phrase || ' ', ' ' || value || ' ') GROUP BY phrase, facet
), offered AS (
    SELECT product_uid, facet, list_sort(list(value)) AS offered FROM facets WHERE value <> '' GROUP BY ALL
)
SELECT id, facet, asked, coalesce(offered, []) AS offered,
       CASE WHEN offered IS NOT NULL THEN list_has_any(asked, offered) END AS agrees
FROM phrases JOIN asked USING (phrase) LEFT JOIN offered USING (product_uid, facet)
"""
