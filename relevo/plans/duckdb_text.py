"""DuckDB spellings of the text rules, used to write the reference SQL of the queries.

The reference SQL states in a second engine what each query returns, so
tests can compare the Spark plans with it. These helpers build the SQL
expressions for the rules that appear in many queries.
"""

from __future__ import annotations

from relevo.functions.text import ENGLISH_STOP_WORDS, MISSING_VALUE_TEXTS


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


MISSING_LIST = ", ".join(_quote(t) for t in MISSING_VALUE_TEXTS)
STOP_WORD_LIST = "[" + ", ".join(_quote(w) for w in ENGLISH_STOP_WORDS) + "]"

_ASCII_SPACE = r"[ \t\n\x0b\f\r]"
# Characters that separate words for the query length: Unicode white space
# and U+001C..U+001F.
_WORD_RUN = (
    r"[^\t\n\x0b\f\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
)


def is_missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({MISSING_LIST}))"


def fill_missing(x: str, marker: str = "nan") -> str:
    return f"(CASE WHEN {is_missing(x)} THEN {_quote(marker)} ELSE {x} END)"


def tokenize(x: str) -> str:
    stripped = f"regexp_replace(lower({x}), '{_ASCII_SPACE}+$', '')"
    return (
        f"(CASE WHEN {x} IS NULL THEN []::VARCHAR[] "
        f"WHEN {stripped} = '' AND {x} <> '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({stripped}, '{_ASCII_SPACE}') END)"
    )


def remove_stop_words(tokens: str) -> str:
    return f"list_filter({tokens}, lambda w: NOT list_contains({STOP_WORD_LIST}, lower(w)))"


def match_score(a: str, b: str) -> str:
    pair = "CASE WHEN x = y THEN 2 WHEN contains(y, x) OR contains(x, y) THEN 1 ELSE 0 END"
    return (
        f"coalesce(list_sum(flatten(list_transform({a}, lambda x: "
        f"list_transform({b}, lambda y: {pair})))), 0)::INTEGER"
    )


def query_length(x: str) -> str:
    return f"coalesce(len(regexp_extract_all({x}, '{_WORD_RUN}')), 0)::INTEGER"


def parse_relevance(x: str) -> str:
    trimmed = f"regexp_replace({x}, '^{_ASCII_SPACE}+|{_ASCII_SPACE}+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({trimmed} AS DOUBLE) END)"
    )


def holdout_side(key: str, seed: int = 42, train_share: int = 70) -> str:
    h = f"('0x' || substr(md5(CAST({key} AS VARCHAR) || ':{seed}'), 1, 8))::BIGINT"
    return f"(CASE WHEN {h} % 100 < {train_share} THEN 'train' ELSE 'holdout' END)"


ALL_ROWS = """all_rows AS (
    SELECT id, product_uid, product_title, search_term, relevance, searched_at, logged_at,
           true AS labelled FROM train_pairs
    UNION ALL
    SELECT id, product_uid, product_title, search_term, NULL::VARCHAR, searched_at, logged_at,
           false FROM test_pairs
)"""

KEPT = """kept AS (
    SELECT * FROM all_rows
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY logged_at) = 1
)"""

DESCS = f"""descs AS (
    SELECT product_uid, {fill_missing('product_description')} AS description
    FROM product_descriptions WHERE product_uid IS NOT NULL
)"""

BRANDS = f"""brands AS (
    SELECT product_uid, {fill_missing('value')} AS brand
    FROM product_attributes WHERE name = 'MFG Brand Name' AND product_uid IS NOT NULL
)"""

ENRICHED = """enriched AS (
    SELECT k.id, k.labelled, k.product_uid, k.search_term, k.product_title, k.relevance,
           k.searched_at, k.logged_at,
           coalesce(d.description, 'nan') AS description, coalesce(b.brand, 'empty') AS brand
    FROM kept k
    LEFT JOIN descs d ON d.product_uid = k.product_uid
    LEFT JOIN brands b ON b.product_uid = k.product_uid
)"""

LEXICAL = f"""lexical AS (
    SELECT id, labelled, product_uid, search_term, relevance,
           {match_score(tokenize('search_term'), tokenize('product_title'))} AS title_match,
           {match_score(tokenize('search_term'), tokenize('brand'))} AS brand_match,
           {match_score(tokenize('search_term'), remove_stop_words(tokenize('description')))} AS description_match,
           {query_length('search_term')} AS query_length
    FROM enriched
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
