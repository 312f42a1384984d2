"""Enrichment: attach each search pair's product description and brand.

Both joins are left outer equi-joins on product_uid, so pairs without
catalogue text survive with marker texts. Neither side is deduplicated: a
product with two description rows or two brand rows multiplies its pairs,
one row per combination.

Text that the features need is tokenized on the catalogue side, once per
description or brand row, before the join; a popular product is then not
re-tokenized for every pair that names it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.functions.text import (
    ENGLISH_STOP_WORDS,
    MISSING_TEXT,
    NO_BRAND,
    fill_missing_text,
    remove_stop_words,
    tokenize,
)
from relevo.operators.catalog import BRAND_ATTRIBUTE
from relevo.operators.skew import SALT, salted_left_join

DEFAULT_SALT_BY = ("id", "logged_at")


def _marker_tokens(marker: str, drop_stop_words: bool = False):
    """The tokens of a marker text (the `tokenize` rule applied in Python) as a literal array,
    so the fill is a constant rather than an expression evaluated per row."""
    text = re.sub(r"[ \t\n\x0b\f\r]+$", "", marker.lower())
    tokens = [] if (text == "" and marker != "") else re.split(r"[ \t\n\x0b\f\r]", text)
    if drop_stop_words:
        tokens = [t for t in tokens if t.lower() not in ENGLISH_STOP_WORDS]
    return F.array(*[F.lit(t) for t in tokens]).cast("array<string>")


def descriptions_side(descriptions: DataFrame, text: bool = True, tokens: bool = False,
                      missing: str = MISSING_TEXT) -> DataFrame:
    """product_uid with the description text and/or its stop-word-free tokens."""
    desc = fill_missing_text(F.col("product_description"), missing)
    cols = [F.col("product_uid")]
    if text:
        cols.append(desc.alias("description"))
    if tokens:
        cols.append(remove_stop_words(tokenize(desc)).alias("description_tokens"))
    return descriptions.where(F.col("product_uid").isNotNull()).select(*cols)


def brands_side(attributes: DataFrame, text: bool = True, tokens: bool = False,
                missing: str = MISSING_TEXT) -> DataFrame:
    """product_uid with the brand text and/or its tokens, from exact 'MFG Brand Name' rows."""
    brand = fill_missing_text(F.col("value"), missing)
    cols = [F.col("product_uid")]
    if text:
        cols.append(brand.alias("brand"))
    if tokens:
        cols.append(tokenize(brand).alias("brand_tokens"))
    rows = attributes.where((F.col("name") == BRAND_ATTRIBUTE) & F.col("product_uid").isNotNull())
    return rows.select(*cols)


def attach_descriptions(pairs: DataFrame, side: DataFrame, splits: Mapping | None = None,
                        salt_by: Sequence[str] = DEFAULT_SALT_BY, missing: str = MISSING_TEXT) -> DataFrame:
    """Left-joins description columns; unmatched pairs get the `missing` marker."""
    joined = salted_left_join(pairs, side, "product_uid", splits or {}, salt_by)
    fills = {}
    if "description" in side.columns:
        fills["description"] = F.coalesce(F.col("description"), F.lit(missing))
    if "description_tokens" in side.columns:
        fills["description_tokens"] = F.coalesce(F.col("description_tokens"), _marker_tokens(missing, True))
    return joined.withColumns(fills)


def attach_brands(pairs: DataFrame, side: DataFrame, splits: Mapping | None = None,
                  salt_by: Sequence[str] = DEFAULT_SALT_BY, no_brand: str = NO_BRAND) -> DataFrame:
    """Left-joins brand columns; pairs whose product has no brand row get `no_brand`."""
    joined = salted_left_join(pairs, side, "product_uid", splits or {}, salt_by)
    fills = {}
    if "brand" in side.columns:
        fills["brand"] = F.coalesce(F.col("brand"), F.lit(no_brand))
    if "brand_tokens" in side.columns:
        fills["brand_tokens"] = F.coalesce(F.col("brand_tokens"), _marker_tokens(no_brand))
    return joined.withColumns(fills)


def enrich_with_sides(pairs: DataFrame, descriptions: DataFrame | None, brands: DataFrame | None,
                      splits: Mapping | None = None, salt_by: Sequence[str] = DEFAULT_SALT_BY) -> DataFrame:
    """Like `enrich`, with prepared sides from `descriptions_side` and `brands_side`."""
    out = pairs
    if descriptions is not None:
        out = attach_descriptions(out, descriptions, splits, salt_by)
    if brands is not None:
        out = attach_brands(out, brands, splits, salt_by)
    return out.drop(SALT)


def product_keys(pairs: DataFrame, max_keys: int = 1_000_000) -> DataFrame | None:
    """The distinct products of `pairs` when there are at most `max_keys` of them (counted), else None."""
    products = pairs.select("product_uid").where(F.col("product_uid").isNotNull()).distinct()
    return products if products.count() <= max_keys else None


def restrict_to_products(side: DataFrame, pairs: DataFrame | None = None, max_keys: int = 1_000_000,
                         keys: DataFrame | None = None) -> DataFrame:
    """The rows of a catalogue side whose product appears in `pairs` (or in `keys`).

    When the pairs name at most `max_keys` products, their keys are broadcast
    and the side is cut map-side by a semi-join, so a small set of pairs does
    not shuffle the whole catalogue; beyond that the side is returned whole
    and the join shuffles as usual. Pass `keys` from `product_keys` to cut
    several sides with one count.
    """
    if keys is None:
        keys = product_keys(pairs, max_keys) if pairs is not None else None
    if keys is None:
        return side
    return side.join(F.broadcast(keys), "product_uid", "left_semi")


def enrich(pairs: DataFrame, descriptions: DataFrame | None, attributes: DataFrame | None,
           splits: Mapping | None = None, text: bool = True, tokens: bool = False,
           salt_by: Sequence[str] = DEFAULT_SALT_BY) -> DataFrame:
    """Attaches description and brand to every pair row (either may be skipped with None).

    With `text` the marker-filled texts `description` and `brand` are added;
    with `tokens` their tokens `description_tokens` (stop words removed) and
    `brand_tokens`. The two joins share one salt, so the pairs are shuffled
    once for both.
    """
    out = pairs
    if descriptions is not None:
        out = attach_descriptions(out, descriptions_side(descriptions, text, tokens), splits, salt_by)
    if attributes is not None:
        out = attach_brands(out, brands_side(attributes, text, tokens), splits, salt_by)
    return out.drop(SALT)
