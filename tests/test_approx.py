"""Approximate queries against exact answers, including a table where one key holds a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relevo.functions.text import normalize_phrase, query_length
from relevo.plans import pairs
from relevo.plans.common import inputs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_phrases_within_five_percent_every_day(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = inputs(spark, base).all_rows().where(F.col("searched_at").isNotNull() & F.col("search_term").isNotNull())
    exact = (
        rows.select(pairs.utc_day("searched_at").alias("day"), normalize_phrase("search_term").alias("p"))
        .where("p != ''")
        .groupBy("day")
        .agg(F.count_distinct("p").alias("exact"))
    )
    got = pairs.approx_distinct_search_terms(spark, base).join(exact, "day", "full").collect()
    assert got and all(r.approx_distinct is not None and r.exact is not None for r in got)
    assert all(abs(r.approx_distinct - r.exact) <= 0.05 * r.exact for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantile_ranks_within_one_percent(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    q = pairs.approx_query_length_quantiles(spark, base).first()
    lengths = [r.n for r in inputs(spark, base).all_rows().select(query_length("search_term").alias("n")).collect()]
    n = len(lengths)
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q99", 0.99)):
        v = q[name]
        assert sum(x < v for x in lengths) / n <= p + 0.01
        assert sum(x <= v for x in lengths) / n >= p - 0.01


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_products_found_and_estimated(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = inputs(spark, base).all_rows()
    total = rows.count()
    exact = {r.product_uid: r["count"] for r in rows.groupBy("product_uid").count().collect()}
    got = {r.product_uid: r.est_pairs for r in pairs.approx_top_products(spark, base).collect()}
    assert {k for k, c in exact.items() if k is not None and c >= 0.01 * total} <= set(got)
    assert all(exact[k] >= 0.005 * total for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * total for k in got)
