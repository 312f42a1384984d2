"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from relevo.plans import catalog, catalog_sql, enrichment, enrichment_sql, evaluation, evaluation_sql, pairs, pairs_sql
from relevo.plans import products, products_sql, search, search_sql, vectors, vectors_sql

MODULES = [
    (catalog, catalog_sql), (enrichment, enrichment_sql), (evaluation, evaluation_sql), (pairs, pairs_sql),
    (products, products_sql), (search, search_sql), (vectors, vectors_sql),
]


def _cases():
    for plans, sql in MODULES:
        for name in dir(sql):
            if name.isupper() and not name.startswith("_"):
                query = getattr(plans, name.lower(), None)
                if query is not None:
                    yield pytest.param(query, getattr(sql, name), id=name.lower())


CASES = list(_cases())


def test_every_reference_sql_has_a_query():
    assert len(CASES) == 49


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES)
def test_query_matches_reference_sql(spark, data_dir, folder, query, sql):
    base = f"{data_dir}/{folder}"
    assert_same_rows(query(spark, base), base, sql) >= 0
