"""Vector measures: edge cases, NumPy parity and properties."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from relevo.functions.vectors import cosine_similarity, euclidean_distance

CASES = [
    ([10.0, 10.0, 10.0], [5.0, 5.0], None, 12.247449),
    ([1.0, 2.0, 3.0], [4.0, 5.0, 6.0], 0.974632, 5.196152),
    ([1.0, 0.0], [-1.0, 0.0], -1.0, 2.0),
    ([0.0, 0.0], [3.0, 4.0], None, 5.0),
    (None, [1.0], None, None),
    ([1.0, None], [1.0, 2.0], None, None),
]


def test_edge_cases(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in CASES], "a array<double>, b array<double>")
    got = df.select(cosine_similarity("a", "b").alias("c"), euclidean_distance("a", "b").alias("d")).collect()
    for (_, _, cos, dist), row in zip(CASES, got):
        assert (row.c is None) == (cos is None)
        if cos is not None:
            assert math.isclose(row.c, cos, abs_tol=1e-6)
        assert (row.d is None) == (dist is None)
        if dist is not None:
            assert math.isclose(row.d, dist, abs_tol=1e-6)


vectors = st.lists(st.floats(-100, 100, allow_nan=False), min_size=1, max_size=8)


@settings(max_examples=20, deadline=None)
@given(rows=st.lists(st.tuples(vectors, vectors), min_size=1, max_size=15))
def test_numpy_parity_and_symmetry(spark, rows):
    df = spark.createDataFrame(rows, "a array<double>, b array<double>")
    got = df.select(
        cosine_similarity("a", "b").alias("ab"),
        cosine_similarity("b", "a").alias("ba"),
        euclidean_distance("a", "b").alias("dab"),
        euclidean_distance("b", "a").alias("dba"),
    ).collect()
    for (a, b), row in zip(rows, got):
        n = max(len(a), len(b))
        pa, pb = np.pad(a, (0, n - len(a))), np.pad(b, (0, n - len(b)))
        assert math.isclose(row.dab, float(np.linalg.norm(pa - pb)), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(row.dab, row.dba, rel_tol=1e-12, abs_tol=1e-12)
        norms = np.linalg.norm(a) * np.linalg.norm(b)
        if len(a) != len(b) or norms == 0:
            assert row.ab is None
            continue
        assert row.ab is not None and -1 - 1e-12 <= row.ab <= 1 + 1e-12
        assert math.isclose(row.ab, float(np.dot(a, b) / norms), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(row.ab, row.ba, rel_tol=1e-12, abs_tol=1e-12)
