"""Reference SQL (DuckDB) for the embedding comparisons."""

from __future__ import annotations


_PAIRS = """WITH pairs AS (
    SELECT a.vec_id AS vec_id_a, b.vec_id AS vec_id_b, a.embedding::DOUBLE[] AS a, b.embedding::DOUBLE[] AS b
    FROM embeddings a JOIN embeddings b ON b.vec_id = a.vec_id + 1
)
"""

EMBEDDING_COSINE = _PAIRS + """
SELECT vec_id_a, vec_id_b,
       CASE WHEN len(a) = len(b) AND list_dot_product(a, a) * list_dot_product(b, b) > 0
            THEN list_dot_product(a, b) / sqrt(list_dot_product(a, a) * list_dot_product(b, b)) END AS cosine
FROM pairs
"""

EMBEDDING_DISTANCE = _PAIRS + """
SELECT vec_id_a, vec_id_b,
       CASE WHEN a IS NULL OR b IS NULL THEN NULL
            WHEN list_bool_or(list_transform(a, lambda x: x IS NULL)) OR list_bool_or(list_transform(b, lambda y: y IS NULL))
            THEN NULL
            ELSE sqrt(list_sum(list_transform(range(1, greatest(len(a), len(b)) + 1),
                 lambda i: (coalesce(a[i], 0.0) - coalesce(b[i], 0.0)) ** 2)))
       END AS distance
FROM pairs
"""
