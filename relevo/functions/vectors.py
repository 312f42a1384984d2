"""Column expressions comparing numeric arrays (embeddings, word-vector means).

They use Spark's higher-order array functions, so the work stays in the JVM
and needs no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def as_doubles(vector: Column | str) -> Column:
    return _col(vector).cast("array<double>")


def dot(a: Column | str, b: Column | str) -> Column:
    return _sum(F.zip_with(_col(a), _col(b), lambda x, y: x * y))


def cosine_similarity(a: Column | str, b: Column | str) -> Column:
    """dot(a, b) / sqrt(dot(a, a) * dot(b, b)).

    Null when either vector is null or holds a null, when the lengths differ,
    or when either norm is zero.
    """
    left, right = as_doubles(a), as_doubles(b)
    aa = _sum(F.transform(left, lambda x: x * x))
    bb = _sum(F.transform(right, lambda y: y * y))
    denominator = F.sqrt(aa * bb)
    return F.when(
        (F.size(left) == F.size(right)) & (denominator > 0),
        dot(left, right) / denominator,
    )


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    """L2 distance, padding the shorter vector with zeros.

    Null when either vector is null or holds a null element.
    """
    left, right = as_doubles(a), as_doubles(b)
    has_null = F.exists(left, lambda x: x.isNull()) | F.exists(right, lambda y: y.isNull())
    squares = F.zip_with(
        left, right, lambda x, y: F.pow(F.coalesce(x, F.lit(0.0)) - F.coalesce(y, F.lit(0.0)), 2)
    )
    return F.when(~has_null, F.sqrt(_sum(squares)))
