"""Keys that arrive as decimals or text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(col: str) -> Column:
    """The column as a 64-bit integer; a value that is not a whole number becomes null and then never joins."""
    c = F.col(col)
    text = c.cast("string")
    # Text is cut at the point: a double would round the largest keys.
    exact = F.when(text.rlike(r"^[+-]?\d+(\.0*)?$"), F.regexp_replace(text, r"\..*", "").try_cast("bigint"))
    as_double = c.try_cast("double")
    return F.coalesce(exact, F.when(as_double == F.floor(as_double), as_double.try_cast("bigint")))
