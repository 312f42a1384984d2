"""Numbers the rows of a table in a given order, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relevo.session import materialize


def number_rows(rows: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Adds `name`, which counts the rows from 1 in the given order; rows that tie come in any order.

    The table is written, as sorting reads it twice, then sorted in ranges and
    written again; the sizes of the ranges before a row's own complete its number.
    Only these sizes, one for each task, are broadcast.
    """
    place = F.monotonically_increasing_id()  # the number of the range, then the place in it
    placed = materialize(materialize(rows, "unsorted-rows").orderBy(*order).withColumn(name, place), "sorted-rows")
    within, part = F.col(name).bitwiseAND((1 << 33) - 1), F.shiftright(name, 33).cast("int")
    sizes = sorted(placed.groupBy(part.alias("_range")).count().collect())
    before, ranges = 0, []
    for number, size in sizes:
        ranges.append((number, before))
        before += size
    starts = rows.sparkSession.createDataFrame(ranges, "_range int, _before long")
    numbered = placed.join(F.broadcast(starts), part == F.col("_range"))
    return numbered.withColumn(name, F.col("_before") + within + 1).drop("_range", "_before")
