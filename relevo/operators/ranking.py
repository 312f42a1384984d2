"""Global row numbers without moving all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relevo.session import materialize

# monotonically_increasing_id() keeps the partition above this bit and the row's place in it below.
_PLACE_BITS = 33


def number_rows(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Adds consecutive numbers from 1 in the given order.

    The rows are sorted by ranges and written once with their place in their
    range; only one count for each range meets in a single task.
    """
    placed = materialize(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "sorted_rows")
    part = F.shiftright("_place", _PLACE_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_rows")
    starts = sizes.select("_part", before.alias("_before"))
    numbered = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    place = F.col("_place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return numbered.withColumn(name, F.col("_before") + place + 1).drop("_place", "_part", "_before")
