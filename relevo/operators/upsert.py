"""Keyed tables kept current by merging batches of new rows (upsert).

A table is a folder of numbered versions (`version=N/attempt=A`, Parquet).
A merge reads the current version, lets each key keep its latest row by an
order column, and writes the next version, so readers never see a
half-written table and merging the same batch twice gives the same content.
Nothing is deleted: a failed write is superseded by the next attempt.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_COMMIT = "version int, attempt string"


def latest_per_key(df: DataFrame, key: str = "id", order: str = "logged_at", prefer: str | None = None) -> DataFrame:
    """One row per key: the one with the latest `order` value; on ties the lowest `prefer` value."""
    ordering = [F.col(order).desc_nulls_last()]
    if prefer is not None:
        ordering.append(F.col(prefer).asc())
    ordering += [F.col(c).asc_nulls_last() for c in df.columns if c not in (key, order, prefer)]
    w = Window.partitionBy(key).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _latest(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    """The newest committed (version, attempt); versions without a commit record were never finished."""
    try:
        commits = spark.read.schema(_COMMIT).parquet(f"{table_dir.rstrip('/')}/commits")
    except AnalysisException:
        return None
    newest = commits.agg(F.max(F.struct("version", "attempt"))).first()[0]
    return None if newest is None else (newest["version"], newest["attempt"])


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    latest = _latest(spark, table_dir)
    return None if latest is None else latest[0]


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    latest = _latest(spark, table_dir)
    if latest is None:
        return None
    version, attempt = latest
    return spark.read.parquet(f"{table_dir.rstrip('/')}/version={version}/attempt={attempt}")


def _write_version(df: DataFrame, table_dir: str, version: int) -> int:
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{table_dir.rstrip('/')}/version={version}/attempt={attempt}")
    # Only now do readers see the version.
    record = df.sparkSession.range(1).select(F.lit(version).alias("version"), F.lit(attempt).alias("attempt"))
    record.write.mode("append").parquet(f"{table_dir.rstrip('/')}/commits")
    return version


def create_table(spark: SparkSession, table_dir: str, rows: DataFrame, key: str = "id",
                 order: str = "logged_at") -> int:
    """Creates a keyed table (version 1) from `rows`, keeping the latest row of each key.

    `table_dir` must not hold a table yet."""
    return _write_version(latest_per_key(rows, key, order), table_dir, 1)


def merge_into(spark: SparkSession, table_dir: str, updates: DataFrame, key: str = "id",
               order: str = "logged_at") -> int:
    """Merges `updates` into the table: new keys are inserted, existing keys take an update
    only when its `order` value is later. Within `updates` the latest row of a key wins.
    Returns the version written."""
    current = read_current(spark, table_dir)
    incoming = updates.withColumn("_src", F.lit(1))
    combined = incoming if current is None else current.withColumn("_src", F.lit(0)).unionByName(incoming)
    merged = latest_per_key(combined, key, order, prefer="_src").drop("_src")
    return _write_version(merged, table_dir, (current_version(spark, table_dir) or 0) + 1)
