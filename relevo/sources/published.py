"""Results that replace earlier ones in a folder while others read them.

Each run writes a folder of its own and then, when all of it is there, a record
in `published`. Readers follow the newest record, so they see one run in full,
also when a later one failed midway. Nothing is deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Lets `write` fill a new folder under `path`, makes it the current one and returns it."""
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write(f"{path}/run={run}")
    spark.range(1).select(F.lit(run).alias("run")).write.mode("append").parquet(f"{path}/published")
    return f"{path}/run={run}"


def published(spark: SparkSession, path: str) -> str:
    """The folder published last under `path`."""
    run = spark.read.schema("run string").parquet(f"{path}/published").agg(F.max("run")).first()[0]
    return f"{path}/run={run}"
