"""Ingest: the four source CSV files to typed Parquet tables.

Files are Latin-1 CSV with a header, quotes escaped by doubling and quoted
fields that may span lines. Missing-value texts become null (as the pandas
reader makes them), blank attribute rows are dropped, the text grade becomes
a number, and everything else passes through byte for byte.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relevo.operators.catalog import drop_blank_rows
from relevo.operators.pairs import parse_relevance
from relevo.sources.csv import read_csv
from relevo.sources.tables import ATTRIBUTES, SCHEMAS, TRAIN_PAIRS, apply_schema


def ingest_table(spark: SparkSession, name: str, csv_path: str, output_path: str, multi_line: bool = True) -> tuple[int, int, int]:
    """Reads one source file, cleans it and writes it as Parquet; returns (read, dropped, written).

    Without `multi_line`, for files whose quoted fields hold no line breaks, large files are split over many tasks.
    """
    typed = read_csv(spark, csv_path, SCHEMAS[name], multi_line=multi_line)
    if name == TRAIN_PAIRS:
        typed = typed.withColumn("relevance", parse_relevance("relevance"))
    blank = F.lit(False)
    if name == ATTRIBUTES:
        blank = F.lit(True)
        for c in typed.columns:
            blank = blank & F.col(c).isNull()
    # The counts are observed while the table is written, so the file is read once.
    stats = Observation(f"ingest_{name}")
    counted = typed.withColumn("_blank", blank).observe(
        stats, F.count(F.lit(1)).alias("read"), F.count(F.when(F.col("_blank"), 1)).alias("dropped")
    )
    counted.where(~F.col("_blank")).drop("_blank").write.parquet(output_path)
    read, dropped = stats.get["read"], stats.get["dropped"]
    return read, dropped, read - dropped


def ingest_positional(spark: SparkSession, csv_path: str, schema: T.StructType, output_path: str, multi_line: bool = True) -> None:
    """Writes a CSV export as Parquet with the names and types of `schema`, given to its columns by position.

    Rows whose fields are all missing are dropped. Keys that the export wrote as
    decimals, such as 100001.0, become whole numbers; a field that its type cannot hold becomes null.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    rows = drop_blank_rows(read_csv(spark, csv_path, texts, multi_line=multi_line))
    apply_schema(rows, schema).write.parquet(output_path)


def ingest_inputs(spark: SparkSession, csv_paths: Mapping[str, str], output_dir: str, multi_line: bool = True) -> DataFrame:
    """Ingests every named source file to `<output_dir>/<name>` (new folders); returns one report row per table."""
    rows = []
    for name, path in csv_paths.items():
        read, dropped, written = ingest_table(spark, name, path, f"{output_dir.rstrip('/')}/{name}", multi_line)
        rows.append((name, read, dropped, written))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_dropped bigint, rows_written bigint"
    )
