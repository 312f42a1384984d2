"""CSV sources and sinks: Latin-1 input files and prediction output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relevo.functions.keys import whole_number
from relevo.functions.text import MISSING_VALUE_TEXTS
from relevo.sources.published import publish, published

# ISO 8601 with microseconds and the zone offset, so timestamps survive a round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

PREDICTION_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("prediction", T.DoubleType())]
)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "ISO-8859-1",
             multi_line: bool = True, na_values: Sequence[str] | None = MISSING_VALUE_TEXTS) -> DataFrame:
    """Reads a CSV file with a header and a declared schema.

    Quotes are escaped by doubling and quoted fields may span lines. With
    `multi_line` a file is read by one task; callers with one record per line
    can turn it off to split large files. String fields equal to one of
    `na_values` become null, as pandas' reader would make them. All fields are
    read as text and cast afterwards, so the missing-value texts of
    non-string columns are recognised too.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(as_text)
        .csv(path)
    )
    missing = list(na_values or ())

    def clean(name: str):
        c = F.col(name)
        return F.when(c.isin(missing), F.lit(None)).otherwise(c) if missing else c

    present = raw.select(*[clean(f.name).alias(f.name) for f in schema.fields])
    # Integer columns may be written as decimals, which blank lines in an export cause.
    whole = (T.LongType, T.IntegerType)
    return present.select(
        *[(whole_number(f.name) if isinstance(f.dataType, whole) else F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def write_csv(df: DataFrame, path: str, encoding: str = "ISO-8859-1", single_file: bool = False) -> None:
    """Writes a table as CSV with a header to a folder that must not exist yet.

    Existing output is never deleted: a job that replaces its result writes a
    new folder and points readers at it. Values are written untrimmed, null
    as an empty field and the empty string as a quoted empty field, so a
    round trip keeps both apart.
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def write_predictions(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Publishes `id,prediction` rows as CSV under `path` in place of the last ones."""
    rows = df.select("id", "prediction")
    publish(df.sparkSession, path, lambda run: write_csv(rows, run, encoding="UTF-8", single_file=single_file))


def read_prediction_files(spark: SparkSession, path: str) -> DataFrame:
    """The `id,prediction` CSV files of one folder."""
    return spark.read.option("header", True).schema(PREDICTION_SCHEMA).csv(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The predictions published last under `path`."""
    return read_prediction_files(spark, published(spark, path))
