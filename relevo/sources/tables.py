"""Readers for the four input tables of the relevance job.

Tables are Parquet files named after the table inside one folder. Columns are
selected by name with the declared types, so scans read only what a plan
uses and Catalyst can push filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relevo.functions.keys import whole_number

TRAIN_PAIRS = "train_pairs"
TEST_PAIRS = "test_pairs"
DESCRIPTIONS = "product_descriptions"
ATTRIBUTES = "product_attributes"

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product_uid", T.LongType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("search_term", T.StringType()),
        T.StructField("searched_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)
LABELLED_PAIR_SCHEMA = T.StructType(
    PAIR_SCHEMA.fields[:4] + [T.StructField("relevance", T.StringType())] + PAIR_SCHEMA.fields[4:]
)
DESCRIPTION_SCHEMA = T.StructType(
    [
        T.StructField("product_uid", T.LongType()),
        T.StructField("product_description", T.StringType()),
    ]
)
ATTRIBUTE_SCHEMA = T.StructType(
    [
        T.StructField("product_uid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

SCHEMAS = {
    TRAIN_PAIRS: LABELLED_PAIR_SCHEMA,
    TEST_PAIRS: PAIR_SCHEMA,
    DESCRIPTIONS: DESCRIPTION_SCHEMA,
    ATTRIBUTES: ATTRIBUTE_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads one input table and casts it to its declared schema by column name."""
    df = spark.read.parquet(table_path(base_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class SearchTables:
    """The four inputs of the job as lazy DataFrames."""

    train_pairs: DataFrame
    test_pairs: DataFrame
    descriptions: DataFrame
    attributes: DataFrame


def load_search_tables(spark: SparkSession, base_dir: str) -> SearchTables:
    return SearchTables(
        train_pairs=read_table(spark, base_dir, TRAIN_PAIRS),
        test_pairs=read_table(spark, base_dir, TEST_PAIRS),
        descriptions=read_table(spark, base_dir, DESCRIPTIONS),
        attributes=read_table(spark, base_dir, ATTRIBUTES),
    )


def apply_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Imposes names and types on a table by column position, in one projection of casts.

    Casts that cannot be made give null; integers may be written as decimals ('100001.0').
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"table has {len(df.columns)} columns, schema {len(schema.fields)}")
    renamed = df.toDF(*schema.names)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            cols.append(whole_number(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return renamed.select(*cols)
