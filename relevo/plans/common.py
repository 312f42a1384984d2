"""Shared building blocks of the query plans: inputs, kept pairs and enriched rows."""

from __future__ import annotations

import copy
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.operators.enrich import enrich, enrich_with_sides
from relevo.operators.features import lexical_features
from relevo.operators.pairs import (
    earliest_copies,
    label_pairs,
    labelled_rows,
    parse_relevance,
    unlabelled_rows,
)
from relevo.operators.skew import hot_key_splits
from relevo.sources.tables import load_search_tables


class SearchInputs:
    """The job's inputs read from one folder, with the derived tables most plans share."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.tables = load_search_tables(spark, base_dir)

    def with_catalogue(self, descriptions: DataFrame, attributes: DataFrame) -> SearchInputs:
        """The same pairs with another catalogue."""
        other = copy.copy(self)
        other.tables = replace(self.tables, descriptions=descriptions, attributes=attributes)
        return other

    @property
    def train_pairs(self) -> DataFrame:
        return self.tables.train_pairs

    @property
    def test_pairs(self) -> DataFrame:
        return self.tables.test_pairs

    @property
    def descriptions(self) -> DataFrame:
        return self.tables.descriptions

    @property
    def attributes(self) -> DataFrame:
        return self.tables.attributes

    def all_rows(self) -> DataFrame:
        """Both pair tables with the `labelled` flag, copies included."""
        return label_pairs(self.train_pairs, self.test_pairs)

    def kept_pairs(self, labelled: bool | None = None) -> DataFrame:
        """One row per id, its earliest-logged copy; optionally one table only."""
        if labelled is True:
            rows = labelled_rows(self.train_pairs)
        elif labelled is False:
            rows = unlabelled_rows(self.test_pairs)
        else:
            rows = self.all_rows()
        return earliest_copies(rows)

    @cached_property
    def product_splits(self) -> dict:
        """Hot products of the pair tables and how many parts each join cuts them into."""
        return hot_key_splits(self.all_rows(), "product_uid")

    def enriched(self, pairs: DataFrame, descriptions: bool = True, brands: bool = True,
                 text: bool = True, tokens: bool = False, splits: dict | None = None,
                 sides: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
        """Attaches catalogue text to `pairs`; hot products are split as found in the pair tables
        unless `splits` is given. `sides` are prepared (description, brand) tables to join instead
        of deriving them from the inputs."""
        if sides is not None:
            return enrich_with_sides(pairs, sides[0], sides[1], splits or {})
        return enrich(
            pairs,
            self.descriptions if descriptions else None,
            self.attributes if brands else None,
            splits=self.product_splits if splits is None else splits,
            text=text,
            tokens=tokens,
        )

    def lexical_rows(self, labelled: bool | None = None, text: bool = False) -> DataFrame:
        """Kept pairs enriched with tokens and the four lexical features, plus `label`."""
        return self.lexical_rows_of(self.kept_pairs(labelled), text=text)

    def lexical_rows_of(self, pairs: DataFrame, text: bool = False, splits: dict | None = None,
                        sides: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
        """Given pairs (common layout) enriched with tokens and lexical features, plus `label`."""
        rows = self.enriched(pairs, text=text, tokens=True, splits=splits, sides=sides)
        return lexical_features(rows).withColumn("label", parse_relevance("relevance"))


def inputs(spark: SparkSession, base_dir: str) -> SearchInputs:
    return SearchInputs(spark, base_dir)


def numeric_label(df: DataFrame) -> DataFrame:
    """Rows with a parsed numeric `label`."""
    return df.where(F.col("label").isNotNull())
