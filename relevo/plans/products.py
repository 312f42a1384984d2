"""Product queries: whole-text documents and relevance, facets asked for by phrases, and repaired texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.functions.repair import repair_text
from relevo.functions.text import is_missing_text, normalize_phrase
from relevo.operators.fulltext import index_texts, score_full_text
from relevo.operators.skew import left_join_hot
from relevo.plans.common import SearchInputs, inputs
from relevo.plans.search import catalogue_titles
from relevo.session import materialize, scratch_path

# Attributes that customers ask for by value.
FACETS = ("MFG Brand Name", "Color Family", "Material")


def known_products(src: SearchInputs) -> DataFrame:
    """The distinct product_uids of all four tables."""
    tables = [src.train_pairs, src.test_pairs, src.descriptions, src.attributes]
    found = [table.select("product_uid").where(F.col("product_uid").isNotNull()).distinct() for table in tables]
    return found[0].union(found[1]).union(found[2]).union(found[3]).distinct()


def distinct_texts(text: Column | str) -> Column:
    """Aggregate: the distinct texts in code-point order, without missing ones."""
    t = F.col(text) if isinstance(text, str) else text
    return F.array_sort(F.collect_set(F.when(~is_missing_text(t), t)))


def describe_products(src: SearchInputs) -> DataFrame:
    """(product_uid, title, descriptions, attributes, searches) of every known product.

    Copies are removed before texts are gathered, so a product's row only grows
    with what is known about it.
    """
    searches = src.kept_pairs().groupBy("product_uid").agg(F.count(F.lit(1)).alias("searches"))
    descriptions = src.descriptions.distinct().groupBy("product_uid").agg(distinct_texts("product_description").alias("descriptions"))
    named = src.attributes.where(F.col("name").isNotNull()).select("product_uid", "name", "value").distinct()
    texts = named.groupBy("product_uid", "name").agg(distinct_texts("value").alias("texts")).where(F.size("texts") > 0)
    attributes = texts.groupBy("product_uid").agg(F.array_sort(F.collect_list(F.struct("name", "texts"))).alias("attributes"))
    rows = known_products(src)
    for table in (catalogue_titles(src), descriptions, attributes, searches):
        rows = rows.join(table, "product_uid", "left")
    return rows.select(
        "product_uid",
        F.col("product_title").alias("title"),
        F.coalesce("descriptions", F.array().cast("array<string>")).alias("descriptions"),
        F.coalesce("attributes", F.array().cast("array<struct<name: string, texts: array<string>>>")).alias("attributes"),
        F.coalesce("searches", F.lit(0)).cast("long").alias("searches"),
    )


def product_documents(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Everything known about each product as one JSON document, ready to load into a search engine.

    The documents are written to `output_dir`, which must not exist yet, one a line, and read back.
    """
    documents = describe_products(inputs(spark, base_dir))
    target = output_dir or scratch_path(spark, "product_documents")
    documents.write.option("ignoreNullFields", "false").json(target)
    return spark.read.schema(documents.schema).json(target)


def full_text_relevance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the whole text of each pair's product answers its search phrase (BM25)."""
    src = inputs(spark, base_dir)
    texts = [
        catalogue_titles(src).select("product_uid", F.col("product_title").alias("text")),
        src.descriptions.select("product_uid", F.col("product_description").alias("text")),
        src.attributes.select("product_uid", F.col("value").alias("text")),
    ]
    index = materialize(index_texts(texts[0].unionByName(texts[1]).unionByName(texts[2])), "text_index")
    pairs = materialize(src.kept_pairs().select("id", "product_uid", "search_term"), "searches")
    return score_full_text(pairs, index, known_products(src).count())


def word_runs(phrase: str, longest: int) -> Column:
    """All runs of 1 to `longest` neighbouring words of a normalized phrase."""
    words = F.split(phrase, " ")
    size = F.size(words)

    def from_word(start: Column) -> Column:
        lengths = F.sequence(F.lit(1), F.least(F.lit(longest), size - start + 1))
        return F.transform(lengths, lambda n: F.array_join(F.slice(words, start, n), " "))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), size), from_word)))


def asked_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The brands, colours and materials each search phrase asks for, and whether the product shown has them.

    Phrases meet facet values through their runs of words, by equality. Each
    phrase is looked at once, however often it was typed.
    """
    src = inputs(spark, base_dir)
    facets = src.attributes.where(F.col("product_uid").isNotNull() & F.col("name").isin(*FACETS) & ~is_missing_text("value"))
    facets = facets.select("product_uid", F.col("name").alias("facet"), normalize_phrase("value").alias("value"))
    facets = materialize(facets.where(F.col("value") != "").distinct(), "facet_values")
    longest = facets.select(F.max(F.size(F.split("value", " ")))).first()[0] or 1

    pairs = src.kept_pairs().select("id", "product_uid", normalize_phrase("search_term").alias("phrase"))
    pairs = materialize(pairs.where(F.col("phrase") != ""), "phrases_shown")
    runs = pairs.select("phrase").distinct().select("phrase", F.explode(word_runs("phrase", longest)).alias("value"))
    met = left_join_hot(runs, facets.select("facet", "value").distinct(), "value", ("phrase",)).where(F.col("facet").isNotNull())
    asked = met.groupBy("phrase", "facet").agg(F.array_sort(F.collect_set("value")).alias("asked"))

    place = F.concat_ws(" ", "product_uid", "facet").alias("place")
    offered = facets.groupBy(place).agg(F.array_sort(F.collect_set("value")).alias("offered"))
    asking = left_join_hot(pairs, asked, "phrase", ("id",)).where(F.col("facet").isNotNull())
    rows = left_join_hot(asking.select("id", "facet", "asked", place), offered, "place", ("id",))
    return rows.select(
        "id", "facet", "asked",
        F.coalesce("offered", F.array().cast("array<string>")).alias("offered"),
        F.when(F.col("offered").isNotNull(), F.arrays_overlap("asked", "offered")).alias("agrees"),
    )


def repair_texts(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes all four tables with repaired texts, and lists every text that the repair changes.

    The tables go to `output_dir`, in folders named like the input tables that must not exist yet.
    """
    src = inputs(spark, base_dir)
    target = output_dir or scratch_path(spark, "repaired_tables")
    tables = {
        "train_pairs": (src.train_pairs, ("product_title", "search_term")),
        "test_pairs": (src.test_pairs, ("product_title", "search_term")),
        "product_descriptions": (src.descriptions, ("product_description",)),
        "product_attributes": (src.attributes, ("value",)),
    }
    changed = None
    for name, (table, fields) in tables.items():
        table.withColumns({field: repair_text(field) for field in fields}).write.parquet(f"{target}/{name}.parquet")
        texts = F.array(*[F.struct(F.lit(field).alias("field"), F.col(field).alias("original")) for field in fields])
        rows = table.select(F.inline(texts))
        changed = rows if changed is None else changed.unionByName(rows)
    counted = changed.where(F.col("original").isNotNull()).withColumn("repaired", repair_text("original"))
    return counted.where(F.col("repaired") != F.col("original")).groupBy("field", "original", "repaired").agg(
        F.count(F.lit(1)).alias("rows")
    )
