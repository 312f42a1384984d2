"""Results that must not depend on the machine, the input's layout or an unfinished write."""

from __future__ import annotations

from pyspark.sql import functions as F

from relevo.operators.model import predict, train_forest
from relevo.operators.upsert import create_table, read_current
from relevo.plans.pairs import top_products_by_searches


def test_forest_does_not_depend_on_partitions(spark):
    noise = F.pmod(F.xxhash64("id"), F.lit(100)) / 50
    rows = spark.range(400).select("id", noise.alias("label"), (noise + F.col("id") % 7).alias("a"), (F.col("id") % 5).alias("b"))

    def scores(parts: int) -> list:
        model = train_forest(rows.repartition(parts), ["a", "b"], num_trees=5, max_depth=4)
        return [r.prediction for r in predict(model, rows).orderBy("id").collect()]

    assert scores(3) == scores(7)


def test_unfinished_version_is_not_read(spark, tmp_folder):
    rows = spark.range(100).withColumn("logged_at", F.lit(1))
    create_table(spark, f"{tmp_folder}/t", rows)
    # Made-up leftover of a merge that died before its commit.
    rows.limit(10).write.parquet(f"{tmp_folder}/t/version=2/attempt=9")
    assert read_current(spark, f"{tmp_folder}/t").count() == 100


def test_an_id_naming_two_products_counts_for_both(spark, tmp_folder):
    pair = "id long, product_uid long, product_title string, search_term string, searched_at timestamp, logged_at timestamp"
    times = [F.timestamp_seconds(F.lit(0)).alias(c) for c in ("searched_at", "logged_at")]
    rows = spark.createDataFrame([(1, 5, "a", "x"), (1, 6, "b", "x"), (2, 5, "a", "y")], pair.split(", searched_at")[0])
    rows.select("*", *times).write.parquet(f"{tmp_folder}/test_pairs.parquet")
    labelled = rows.limit(0).withColumn("relevance", F.lit("1")).select(
        "id", "product_uid", "product_title", "search_term", "relevance", *times
    )
    labelled.write.parquet(f"{tmp_folder}/train_pairs.parquet")
    text = spark.createDataFrame([], "product_uid long, product_description string")
    text.write.parquet(f"{tmp_folder}/product_descriptions.parquet")
    facts = spark.createDataFrame([], "product_uid long, name string, value string")
    facts.write.parquet(f"{tmp_folder}/product_attributes.parquet")
    found = top_products_by_searches(spark, tmp_folder).collect()
    assert [(r.product_uid, r.pairs, r.share) for r in found] == [(5, 2, 1.0), (6, 1, 0.5)]
