"""Salted joins give exactly the rows of a plain left join, hot keys included."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from relevo.operators.enrich import enrich
from relevo.operators.pairs import earliest_copies, label_pairs
from relevo.operators.skew import hot_key_splits, salted_left_join
from relevo.sources.tables import load_search_tables


def test_hot_keys_found_and_bounded(spark):
    # Key 1 holds half of the rows; the others are spread thinly.
    rows = [(i, 1 if i % 2 == 0 else i) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k long")
    splits = hot_key_splits(df, "k", partitions=8, min_rows_per_part=1)
    assert set(splits) == {1}
    assert 2 <= splits[1] <= 8


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame([(i, 1 if i % 3 else i % 7) for i in range(300)] + [(999, None)], "id long, k long")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (5, None)], "k long, v string")
    splits = {1: 5}
    salted = salted_left_join(left, right, "k", splits, ("id",)).drop("_salt")
    plain = left.join(right, "k", "left")
    cols = ["id", "k", "v"]
    assert Counter(map(tuple, salted.select(cols).collect())) == Counter(map(tuple, plain.select(cols).collect()))


def test_enrichment_with_forced_splits_equals_unsalted(spark, data_dir):
    t = load_search_tables(spark, f"{data_dir}/odd")
    kept = earliest_copies(label_pairs(t.train_pairs, t.test_pairs))
    hot = hot_key_splits(label_pairs(t.train_pairs, t.test_pairs), "product_uid", partitions=400, min_rows_per_part=1)
    assert hot, "the popular products should be found at this partition count"
    cols = ["id", "description", "brand"]
    salted = enrich(kept, t.descriptions, t.attributes, splits=hot).select(cols)
    plain = enrich(kept, t.descriptions, t.attributes, splits={}).select(cols)
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))


def test_earliest_copy_wins(spark):
    # Made-up log rows: id 7 is delivered twice, the later copy first in the file.
    rows = [(7, "2026-01-02 00:00:00"), (7, "2026-01-01 00:00:00"), (8, "2026-01-03 00:00:00")]
    df = spark.createDataFrame(rows, "id long, logged_at string").withColumn("logged_at", F.to_timestamp("logged_at"))
    kept = {r.id: str(r.logged_at) for r in earliest_copies(df).collect()}
    assert kept == {7: "2026-01-01 00:00:00", 8: "2026-01-03 00:00:00"}


def test_upsert_inserts_new_keys_updates_only_later_rows_and_is_idempotent(spark, tmp_folder):
    from datetime import datetime

    from relevo.operators.upsert import create_table, merge_into, read_current

    def rows(spec):
        return spark.createDataFrame([(i, s, datetime(2026, 1, d)) for i, s, d in spec],
                                     "id long, score double, logged_at timestamp")

    table = f"{tmp_folder}/scores"
    # Made-up scores: id 1 has two copies in the first batch; id 2 gets an older update.
    create_table(spark, table, rows([(1, 1.0, 1), (1, 2.0, 3), (2, 5.0, 5)]))
    update = rows([(2, 9.0, 4), (3, 7.0, 6), (1, 4.0, 9)])
    merge_into(spark, table, update)
    once = sorted(map(tuple, read_current(spark, table).collect()))
    merge_into(spark, table, update)
    assert sorted(map(tuple, read_current(spark, table).collect())) == once
    assert [(i, s) for i, s, _ in once] == [(1, 4.0), (2, 5.0), (3, 7.0)]


def test_restrict_to_products_cuts_small_key_sets_and_passes_large_ones(spark):
    from relevo.operators.enrich import product_keys, restrict_to_products

    side = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "product_uid long, v string")
    pairs = spark.createDataFrame([(10, 1), (11, 1), (12, 3), (13, None)], "id long, product_uid long")
    cut = sorted(r.v for r in restrict_to_products(side, pairs).collect())
    assert cut == ["a", "c"]
    assert product_keys(pairs, max_keys=1) is None
    whole = sorted(r.v for r in restrict_to_products(side, pairs, max_keys=1).collect())
    assert whole == ["a", "b", "c", "d"]
