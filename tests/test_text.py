"""Text functions: edge cases, parity with Spark ML and Python, and properties."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from relevo.functions.text import (
    ENGLISH_STOP_WORDS,
    query_length,
    remove_stop_words,
    token_match_score,
    tokenize,
)

TOKEN_CASES = [
    ("Angle  Bracket", ["angle", "", "bracket"], 2),
    (" a b  ", ["", "a", "b"], 2),
    ("", [""], 0),
    ("   ", [], 0),
    ("a\tb\nc", ["a", "b", "c"], 3),
    ("a\xa0b", ["a\xa0b"], 2),
    ("1/2 in., É", ["1/2", "in.,", "é"], 3),
    (None, [], 0),
]

MATCH_CASES = [
    (["hi", "my", "name"], ["hi", "abc", "names"], 3),
    (["bolt", "bolt"], ["bolt", "bolts"], 6),
    (["angle", "", "bracket"], ["steel", "angle", "tie"], 5),
    (["a"], ["angle", "bracket", "tie"], 2),
    (["mp", "pt"], ["empty"], 2),
    (["BOLT"], ["bolt"], 2),
    ([], ["bolt"], 0),
]


def test_stop_words_are_spark_defaults(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def test_tokenize_and_length_edge_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "t string")
    got = df.select(tokenize("t").alias("tok"), query_length("t").alias("n")).collect()
    for (text, tokens, length), row in zip(TOKEN_CASES, got):
        assert row.tok == tokens, text
        assert row.n == length, text


def test_remove_stop_words_keeps_order_repeats_and_punctuation(spark):
    df = spark.createDataFrame([(["The", "bolt", "", "the,", "bolt", "in"],)], "a array<string>")
    assert df.select(remove_stop_words("a")).first()[0] == ["bolt", "", "the,", "bolt"]


def test_match_score_cases(spark):
    df = spark.createDataFrame(MATCH_CASES, "a array<string>, b array<string>, s int")
    got = [r[0] for r in df.select(token_match_score("a", "b")).collect()]
    assert got == [s for _, _, s in MATCH_CASES]


def test_tokenize_can_leave_out_empty_tokens(spark):
    df = spark.createDataFrame([(1, " a  b "), (2, ""), (3, None)], "id int, t string")
    got = {r.id: r.tokens for r in df.select("id", tokenize("t", drop_empty=True).alias("tokens")).collect()}
    assert got == {1: ["a", "b"], 2: [], 3: []}


def test_tokenizer_parity_on_real_phrases(spark, data_dir):
    pairs = spark.read.parquet(f"{data_dir}/sf0.01/test_pairs.parquet").where(F.col("search_term").isNotNull())
    titles = pairs.select(F.col("product_title").alias("t"))
    phrases = pairs.select(F.col("search_term").alias("t"))
    for df in (titles, phrases):
        checked = Tokenizer(inputCol="t", outputCol="ref").transform(df).withColumn("mine", tokenize("t"))
        assert checked.where(F.col("ref") != F.col("mine")).count() == 0


def test_stop_word_parity_on_descriptions(spark, data_dir):
    desc = spark.read.parquet(f"{data_dir}/odd/product_descriptions.parquet").where(
        F.col("product_description").isNotNull()
    )
    toks = Tokenizer(inputCol="product_description", outputCol="raw").transform(desc)
    ref = StopWordsRemover(inputCol="raw", outputCol="ref").transform(toks)
    mine = ref.withColumn("mine", remove_stop_words(tokenize("product_description")))
    assert mine.where(F.col("ref") != F.col("mine")).count() == 0


def test_query_length_matches_python_split(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/train_pairs.parquet").select("search_term")
    got = rows.select("search_term", query_length("search_term").alias("n")).collect()
    for r in got:
        expected = 0 if r.search_term is None else len(r.search_term.split())
        assert r.n == expected, repr(r.search_term)


def _python_score(a, b):
    total = 0
    for x in a:
        for y in b:
            x_, y_ = x.lower(), y.lower()
            total += 2 if x_ == y_ else (1 if x_ in y_ or y_ in x_ else 0)
    return total


words = st.lists(st.sampled_from(["", "a", "an", "bolt", "bolts", "Bolt", "ol", "steel", "é", "x y"]), max_size=6)


@settings(max_examples=25, deadline=None)
@given(pairs=st.lists(st.tuples(words, words), min_size=1, max_size=20))
def test_match_score_is_symmetric_and_matches_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs, "a array<string>, b array<string>")
    got = df.select(token_match_score("a", "b").alias("ab"), token_match_score("b", "a").alias("ba")).collect()
    for (a, b), row in zip(pairs, got):
        assert row.ab == row.ba == _python_score(a, b)


@pytest.mark.parametrize("text", ["x\x1cy", "a b", "  ", "　", "one\x85two"])
def test_query_length_unicode_separators(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(query_length("t")).first()[0] == len(text.split())
