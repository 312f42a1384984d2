"""Catalogue search and spelling suggestions against versions that compare everything with everything."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from relevo.functions.text import MISSING_VALUE_TEXTS
from relevo.operators.search import index_titles, matching_titles, suggest_words
from relevo.plans.search import compare_search_algorithms, correct_search_terms, search_catalogue
from relevo.sources.tables import load_search_tables


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        differing = [at for at in range(len(a)) if a[at] != b[at]]
        swapped = len(differing) == 2 and differing[1] == differing[0] + 1 and a[differing[0]] == b[differing[1]] and a[differing[1]] == b[differing[0]]
        return len(differing) == 1 or swapped
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:at] + long[at + 1 :] == short for at in range(len(long)))


def best_suggestion(word: str, products: dict[str, int]) -> tuple:
    near = [(-n, other) for other, n in products.items() if one_edit_apart(word, other)]
    return (min(near)[1], -min(near)[0]) if near else (None, None)


def test_suggestions_of_every_kind_of_edit(spark):
    # Made-up words: one letter and two, repeated letters, letters outside ASCII and outside the first 65,536 code points.
    known = {"drill": 5, "drills": 5, "dril": 9, "a": 1, "ab": 2, "größe": 3, "𐐨𐐩": 1, "bolt": 4, "bold": 4, "colt": 4}
    asked = ["rdill", "drilll", "drlil", "bollt", "b", "ba", "x", "grösse", "größen", "𐐩𐐨", "𐐨", "bolx", "solt", "drlli", "zz", "boltss"]
    words = spark.createDataFrame([(w,) for w in asked], "word string")
    catalogue = spark.createDataFrame(list(known.items()), "word string, products long")
    found = {r.word: (r.suggestion, r.suggestion_products) for r in suggest_words(words, catalogue).collect()}
    assert found == {word: best_suggestion(word, known) for word in asked}


def letters(text: str | None) -> set[str]:
    if text is None or text in MISSING_VALUE_TEXTS:
        return set()
    return {t for t in re.split(r"[ \t\n\x0b\f\r]", text.lower()) if t.isalpha()}


def test_search_words_are_corrected_as_by_comparing_all(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        tables = load_search_tables(spark, f"{data_dir}/{folder}")
        pairs = [r for t in (tables.train_pairs, tables.test_pairs) for r in t.select("id", "product_uid", "product_title", "search_term", "logged_at").collect()]
        holders: dict[str, set] = {}
        texts = [(r.product_uid, r.product_title) for r in pairs]
        texts += tables.descriptions.collect() + tables.attributes.select("product_uid", "value").collect()
        for product, text in texts:
            for word in letters(text) if product is not None else ():
                holders.setdefault(word, set()).add(product)
        first: dict = {}
        for r in sorted(pairs, key=lambda r: r.logged_at):
            first.setdefault(r.id, r.search_term)
        counts: dict[str, int] = {}
        for term in first.values():
            for word in letters(term) - set(holders):
                counts[word] = counts.get(word, 0) + 1
        products = {word: len(held) for word, held in holders.items()}
        found = {r.word: tuple(r)[1:] for r in correct_search_terms(spark, f"{data_dir}/{folder}").collect()}
        assert found == {word: (n, *best_suggestion(word, products)) for word, n in counts.items()}
        assert any(suggestion for _, suggestion, _ in found.values())


def test_hot_words_are_split_without_losing_matches(spark, monkeypatch):
    titles = spark.range(60).select(F.col("id").alias("product_uid"), F.concat(F.lit("Steel  bolt "), F.col("id") % 3).alias("product_title"))
    phrases = spark.createDataFrame([("steel",), ("bolt steel 1",), ("steel nut",), ("bol",)], "phrase string")
    monkeypatch.setattr("relevo.operators.search.hot_key_splits", lambda *_: {"steel": 4, "bolt": 3})
    found = matching_titles(phrases, index_titles(titles)).groupBy("phrase").count().collect()
    assert {r.phrase: r["count"] for r in found} == {"steel": 60, "bolt steel 1": 20}


def test_compared_algorithms_keep_their_laws(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    shown, matched = sorted(compare_search_algorithms(spark, base).collect(), key=lambda r: r.algorithm)
    assert (shown.algorithm, matched.algorithm) == ("shown", "word_match")
    assert shown.phrases == matched.phrases >= shown.phrases_won + matched.phrases_won
    assert all(1 <= r.mean_relevance <= 3 for r in (shown, matched))
    tests = {r.phrase for r in spark.read.parquet(f"{base}/test_pairs.parquet").select(F.lower(F.trim("search_term")).alias("phrase")).collect()}
    results = [r for r in search_catalogue(spark, base).collect() if r.phrase in tests]
    assert matched.results >= len(results)
