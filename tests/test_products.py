"""Repaired texts, full-text scores, facets, product documents and ranked phrases."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from relevo.functions.repair import repair_text
from relevo.operators.fulltext import index_texts, score_full_text
from relevo.operators.ranking import number_rows
from relevo.operators.skew import left_join_hot
from relevo.plans.evaluation import rank_phrases, worst_served_phrases
from relevo.plans.products import product_documents, repair_texts, word_runs


def repaired_by_hand(text: str) -> str:
    out, at = "", 0
    while at < len(text):
        for size in (2, 3, 4):
            try:
                character = text[at : at + size].encode("latin-1").decode("utf-8")
            except UnicodeError:
                continue
            if len(character) == 1 and ord(character) > 127:
                out, at = out + character, at + size
                break
        else:
            out, at = out + text[at], at + 1
    out = "".join(c for i, c in enumerate(out) if c != "Â" or out[i + 1 : i + 2].isalpha())
    out = re.sub("<br>|<br/>|<br />", " ", out, flags=re.IGNORECASE)
    known = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "#39": "'", "nbsp": " "}
    return re.sub("&(amp|lt|gt|quot|#39|nbsp);", lambda m: known[m[1]], out)


def test_texts_are_repaired_as_character_by_character(spark):
    # Damaged texts made up for the test.
    misread = ["café", "5–inch", "\U0001f529 bolt", "€ 3", "½ in", "퟿"]
    texts = [t.encode("utf-8").decode("latin-1") for t in misread]
    texts += [*misread, "", "Â", "Â x ÂbÂ2", "a<BR/>b<br >c<br />", "&amp;lt; &lt;b&gt; &quot;&#39;&nbsp;&AMP;", "â\u0080", "í \u0080"]
    texts += ["Ã\u0083Â©", "long Â° text " * 20_000, "\U0001f529\nÃ©"]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").select("text", repair_text("text").alias("repaired")).collect()
    assert {r.text: r.repaired for r in rows} == {None: None} | {t: repaired_by_hand(t) for t in texts}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_tables_and_their_changes(spark, data_dir, tmp_folder, folder):
    base = f"{data_dir}/{folder}"
    found = {(r.field, r.original): (r.repaired, r.rows) for r in repair_texts(spark, base, f"{tmp_folder}/out").collect()}
    fields = {"train_pairs": ["product_title", "search_term"], "test_pairs": ["product_title", "search_term"],
              "product_descriptions": ["product_description"], "product_attributes": ["value"]}
    expected: dict = {}
    for table, names in fields.items():
        given, written = (spark.read.parquet(f"{at}/{table}.parquet") for at in (base, f"{tmp_folder}/out"))
        assert given.columns == written.columns and given.count() == written.count()
        for name in names:
            texts = [r[0] for r in given.select(name).collect()]
            assert sorted(repaired_by_hand(t) for t in texts if t is not None) == sorted(r[0] for r in written.select(name).collect() if r[0] is not None)
            for text in texts:
                if text is not None and repaired_by_hand(text) != text:
                    expected[name, text] = (repaired_by_hand(text), expected.get((name, text), (None, 0))[1] + 1)
    assert found == expected and found


def test_full_text_scores_with_and_without_hot_words(spark, monkeypatch):
    rows = [(1, "steel bolt"), (1, "steel bolt"), (1, "Steel  nut"), (2, "wood"), (2, None), (3, "nan"), (None, "steel")]
    index = index_texts(spark.createDataFrame(rows, "product_uid long, text string"))
    pairs = spark.createDataFrame(
        [(10, 1, "STEEL steel"), (11, 1, "bolt wood"), (12, 3, "steel"), (13, 2, None), (14, 2, ""), (15, 1, "steel")],
        "id long, product_uid long, search_term string",
    )
    plain = {r.id: r.score for r in score_full_text(pairs, index, 3).collect()}
    assert plain[10] == plain[15] > 0 and plain[11] > 0 and [plain[i] for i in (12, 13, 14)] == [0, 0, 0]
    monkeypatch.setattr("relevo.operators.skew.hot_key_splits", lambda _, key: {"token": {"steel": 3}, "place": {"1 steel": 4}}[key])
    assert {r.id: r.score for r in score_full_text(pairs, index, 3).collect()} == pytest.approx(plain)


def test_index_shuffles_texts_and_not_their_tokens(spark):
    index = index_texts(spark.createDataFrame([(1, "steel bolt")], "product_uid long, text string"))
    plan = index._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert dealt and not [keys for keys in dealt if "token" in keys]
    assert sum("text" not in keys for keys in dealt) == 1


def test_hot_keys_keep_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr("relevo.operators.skew.hot_key_splits", lambda *_: {1: 5})
    left = spark.range(100).select("id", F.when(F.col("id") < 90, F.col("id") % 3).alias("k"))
    joined = left_join_hot(left, spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k long, v string"), "k", ("id",))
    assert joined.columns == ["k", "id", "v"]
    assert {r.v: r["count"] for r in joined.groupBy("v").count().collect()} == {None: 40, "a": 30, "b": 30, "c": 30}


def test_word_runs_are_whole_words_in_order(spark):
    runs = spark.createDataFrame([("a b a b",)], "p string").select(word_runs("p", 2)).first()[0]
    assert sorted(runs) == ["a", "a b", "b", "b a"]


def test_documents_are_written_as_json_lines(spark, data_dir, tmp_folder):
    rows = product_documents(spark, f"{data_dir}/sf0.001", f"{tmp_folder}/out").collect()
    lines = [json.loads(line) for path in Path(f"{tmp_folder}/out").glob("part-*") for line in path.read_text("utf-8").splitlines() if line]
    assert sorted(r.product_uid for r in rows) == sorted(d["product_uid"] for d in lines)
    assert all(list(d) == ["product_uid", "title", "descriptions", "attributes", "searches"] for d in lines)


def test_rows_are_numbered_over_many_ranges(spark):
    rows = number_rows(spark.range(5_000, numPartitions=7).select((F.col("id") * 37 % 5_000).alias("x")), F.desc("x")).collect()
    assert {r.x: r["rank"] for r in rows} == {x: 5_000 - x for x in range(5_000)}
    assert number_rows(spark.range(0), F.asc("id")).collect() == []


def test_phrases_are_ranked_by_missing_relevance(spark):
    rows = [(1, "a", 7, 3.0, None), (2, "a", 5, 3.0 - 1e-12, 1.0), (3, "b", 9, None, 1.5), (4, "b", 9, 1.0, None), (5, "b", 4, 1.2, None), (6, "c", 1, 2.0, None)]
    found = rank_phrases(spark.createDataFrame(rows, "id long, phrase string, product_uid long, label double, predicted double")).collect()
    assert [(r["rank"], r.phrase, r.searches, r.graded, r.best_product) for r in sorted(found)] == [(1, "b", 3, 2, 9), (2, "c", 1, 1, 1), (3, "a", 2, 2, 5)]
    assert sorted(found)[0].missed == pytest.approx(5.3) and sorted(found)[0].mean_relevance == pytest.approx(3.7 / 3)


def test_every_phrase_has_one_place(spark, data_dir):
    rows = sorted(worst_served_phrases(spark, f"{data_dir}/sf0.001").collect())
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len({r.phrase for r in rows}) == len(rows)
    assert all(a.missed >= b.missed for a, b in zip(rows, rows[1:]))
    assert all(1 <= r.mean_relevance <= 3 for r in rows if r.graded < r.searches)
