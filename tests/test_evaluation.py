"""Backtests, rankings, uncertain pairs and published models."""

from __future__ import annotations

import math
from threading import Event

import numpy as np
import pytest
from pyspark.sql import functions as F

from relevo.functions.text import normalize_phrase
from relevo.operators.embeddings import fit_embeddings, word_vectors
from relevo.operators.model import cross_validate, predict, predict_with_spread, train_forest
from relevo.operators.pairs import holdout_side, parse_relevance, split_holdout
from relevo.plans import evaluation, modeling
from relevo.plans.common import inputs
from relevo.sources.published import publish, published


def made_up_rows(spark, n: int = 300):
    noise = F.pmod(F.xxhash64("id"), F.lit(100)) / 50
    return spark.range(n).select("id", noise.alias("label"), (noise + F.col("id") % 7).alias("a"), (F.col("id") % 5).cast("double").alias("b"))


def test_spread_equals_the_single_trees(spark):
    rows = made_up_rows(spark)
    model = train_forest(rows, ["a", "b"], num_trees=7, max_depth=4)
    found = predict_with_spread(model, rows).orderBy("id").collect()
    assembled = model.stages[0].transform(rows)
    trees = np.array([[r.prediction for r in tree.transform(assembled).orderBy("id").collect()] for tree in model.stages[-1].trees])
    assert np.allclose([r.uncertainty for r in found], trees.std(axis=0))
    assert np.allclose([r.prediction for r in found], [r.prediction for r in predict(model, rows).orderBy("id").collect()])


def test_vectors_and_search_errors_do_not_depend_on_the_layout(spark):
    words = F.array(*[F.concat(F.lit("w"), F.pmod(F.xxhash64("id", F.lit(i)), F.lit(9)).cast("string")) for i in range(6)])
    corpus = spark.range(200).select("id", words.alias("sentence"))
    rows = made_up_rows(spark).withColumn("c", F.col("b") * 2)
    sets = {"x": ["a", "b"], "y": ["b", "c"]}

    def fitted(parts: int) -> tuple:
        vectors = {r.word: r.vector for r in word_vectors(fit_embeddings(corpus.repartition(parts))).collect()}
        return vectors, cross_validate(rows.repartition(parts), depths=(3,), trees=(4,), feature_sets=sets).mean_rmse

    assert fitted(3) == fitted(7)
    assert word_vectors(fit_embeddings(corpus, num_partitions=3)).count() == 9


def test_a_vocabulary_too_large_for_the_driver_is_refused(spark):
    corpus = spark.createDataFrame([(["a", "a", "b", "c"],), (["a", "b", "d"],)], "sentence array<string>")
    with pytest.raises(ValueError, match="min_count=2"):
        fit_embeddings(corpus, max_words=3)
    assert word_vectors(fit_embeddings(corpus, max_words=3, min_count=2)).count() == 2


def test_ndcg_of_a_made_up_ranking(spark):
    rows = [("p", 1, 3.0, 0.1), ("p", 2, 1.0, 0.9), ("p", 3, 2.0, 0.9), ("q", 1, 2.0, 5.0), ("q", 2, 2.0, 5.0)]
    found = evaluation.ndcg(spark.createDataFrame(rows, "phrase string, product_uid long, grade double, score double"), "phrase", "score")
    dcg = 1 / math.log2(2) + 2 / math.log2(3) + 3 / math.log2(4)
    best = 3 / math.log2(2) + 2 / math.log2(3) + 1 / math.log2(4)
    assert {r.phrase: round(r.ndcg, 12) for r in found.collect()} == {"p": round(dcg / best, 12), "q": 1.0}


def test_no_phrase_is_scored_by_a_model_that_saw_it(spark, data_dir, monkeypatch):
    src = inputs(spark, f"{data_dir}/sf0.001")
    phrases = {r.id: r.phrase for r in src.kept_pairs(True).select("id", normalize_phrase("search_term").alias("phrase")).collect()}
    seen = []

    def spy(function):
        def wrapped(rows, *args, **kwargs):
            seen[-1:] = [*seen[-1:], {phrases[r.id] for r in rows.select("id").collect()}]
            return function(rows, *args, **kwargs)

        return wrapped

    def spied_predict(model, rows):
        tested = {phrases[r.id] for r in rows.select("id").collect()}
        assert tested and all(not tested & trained_on for trained_on in seen)
        seen.clear()
        return predict(model, rows)

    monkeypatch.setattr(evaluation, "fit_embeddings", spy(fit_embeddings))
    monkeypatch.setattr(evaluation, "train_forest", spy(train_forest))
    monkeypatch.setattr(evaluation, "predict", spied_predict)
    scored = evaluation.unseen_phrase_predictions(src)
    assert scored.count() == src.lexical_rows(True).where("label is not null").count()


def test_ranking_quality_lies_between_0_and_1(spark, data_dir):
    row = evaluation.ranking_quality(spark, f"{data_dir}/sf0.01").first()
    assert row.products >= 2 * row.phrases > 0
    assert 0 <= row.title_match_ndcg <= 1 + 1e-9 and 0 <= row.model_ndcg <= 1 + 1e-9


def test_backtest_ignores_later_months(spark, data_dir, tmp_folder):
    base = f"{data_dir}/sf0.001"
    whole = evaluation.monthly_backtest(spark, base).orderBy("month").collect()
    assert [r.n_train for r in whole[1:]] == [r.n_train + r.n_test for r in whole[:-1]]
    for name in ("test_pairs", "product_descriptions", "product_attributes"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{tmp_folder}/{name}.parquet")
    changed = F.when(F.col("logged_at") < F.lit(whole[2].month), F.col("search_term")).otherwise("other words")
    spark.read.parquet(f"{base}/train_pairs.parquet").withColumn("search_term", changed).write.parquet(f"{tmp_folder}/train_pairs.parquet")
    assert evaluation.monthly_backtest(spark, tmp_folder).orderBy("month").collect()[:2] == whole[:2]


def test_backtest_fits_the_models_of_several_months_at_once(spark, data_dir, monkeypatch):
    started, together = [], Event()

    def predict(pairs, trained_on, tested):
        started.append(tested)
        if len(started) > 1:
            together.set()
        assert together.wait(60)
        return pairs.rows.where(tested(F.col("part"))).withColumn("prediction", F.lit(2.0))

    monkeypatch.setattr(evaluation.PartedPairs, "predict", predict)
    assert evaluation.monthly_backtest(spark, f"{data_dir}/sf0.001").count() == len(started) > 1


def test_most_uncertain_pairs_come_first(spark, data_dir):
    src = inputs(spark, f"{data_dir}/sf0.001")
    every = evaluation.most_uncertain_pairs(src, 10**6).orderBy("rank").collect()
    able = {r.id: tuple(r) for r in src.kept_pairs(False).where("search_term rlike '(?U)[^\\\\s\\\\x1c-\\\\x1f]'").select("id", "product_uid", "product_title", "search_term").collect()}
    assert {r.id: tuple(r)[1:5] for r in every} == able
    assert [r["rank"] for r in every] == list(range(1, len(able) + 1))
    assert [(-r.uncertainty, r.id) for r in every] == sorted((-r.uncertainty, r.id) for r in every)
    assert all(0 <= r.uncertainty <= 1 and 1 <= r.prediction <= 3 for r in every)
    assert evaluation.most_uncertain_pairs(src, 5).orderBy("rank").collect() == every[:5]


def test_a_failed_run_leaves_the_last_results_in_place(spark, tmp_folder):
    publish(spark, tmp_folder, lambda run: spark.range(3).write.parquet(f"{run}/rows"))

    def fail(run: str) -> None:
        spark.range(2).write.parquet(f"{run}/rows")
        raise OSError("made-up failure after half of the files")

    with pytest.raises(OSError):
        publish(spark, tmp_folder, fail)
    assert spark.read.parquet(f"{published(spark, tmp_folder)}/rows").count() == 3
    publish(spark, tmp_folder, lambda run: spark.range(7).write.parquet(f"{run}/rows"))
    assert spark.read.parquet(f"{published(spark, tmp_folder)}/rows").count() == 7


def test_tuned_model_is_published_with_its_predictions(spark, data_dir, tmp_folder, monkeypatch):
    small = modeling.cross_validate
    monkeypatch.setattr(modeling, "cross_validate", lambda *args, **kwargs: small(*args, depths=(3, 4), trees=(5,), **kwargs))
    base = f"{data_dir}/sf0.001"
    for min_count in (0, 2):
        run = modeling.publish_tuned_model(spark, base, tmp_folder, min_count=min_count)
        assert published(spark, tmp_folder) == run
        found = modeling.read_tuned_predictions(spark, tmp_folder)
        expected = modeling.predict_with_saved(spark, base, run)
        assert sorted(map(tuple, found.select("id", "prediction").collect())) == sorted(map(tuple, expected.collect()))
        assert found.select("max_depth", "num_trees", "feature_set").distinct().count() == 1
    for _ in range(2):
        tuned = modeling.evaluate_holdout(spark, base, tmp_folder + "/holdout")
        assert tuned.rows.count() > 0 and tuned.rmse > 0


def test_split_without_and_with_a_key(spark):
    rows = spark.range(1000).withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    for key in ("id", None):
        train, holdout = split_holdout(rows, key)
        assert train.count() + holdout.count() == 2000 and 1200 < train.count() < 1600
    train, holdout = split_holdout(rows, "id")
    assert train.join(holdout, "id").count() == 0


def test_grade_ranges_hold_their_share(spark):
    rows = [(x / 1000, x / 1000 + (x * 7919 % 101) / 100) for x in range(2000)]
    ranges = evaluation.grade_ranges(spark.createDataFrame(rows, "prediction double, label double"))
    assert len(ranges) == 10 and ranges[-1][0] == math.inf
    found = [next((low, high) for up_to, low, high in ranges if prediction <= up_to) for prediction, _ in rows]
    inside = [low <= label <= high for (low, high), (_, label) in zip(found, rows)]
    assert 0.88 < sum(inside) / len(rows) < 0.94
    assert all(high - low < 1.25 for low, high in found)
    few = evaluation.grade_ranges(spark.createDataFrame(rows[:5], "prediction double, label double"))
    assert len(few) == 1
    assert evaluation.grade_ranges(spark.createDataFrame([], "prediction double, label double")) == []


def test_ranges_hold_human_grades_of_pairs_kept_aside(spark, data_dir):
    src = inputs(spark, f"{data_dir}/sf0.1")
    found = evaluation.grade_unrated_pairs(src).toPandas()
    assert found["id"].is_unique and set(found["id"][~found["labelled"]]) == {r.id for r in src.test_pairs.select("id").distinct().collect()}
    assert ((1 <= found["low"]) & (found["low"] <= found["prediction"]) & (found["prediction"] <= found["high"]) & (found["high"] <= 3)).all()
    assert (found["needs_rater"] == (found["high"] - found["low"] > 1)).all()
    rated = found[found["labelled"]]
    assert rated["relevance"].between(rated["low"], rated["high"]).mean() >= 0.85
    training = src.kept_pairs(True).select(holdout_side("id").alias("side"), parse_relevance("relevance").alias("label")).toPandas().dropna()
    labels = np.sort(training["label"][training["side"] == "train"])
    held = math.ceil(0.9 * len(labels))
    assert (rated["high"] - rated["low"]).mean() < (labels[held - 1 :] - labels[: len(labels) - held + 1]).min()
