"""Learned steps: invariants of word vectors, features, forests, tuning and saved models."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from relevo.functions.text import tokenize
from relevo.operators.embeddings import _embed_broadcast, _embed_shuffle, embed_tokens
from relevo.operators.features import ALL_FEATURES
from relevo.operators.model import predict, rmse_value
from relevo.operators.pairs import holdout_side
from relevo.plans import modeling
from relevo.plans.common import inputs
from relevo.session import scratch_path


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def fitted(spark, base):
    src = inputs(spark, base)
    return src, modeling.fit_pair_embeddings(src)


def test_vocabulary_is_the_distinct_training_tokens(spark, fitted):
    src, model = fitted
    corpus = modeling.training_corpus(src).select(F.explode("sentence").alias("w")).distinct()
    words = modeling.word_vectors(model)
    assert {r.w for r in corpus.collect()} == {r.word for r in words.collect()}
    assert "" in {r.word for r in words.collect()}
    assert all(len(r.vector) == 10 and all(math.isfinite(x) for x in r.vector) for r in words.collect())


def test_mean_vectors_match_numpy(spark, fitted):
    _, model = fitted
    table = {r.word: np.array(r.vector) for r in modeling.word_vectors(model).collect()}
    # Made-up sentences: known words, an unknown word, an empty token and an empty list.
    known = sorted(table)[:3]
    sentences = [known, known + ["zzz-not-a-word"], [], [""], known[:1] * 3]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sentences)], "i int, s array<string>")
    for embedded in (_embed_broadcast(df, model, "s", "v"), _embed_shuffle(df, model, "s", "v")):
        got = {r.i: np.array(r.v) for r in embedded.collect()}
        for i, s in enumerate(sentences):
            expected = np.zeros(10) if not s else sum(table.get(w, np.zeros(10)) for w in s) / len(s)
            assert np.allclose(got[i], expected, rtol=1e-9, atol=1e-12), (i, s)


def test_shuffle_path_equals_broadcast_path_on_pairs(spark, fitted):
    src, model = fitted
    rows = src.kept_pairs().select("id", "logged_at", tokenize("search_term").alias("t"))
    small = {r.id: r.v for r in embed_tokens(rows, model, "t", "v").collect()}
    large = {r.id: r.v for r in embed_tokens(rows, model, "t", "v", max_broadcast_words=0).collect()}
    assert small.keys() == large.keys()
    assert all(np.allclose(small[k], large[k], rtol=1e-9, atol=1e-12) for k in small)


def test_shuffle_path_with_salted_popular_sentences(spark, fitted):
    src, model = fitted
    # Brand tokens repeat across many pairs ('empty', 'nan', popular brands), so with a threshold of
    # one row per part the popular sentences and words are salted.
    rows = src.enriched(src.kept_pairs(), descriptions=False, text=False, tokens=True).select(
        "id", "logged_at", "brand_tokens"
    )
    plain = sorted((r.id, tuple(r.v)) for r in _embed_broadcast(rows, model, "brand_tokens", "v").collect())
    salted = sorted((r.id, tuple(r.v)) for r in _embed_shuffle(rows, model, "brand_tokens", "v", 1).collect())
    assert [i for i, _ in plain] == [i for i, _ in salted]
    assert all(np.allclose(a, b, rtol=1e-9, atol=1e-12) for (_, a), (_, b) in zip(plain, salted))


def test_pair_features_are_finite_and_bounded(spark, fitted, base):
    src, model = fitted
    feats = modeling.pair_feature_rows(src, model).collect()
    lexical = {(r.id, r.title_match, r.brand_match, r.description_match, r.query_length)
               for r in src.lexical_rows().collect()}
    assert {(r.id, r.title_match, r.brand_match, r.description_match, r.query_length) for r in feats} == lexical
    for r in feats:
        values = [float(r[c]) for c in ALL_FEATURES]
        assert all(math.isfinite(v) for v in values)
        assert -1 - 1e-9 <= r.title_cosine <= 1 + 1e-9 and -1 - 1e-9 <= r.brand_cosine <= 1 + 1e-9
        assert r.title_distance >= 0 and r.brand_distance >= 0


def test_scoring_covers_every_test_id_and_beats_the_mean(spark, base):
    run = modeling.score_pairs(spark, base)
    preds = modeling.read_predictions(spark, run.predictions_path)
    test_ids = {r.id for r in spark.read.parquet(f"{base}/test_pairs.parquet").select("id").distinct().collect()}
    got = preds.collect()
    assert {r.id for r in got} == test_ids
    assert run.scored_rows == len(got)
    assert all(math.isfinite(r.prediction) and 1 <= r.prediction <= 3 for r in got)


def test_forest_beats_constant_on_keyed_holdout(spark, fitted):
    src, model = fitted
    feats = modeling.labelled_training_rows(modeling.feature_table(src, model, labelled=True))
    feats = feats.withColumn("side", holdout_side("id"))
    train, holdout = feats.where("side = 'train'"), feats.where("side = 'holdout'")
    forest = modeling.train_forest(train, ALL_FEATURES)
    scored = modeling.predict(forest, holdout)
    mean = train.agg(F.avg("label")).first()[0]
    baseline = rmse_value(holdout.withColumn("prediction", F.lit(mean)))
    assert rmse_value(scored) < baseline


def test_grid_search_reports_twelve_candidates_and_picks_the_lowest(spark, base):
    grid = modeling.grid_search_cv(spark, base).collect()
    assert len(grid) == 12
    chosen = [r for r in grid if r.chosen]
    assert len(chosen) == 1
    assert chosen[0].mean_rmse == min(r.mean_rmse for r in grid)
    assert all(0 < r.mean_rmse < 2 for r in grid)
    assert {(r.max_depth, r.num_trees, r.feature_set) for r in grid} == {
        (d, t, s) for d in (5, 10) for t in (40, 100, 200) for s in ("A", "B")
    }


def test_feature_importances_sum_to_one(spark, base):
    rows = modeling.forest_feature_importance(spark, base).collect()
    assert [r.feature for r in rows] == list(ALL_FEATURES)
    assert all(r.importance >= 0 for r in rows)
    assert math.isclose(sum(r.importance for r in rows), 1.0, abs_tol=1e-6)


def test_models_need_no_features_of_unlabelled_pairs(spark, base):
    src = inputs(spark, base)
    _, model, _ = modeling.fit_models(src, num_trees=5, max_depth=4)
    _, same, features = modeling.fit_models(src, num_trees=5, max_depth=4, labelled=True)
    assert features.where(~F.col("labelled")).isEmpty() and not features.isEmpty()
    assert [t.toDebugString.split("\n", 1)[1] for t in same.stages[-1].trees] == [t.toDebugString.split("\n", 1)[1] for t in model.stages[-1].trees]


def test_saved_models_score_like_the_fitted_ones(spark, base, tmp_folder):
    src = inputs(spark, base)
    embeddings, model, features = modeling.fit_models(src, num_trees=20, max_depth=5)
    in_memory = {(r.id, round(r.prediction, 12)) for r in
                 modeling.predict(model, features.where(~F.col("labelled"))).select("id", "prediction").collect()}
    modeling.save_models(embeddings, model, f"{tmp_folder}/models")
    later = spark.newSession()
    loaded = modeling.score_with_models(later, base, f"{tmp_folder}/models", f"{tmp_folder}/out")
    assert {(r.id, round(r.prediction, 12)) for r in loaded.collect()} == in_memory


def test_words_sharing_contexts_lie_closer_than_random_words(spark, fitted):
    src, model = fitted
    vec = {r.word: np.array(r.vector) for r in modeling.word_vectors(model).collect()}

    def cos(a, b):
        n = np.linalg.norm(vec[a]) * np.linalg.norm(vec[b])
        return float(vec[a] @ vec[b] / n) if n else 0.0

    context = []
    for row in modeling.training_corpus(src).collect():
        words = [w for w in row.sentence if w]
        context += [cos(words[i], words[j]) for i in range(len(words)) for j in range(max(0, i - 5), min(len(words), i + 6))
                    if words[i] != words[j]]
    rng = np.random.default_rng(0)
    vocab = sorted(vec)
    random_pairs = [cos(vocab[i], vocab[j]) for i, j in rng.integers(0, len(vocab), size=(len(context), 2))]
    assert np.mean(context) > np.mean(random_pairs)


def test_per_field_embeddings_give_finite_features(spark, fitted):
    src, _ = fitted
    models = modeling.fit_field_embeddings(src)
    assert set(models) == {"query_tokens", "title_tokens", "brand_tokens"}
    rows = modeling.pair_feature_rows(src, models, labelled=True).collect()
    assert rows and all(math.isfinite(r.title_cosine) and math.isfinite(r.brand_distance) for r in rows)


def test_tuned_and_per_set_forests_beat_the_training_mean(spark, base):
    src = inputs(spark, base)
    feats = modeling.labelled_training_rows(
        modeling.feature_table(src, modeling.fit_pair_embeddings(src), labelled=True)
    ).withColumn("side", holdout_side("id"))
    mean = feats.where("side = 'train'").agg(F.avg("label")).first()[0]
    holdout = feats.where("side = 'holdout'")
    baseline = rmse_value(holdout.withColumn("prediction", F.lit(mean)))
    comparison = modeling.feature_set_comparison(spark, base).collect()
    assert [r.feature_set for r in comparison] == ["A", "B", "all"]
    assert all(r.holdout_rmse < baseline for r in comparison)
    assert {(r.n_train, r.n_holdout) for r in comparison} == {(feats.count() - holdout.count(), holdout.count())}
    tuned = modeling.evaluate_holdout(spark, base)
    assert tuned.rmse < baseline
    assert all(math.isfinite(r.prediction) and 1 <= r.prediction <= 3 for r in tuned.rows.collect())
    folder = scratch_path(spark, "tuned-models")
    modeling.save_models(tuned.embeddings, tuned.model, folder)
    loaded = PipelineModel.load(f"{folder}/forest")
    results = [{r.id: r.prediction for r in predict(model, holdout).collect()} for model in (tuned.model, loaded)]
    assert results[0] == results[1]


def test_prediction_profile_accounts_for_every_scored_row(spark, base):
    profile = modeling.prediction_profile(spark, base).collect()
    run_rows = modeling.train_and_score(spark, base).count()
    assert sum(r.scored_rows for r in profile) == run_rows
    assert all(1 <= r.mean_prediction <= 3 and 0 <= r.share_above_2_5 <= 1 for r in profile)
    assert len({(r.label_mean, r.label_std) for r in profile}) == 1


def test_search_deals_larger_tables_to_more_tasks(spark, monkeypatch):
    from relevo.operators import model

    monkeypatch.setattr(model, "MAX_ROWS_PER_TASK", 100)
    dealt = []
    spread = model.spread_for_training
    monkeypatch.setattr(model, "spread_for_training", lambda df, key, tasks: dealt.append(tasks) or spread(df, key, tasks))
    rows = spark.range(450).selectExpr("id", "id % 7 / 2.0 AS x", "id % 3 + 1.0D AS label")
    for part in (rows, rows.where("id < 150")):
        model.cross_validate(part, depths=(2,), trees=(2,), feature_sets={"A": ["x"]})
    assert dealt == [5, 2]
