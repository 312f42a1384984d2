"""Model queries: word vectors, the eight pair features, training, tuning and scoring.

Feature tables are written once under the session's checkpoint folder before
any model is fitted, so iterative fits read a short lineage, and models never
see unlabelled rows during training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relevo.functions.text import tokenize
from relevo.operators.embeddings import TRAINING_TASKS, embed_tokens, fit_embeddings, word_vectors
from relevo.operators.features import ALL_FEATURES, FEATURE_SETS, vector_features
from relevo.operators.model import TRAINING_PARTITIONS, cross_validate, predict, rmse, train_forest
from relevo.operators.pairs import holdout_side
from relevo.plans.common import SearchInputs, inputs
from relevo.plans.pairs import utc_day
from relevo.session import materialize, scratch_path
from relevo.sources.csv import read_prediction_files, read_predictions, write_csv, write_predictions
from relevo.sources.published import publish, published

PAIR_FEATURE_COLUMNS = ("id", "labelled") + ALL_FEATURES


def training_corpus(src: SearchInputs, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sentences for word vectors: the query, title and brand tokens of kept labelled pairs, with their id."""
    kept = src.kept_pairs(labelled=True)
    brands = src.enriched(kept, descriptions=False, text=False, tokens=True)
    sentences = [(kept, tokenize("search_term")), (kept, tokenize("product_title")), (brands, F.col("brand_tokens"))]
    queries, titles, brands = (rows.select("id", *keep, tokens.alias("sentence")) for rows, tokens in sentences)
    return queries.unionByName(titles).unionByName(brands)


def fit_pair_embeddings(src: SearchInputs, seed: int = 42, min_count: int = 0,
                        num_partitions: int = TRAINING_TASKS) -> Word2VecModel:
    """One shared 10-dimensional skip-gram model over the labelled training sentences."""
    return fit_embeddings(training_corpus(src), seed=seed, min_count=min_count, num_partitions=num_partitions)


def fit_field_embeddings(src: SearchInputs, seed: int = 42) -> dict[str, Word2VecModel]:
    """One model per field (query, title, brand), each on that field's labelled tokens alone.

    The fields then live in unrelated vector spaces, so their cosines compare
    unrelated coordinates; the shared model is the default for that reason.
    """
    kept = src.kept_pairs(labelled=True)
    corpora = {
        "query_tokens": kept.select(tokenize("search_term").alias("sentence")),
        "title_tokens": kept.select(tokenize("product_title").alias("sentence")),
        "brand_tokens": src.enriched(kept, descriptions=False, text=False, tokens=True).select(
            F.col("brand_tokens").alias("sentence")
        ),
    }
    return {field: fit_embeddings(corpus, seed=seed) for field, corpus in corpora.items()}


def pair_feature_rows(src: SearchInputs, embeddings: Word2VecModel | dict[str, Word2VecModel],
                      labelled: bool | None = None, pairs: DataFrame | None = None,
                      splits: dict | None = None, keep: tuple[str, ...] = (),
                      sides: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Enriched kept pairs (or the given `pairs`) with all eight features and the parsed `label`.

    `embeddings` is one shared model or a model per token column; `sides`
    are prepared catalogue tables (see `SearchInputs.enriched`).
    """
    if pairs is None:
        base = src.lexical_rows(labelled)
    else:
        base = src.lexical_rows_of(pairs, splits=splits, sides=sides)

    def model_for(field: str) -> Word2VecModel:
        return embeddings[field] if isinstance(embeddings, dict) else embeddings

    rows = base
    for field, out in (("query_tokens", "query_vector"), ("title_tokens", "title_vector"),
                       ("brand_tokens", "brand_vector")):
        rows = embed_tokens(rows, model_for(field), field, out)
    return vector_features(rows).select(*PAIR_FEATURE_COLUMNS, "label", *keep)


def feature_table(src: SearchInputs, embeddings: Word2VecModel, labelled: bool | None = None) -> DataFrame:
    """The pair features written once to the checkpoint folder and read back."""
    return materialize(pair_feature_rows(src, embeddings, labelled), "pair_features")


def labelled_training_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col("labelled") & F.col("label").isNotNull())


def fit_word_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted vocabulary of the labelled training sentences with 10-dimensional vectors."""
    return word_vectors(fit_pair_embeddings(inputs(spark, base_dir)))


def average_word_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kept pair (and brand row), the mean word vector of its query, title and brand."""
    src = inputs(spark, base_dir)
    model = fit_pair_embeddings(src)
    rows = src.enriched(src.kept_pairs(), descriptions=False, text=False, tokens=True)
    tokens = {"search_term": tokenize("search_term"), "product_title": tokenize("product_title"), "brand": F.col("brand_tokens")}
    fields = [F.struct(F.lit(name).alias("field"), value.alias("tokens")) for name, value in tokens.items()]
    stacked = rows.select("id", F.inline(F.array(*fields)))
    return embed_tokens(stacked, model, "tokens", "vector").select("id", "field", "vector")


def pair_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """All eight features of every enriched pair row."""
    src = inputs(spark, base_dir)
    return pair_feature_rows(src, fit_pair_embeddings(src)).select(*PAIR_FEATURE_COLUMNS)


@dataclass
class ScoringRun:
    """What a scoring run produced: the written predictions and the fitted models."""

    predictions_path: str
    scored_rows: int
    embeddings: Word2VecModel
    model: PipelineModel


def fit_models(src: SearchInputs, num_trees: int = 200, max_depth: int = 10, seed: int = 0, min_count: int = 0,
               vector_tasks: int = TRAINING_TASKS, forest_tasks: int = TRAINING_PARTITIONS, labelled: bool | None = None):
    """Word vectors and the forest, both fitted on labelled rows only; also returns the feature table.

    With `labelled` the table has no other rows, which spares their features where only the models are needed.
    """
    embeddings = fit_pair_embeddings(src, min_count=min_count, num_partitions=vector_tasks)
    features = feature_table(src, embeddings, labelled)
    model = train_forest(labelled_training_rows(features), ALL_FEATURES, num_trees=num_trees,
                         max_depth=max_depth, seed=seed, partitions=forest_tasks)
    return embeddings, model, features


def score_pairs(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                num_trees: int = 200, max_depth: int = 10, seed: int = 0, **training: int) -> ScoringRun:
    """Trains on all labelled pairs and writes `id,prediction` CSV for every unlabelled row.

    `training` holds the other settings of `fit_models`.
    """
    src = inputs(spark, base_dir)
    embeddings, model, features = fit_models(src, num_trees, max_depth, seed, **training)
    report = Observation("scored_rows")
    scored = predict(model, features.where(~F.col("labelled"))).select("id", "prediction")
    out = output_dir or scratch_path(spark, "predictions")
    write_predictions(scored.observe(report, F.count(F.lit(1)).alias("rows")), out)
    return ScoringRun(out, report.get["rows"], embeddings, model)


def train_and_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions for every unlabelled pair row, read back from the written CSV."""
    run = score_pairs(spark, base_dir)
    return read_predictions(spark, run.predictions_path)


def prediction_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC search day of the unlabelled pairs: how the predictions are spread.

    Columns: day, scored_rows, mean_prediction, std_prediction, share_above_2_5,
    and the training labels' mean and standard deviation for comparison. A day
    whose predictions drift from the training distribution points at changed
    searches or catalogue text. Rows without a search time form the null day.
    """
    src = inputs(spark, base_dir)
    _, model, features = fit_models(src)
    labels = labelled_training_rows(features)
    label_mean = labels.select(F.avg("label")).scalar()
    label_std = labels.select(F.stddev_pop("label")).scalar()
    scored = predict(model, features.where(~F.col("labelled"))).select("id", "prediction")
    days = src.kept_pairs(labelled=False).select("id", utc_day("searched_at").alias("day"))
    per_day = scored.join(days, "id", "left").groupBy("day").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg("prediction").alias("mean_prediction"),
        F.stddev_pop("prediction").alias("std_prediction"),
        (F.count(F.when(F.col("prediction") > 2.5, 1)) / F.count(F.lit(1))).alias("share_above_2_5"),
    )
    return per_day.withColumns({"label_mean": label_mean, "label_std": label_std})


_GRID_SCHEMA = T.StructType(
    [
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("feature_set", T.StringType()),
        T.StructField("mean_rmse", T.DoubleType()),
        T.StructField("chosen", T.BooleanType()),
    ]
)


@dataclass
class TunedRun:
    """The hold-out rows with their predictions, the error on them, and the models that made them."""

    rows: DataFrame
    rmse: float
    embeddings: Word2VecModel
    model: PipelineModel


def _search(src: SearchInputs, parallelism: int = 4, min_count: int = 0, labelled: bool | None = True):
    """The grid search on the 70% side of the labelled pairs, the word vectors and the features of the pairs asked for."""
    embeddings = fit_pair_embeddings(src, min_count=min_count)
    features = feature_table(src, embeddings, labelled)
    train = labelled_training_rows(features).where(holdout_side("id") == "train")
    sets = {"A": FEATURE_SETS["A"], "B": FEATURE_SETS["B"]}
    return cross_validate(train, feature_sets=sets, parallelism=parallelism), embeddings, features


def grid_search_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean two-fold RMSE of the 12 grid candidates on the 70% side, with the chosen one marked."""
    result, _, _ = _search(inputs(spark, base_dir))
    rows = [
        (c.max_depth, c.num_trees, c.feature_set, m, i == result.chosen)
        for i, (c, m) in enumerate(zip(result.candidates, result.mean_rmse))
    ]
    return spark.createDataFrame(rows, _GRID_SCHEMA)


def evaluate_holdout(spark: SparkSession, base_dir: str, output_dir: str | None = None, parallelism: int = 4) -> TunedRun:
    """Predicts the 30% hold-out with the refit best candidate.

    The rows, their CSV file and the RMSE are published under `output_dir` in
    place of those of an earlier run.
    """
    result, embeddings, features = _search(inputs(spark, base_dir), parallelism)
    holdout = labelled_training_rows(features).where(holdout_side("id") == "holdout")
    scored = predict(result.model, holdout).select("id", F.col("label").alias("relevance"), "prediction", "query_length")

    def write(run: str) -> None:
        scored.write.parquet(f"{run}/rows")
        rows = spark.read.parquet(f"{run}/rows")
        write_csv(rows.select("id", "prediction"), f"{run}/csv", encoding="UTF-8")
        rows.agg(rmse(rows, "relevance").alias("rmse")).write.json(f"{run}/rmse")

    run = publish(spark, output_dir or scratch_path(spark, "holdout_predictions"), write)
    error = spark.read.schema("rmse double").json(f"{run}/rmse").first()["rmse"]
    return TunedRun(spark.read.parquet(f"{run}/rows"), error, embeddings, result.model.bestModel)


def publish_tuned_model(spark: SparkSession, base_dir: str, output_dir: str, min_count: int = 0, parallelism: int = 4) -> str:
    """Tunes the forest, refits the best candidate on all labelled pairs and publishes it with its predictions.

    Word vectors, forest, chosen settings and the predictions of all unlabelled
    pairs become current together; until then, and if the run fails, those
    published before under `output_dir` stay. The predictions are made by a
    separate session from the saved models. Words rarer than `min_count` count as unknown.
    """
    src = inputs(spark, base_dir)
    result, embeddings, features = _search(src, parallelism, min_count, labelled=None)
    chosen = result.candidates[result.chosen]
    columns = FEATURE_SETS[chosen.feature_set]
    model = train_forest(labelled_training_rows(features), columns, num_trees=chosen.num_trees, max_depth=chosen.max_depth)

    def write(run: str) -> None:
        save_models(embeddings, model, run)
        settings = [(chosen.max_depth, chosen.num_trees, chosen.feature_set)]
        spark.createDataFrame(settings, "max_depth int, num_trees int, feature_set string").write.json(f"{run}/settings")
        scored = predict_with_saved(spark.newSession(), base_dir, run)
        write_csv(scored, f"{run}/predictions", encoding="UTF-8")

    return publish(spark, output_dir, write)


def read_tuned_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """The predictions published last under `output_dir`, with the settings of the model that made them."""
    run = published(spark, output_dir)
    settings = spark.read.schema("max_depth int, num_trees int, feature_set string").json(f"{run}/settings").first()
    scored = read_prediction_files(spark, f"{run}/predictions")
    return scored.withColumns({name: F.lit(value) for name, value in settings.asDict().items()})


def tune_and_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions of the tuned forest for every unlabelled pair row, read back from where they are published."""
    output_dir = scratch_path(spark, "tuned_model")
    publish_tuned_model(spark, base_dir, output_dir)
    return read_tuned_predictions(spark, output_dir)


def holdout_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out rows with their grade and the tuned model's prediction."""
    rows = evaluate_holdout(spark, base_dir).rows
    return rows.select("id", "relevance", "prediction")


def holdout_error_by_query_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out RMSE of the tuned model per query word count."""
    rows = evaluate_holdout(spark, base_dir).rows
    return rows.groupBy("query_length").agg(
        F.count(F.lit(1)).alias("rows"),
        rmse(rows, "relevance").alias("rmse"),
    )


def feature_set_comparison(spark: SparkSession, base_dir: str, num_trees: int = 100, max_depth: int = 10,
                           seed: int = 0) -> DataFrame:
    """Hold-out RMSE of one forest per feature set (A, B and all eight)."""
    src = inputs(spark, base_dir)
    features = feature_table(src, fit_pair_embeddings(src), labelled=True)
    labelled = labelled_training_rows(features).withColumn("side", holdout_side("id"))
    train = labelled.where(F.col("side") == "train")
    holdout = labelled.where(F.col("side") == "holdout")
    n_train, n_holdout = train.count(), holdout.count()
    rows = []
    for name in ("A", "B", "all"):
        model = train_forest(train, FEATURE_SETS[name], num_trees=num_trees, max_depth=max_depth, seed=seed)
        scored = predict(model, holdout)
        error = scored.agg(rmse(scored).alias("rmse")).first()["rmse"]
        rows.append((name, n_train, n_holdout, float(error)))
    return spark.createDataFrame(
        rows, "feature_set string, n_train bigint, n_holdout bigint, holdout_rmse double"
    )


def forest_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of each of the eight features in the forest trained on all labelled pairs."""
    src = inputs(spark, base_dir)
    embeddings = fit_pair_embeddings(src)
    features = feature_table(src, embeddings, labelled=True)
    model = train_forest(labelled_training_rows(features), ALL_FEATURES)
    importances = model.stages[-1].featureImportances.toArray()
    rows = [(i, name, float(importances[i])) for i, name in enumerate(ALL_FEATURES)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def save_models(embeddings: Word2VecModel, model: PipelineModel, model_dir: str) -> None:
    embeddings.write().save(f"{model_dir}/word_vectors")
    model.write().save(f"{model_dir}/forest")


def predict_with_saved(spark: SparkSession, base_dir: str, model_dir: str) -> DataFrame:
    """(id, prediction) of the unlabelled pair rows by the models that `save_models` wrote."""
    embeddings = Word2VecModel.load(f"{model_dir}/word_vectors")
    model = PipelineModel.load(f"{model_dir}/forest")
    return predict(model, pair_feature_rows(inputs(spark, base_dir), embeddings, labelled=False)).select("id", "prediction")


def score_with_models(spark: SparkSession, base_dir: str, model_dir: str, output_dir: str) -> DataFrame:
    """Scores unlabelled pairs with word vectors and a forest saved by an earlier run."""
    write_predictions(predict_with_saved(spark, base_dir, model_dir), output_dir)
    return read_predictions(spark, output_dir)


def score_with_saved_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trains and saves the models, then scores in a separate session from the saved copies."""
    src = inputs(spark, base_dir)
    embeddings, model, _ = fit_models(src, labelled=True)
    model_dir = scratch_path(spark, "models")
    save_models(embeddings, model, model_dir)
    later = spark.newSession()
    return score_with_models(later, base_dir, model_dir, scratch_path(later, "saved_model_predictions"))

