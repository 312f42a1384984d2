"""Relevance models: feature vectors, random forests, tuning and error measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.operators.features import FEATURE_SET_A, FEATURE_SET_B
from relevo.operators.pairs import holdout_bucket
from relevo.session import scratch_path

FEATURES = "features"


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = FEATURES) -> DataFrame:
    """Packs feature columns into one ML vector in the given order; null or NaN fails."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df.drop(out))


TRAINING_PARTITIONS = 8
# A grid search fits several candidates at a time, which keeps the cores busy with fewer tasks for each.
SEARCH_PARTITIONS = 2
# A forest of 200 trees keeps over a kilobyte for every training row, so a search over a larger table uses more tasks.
MAX_ROWS_PER_TASK = 100_000


def forest(label: str = "label", num_trees: int = 200, max_depth: int = 10, seed: int = 0,
           features: str = FEATURES) -> RandomForestRegressor:
    """The relevance forest: variance impurity, 32 bins, bootstrap, seeded.

    Node ids are cached with the training rows (and checkpointed every 10
    iterations to the session's checkpoint folder), so deep trees are not
    shipped to the executors at every level and a lost executor does not
    replay the whole training lineage.
    """
    return RandomForestRegressor(
        featuresCol=features,
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=10,
        maxMemoryInMB=1024,
    )


def build_pipeline(feature_cols: Sequence[str] | None, **forest_params) -> tuple[Pipeline, VectorAssembler | None, RandomForestRegressor]:
    """Forest alone (input already has `features`) or assembler then forest."""
    rf = forest(**forest_params)
    if feature_cols is None:
        return Pipeline(stages=[rf]), None, rf
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol=FEATURES)
    return Pipeline(stages=[assembler, rf]), assembler, rf


def spread_for_training(df: DataFrame, key: str = "id", partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """Deals training rows to a fixed number of partitions by key and orders them there.

    Tree learners draw their samples per partition and in row order, so the
    same rows give the same forest on any machine and from any input layout.
    Raise `partitions` for training tables of many gigabytes.
    """
    if key not in df.columns:
        return df
    order = [c for c, kind in df.dtypes if kind in ("bigint", "int", "double", "string", "boolean") and c != key]
    return df.repartition(partitions, key).sortWithinPartitions(key, *order)


def train_forest(df: DataFrame, feature_cols: Sequence[str], label: str = "label", num_trees: int = 200,
                 max_depth: int = 10, seed: int = 0, partitions: int = TRAINING_PARTITIONS) -> PipelineModel:
    """Fits assembler + forest on rows with a non-null label, in `partitions` training tasks."""
    pipeline, _, _ = build_pipeline(feature_cols, label=label, num_trees=num_trees, max_depth=max_depth, seed=seed)
    return pipeline.fit(spread_for_training(df.where(F.col(label).isNotNull()), partitions=partitions))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Appends `prediction`, neither rounded nor clipped."""
    return model.transform(df.drop(FEATURES))


def leaf_values(forest_model: RandomForestRegressionModel, spark: SparkSession) -> list[np.ndarray]:
    """The prediction of every leaf of each tree, in the order in which Spark numbers them.

    They are read from the saved form of the model. Their number is bounded by its trees and depth.
    """
    path = scratch_path(spark, "forest")
    forest_model.save(path)
    leaves = spark.read.parquet(f"{path}/data").where("nodeData.leftChild < 0")
    rows = leaves.select("treeID", "nodeData.id", "nodeData.prediction").toPandas().sort_values(["treeID", "id"])
    return [tree["prediction"].to_numpy() for _, tree in rows.groupby("treeID")]


def predict_with_spread(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Appends `prediction`, the mean of the single trees' predictions, and `uncertainty`, their standard deviation.

    Trees that disagree about a row have seen few like it, so its prediction is uncertain.
    """
    values = leaf_values(model.stages[-1], df.sparkSession)

    @F.pandas_udf("prediction double, uncertainty double")
    def spread(leaves: pd.Series) -> pd.DataFrame:
        reached = np.stack(leaves).astype(int) if len(leaves) else np.empty((0, len(values)), int)
        trees = np.array([value[at] for value, at in zip(values, reached.T)])
        return pd.DataFrame({"prediction": trees.mean(axis=0), "uncertainty": trees.std(axis=0)})

    forest_model = model.stages[-1].copy().setLeafCol("_leaves")
    assembled = model.stages[0].transform(df.drop(FEATURES)) if len(model.stages) > 1 else df
    found = forest_model.transform(assembled).withColumn("_spread", spread(vector_to_array("_leaves")))
    return found.drop("prediction", "_leaves", FEATURES).select("*", "_spread.*").drop("_spread")


def rmse(df: DataFrame, label: str = "label", prediction: str = "prediction") -> Column:
    """Root mean squared error as an aggregate column."""
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))


def rmse_value(df: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    return df.agg(rmse(df, label, prediction).alias("rmse")).first()["rmse"]


@dataclass(frozen=True)
class Candidate:
    max_depth: int
    num_trees: int
    feature_set: str


def param_grid(assembler: VectorAssembler, rf: RandomForestRegressor, depths: Sequence[int] = (5, 10),
               trees: Sequence[int] = (40, 100, 200),
               feature_sets: Mapping[str, Sequence[str]] | None = None) -> tuple[list[dict], list[Candidate]]:
    """All (depth, trees, feature set) combinations; the feature subset is itself a parameter."""
    sets = feature_sets or {"A": FEATURE_SET_A, "B": FEATURE_SET_B}
    builder = (
        ParamGridBuilder()
        .addGrid(rf.maxDepth, list(depths))
        .addGrid(rf.numTrees, list(trees))
        .addGrid(assembler.inputCols, [list(v) for v in sets.values()])
    )
    maps = builder.build()
    names = {tuple(v): k for k, v in sets.items()}
    candidates = [
        Candidate(int(m[rf.maxDepth]), int(m[rf.numTrees]), names[tuple(m[assembler.inputCols])]) for m in maps
    ]
    return maps, candidates


def fold_column(key: str = "id", folds: int = 2, seed: int = 7) -> Column:
    """A stable fold number in [0, folds) from a hash of the key; all rows of one key share it."""
    return F.pmod(holdout_bucket(key, seed), F.lit(folds)).cast("int")


@dataclass
class SearchResult:
    model: CrossValidatorModel
    candidates: list[Candidate]
    mean_rmse: list[float]
    chosen: int


def training_tasks(df: DataFrame, least: int) -> int:
    """How many tasks train on `df`: `least`, or more so that none has over MAX_ROWS_PER_TASK rows on average.

    It follows from the rows alone, not from the machine.
    """
    return max(least, -(-df.count() // MAX_ROWS_PER_TASK))


def cross_validate(df: DataFrame, depths: Sequence[int] = (5, 10), trees: Sequence[int] = (40, 100, 200),
                   feature_sets: Mapping[str, Sequence[str]] | None = None, folds: int = 2,
                   label: str = "label", seed: int = 0, parallelism: int = 4,
                   fold_key: str = "id", partitions: int = SEARCH_PARTITIONS) -> SearchResult:
    """Grid search with k-fold cross-validation on keyed folds, then a refit of the best candidate.

    The lowest mean RMSE wins; ties go to fewer trees, then smaller depth,
    then the earlier feature set. Rows are dealt to `partitions` tasks by key, or
    more for large tables, so equal rows give equal errors from any layout of the input.
    """
    sets = feature_sets or {"A": FEATURE_SET_A, "B": FEATURE_SET_B}
    pipeline, assembler, rf = build_pipeline(list(sets.values())[0], label=label, num_trees=15, max_depth=6, seed=seed)
    maps, candidates = param_grid(assembler, rf, depths, trees, sets)
    data = df.where(F.col(label).isNotNull()).withColumn("_fold", fold_column(fold_key, folds))
    data = spread_for_training(data, fold_key, training_tasks(data, partitions))
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=maps,
        evaluator=RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse"),
        numFolds=folds,
        foldCol="_fold",
        parallelism=parallelism,
        seed=seed,
    )
    fitted = cv.fit(data)
    metrics = [float(m) for m in fitted.avgMetrics]
    order = list(sets)
    best = min(
        range(len(candidates)),
        key=lambda i: (metrics[i], candidates[i].num_trees, candidates[i].max_depth, order.index(candidates[i].feature_set)),
    )
    if best != metrics.index(min(metrics)):
        refit_maps = maps[best]
        fitted = CrossValidatorModel(
            pipeline.fit(data, refit_maps), avgMetrics=fitted.avgMetrics, subModels=None
        )
    return SearchResult(fitted, candidates, metrics, best)

