"""Continuous scoring of unlabelled pairs as they are logged."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession

from relevo.operators.enrich import brands_side, descriptions_side, product_keys, restrict_to_products
from relevo.operators.model import predict
from relevo.operators.skew import hot_key_splits
from relevo.plans.common import inputs
from relevo.plans.modeling import pair_feature_rows
from relevo.session import materialize
from relevo.streaming.pairs import dedupe_pairs_stream, first_deliveries, read_batches


def score_pairs_stream(spark: SparkSession, base_dir: str, source_dir: str, output_dir: str,
                       checkpoint_dir: str, embeddings: Word2VecModel, model: PipelineModel,
                       copy_delay_hours: float | None = None, max_files_per_trigger: int | None = None,
                       after: Callable[[DataFrame, int], None] | None = None) -> None:
    """Scores the first copy of every pair landing under `source_dir` with fixed models.

    The catalogue under `base_dir` is tokenized once when the stream starts
    and written to the checkpoint folder; each micro-batch cuts it to its own
    products (a broadcast semi-join on the batch's product keys, behind a
    size check) and is then enriched, embedded and scored exactly like the
    batch job.
    """
    src = inputs(spark, base_dir)
    descriptions = materialize(descriptions_side(src.descriptions, text=False, tokens=True), "stream_descriptions")
    brands = materialize(brands_side(src.attributes, text=False, tokens=True), "stream_brands")

    def score(first: DataFrame) -> DataFrame:
        splits = hot_key_splits(first, "product_uid")
        keys = product_keys(first)
        sides = (restrict_to_products(descriptions, keys=keys), restrict_to_products(brands, keys=keys))
        features = pair_feature_rows(src, embeddings, pairs=first, splits=splits, keep=("logged_at", "searched_at"), sides=sides)
        return predict(model, features).select("id", "prediction", "logged_at", "searched_at")

    dedupe_pairs_stream(spark, source_dir, output_dir, checkpoint_dir, copy_delay_hours, transform=score,
                        max_files_per_trigger=max_files_per_trigger, after=after)


def stream_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """id, prediction of everything the scoring stream has written."""
    written = read_batches(spark, output_dir)
    if written is None:
        return spark.createDataFrame([], "id bigint, prediction double")
    return first_deliveries(written).select("id", "prediction")
