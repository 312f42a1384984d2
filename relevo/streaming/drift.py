"""A daily profile of streamed predictions, kept current while pairs are scored, with an alert on days that stray.

Every micro-batch adds the sums from which counts, means and spreads follow, so
the profile never rereads what was scored before. When a file brings an earlier
copy of a pair that was counted already, the sums of the replaced rows are taken off again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.operators.pairs import parse_relevance
from relevo.plans.common import inputs
from relevo.plans.pairs import utc_day
from relevo.streaming.pairs import latest_attempts, replaced_deliveries, run_id, write_batch
from relevo.streaming.scoring import score_pairs_stream

SUMS = ("predictions", "total", "squares", "high")
# Sums are taken of the distance to the middle of the grades, which keeps the spread exact.
MIDDLE = 2.0


def daily_sums(scored: DataFrame, sign: int = 1) -> DataFrame:
    """(day, predictions, total, squares, high) of scored rows by the UTC day of the search, times `sign`."""
    distance = F.col("prediction") - MIDDLE
    parts = [F.count(F.lit(1)), F.sum(distance), F.sum(distance * distance), F.count(F.when(F.col("prediction") > 2.5, 1))]
    days = scored.where(F.col("searched_at").isNotNull()).groupBy(utc_day("searched_at").alias("day"))
    return days.agg(*[(sign * part).alias(name) for name, part in zip(SUMS, parts)])


def profile_predictions_stream(spark: SparkSession, base_dir: str, source_dir: str, output_dir: str, profile_dir: str,
                               checkpoint_dir: str, embeddings: Word2VecModel, model: PipelineModel,
                               copy_delay_hours: float | None = None, max_files_per_trigger: int | None = None) -> None:
    """Scores pairs as they land (see `score_pairs_stream`) and keeps their daily sums in `profile_dir`."""
    run = run_id(checkpoint_dir)

    def add_to_profile(scored: DataFrame, batch_id: int) -> None:
        sums = daily_sums(scored)
        replaced = replaced_deliveries(scored, batch_id, output_dir, run)
        if replaced is not None:
            sums = sums.unionByName(daily_sums(replaced, -1))
        write_batch(sums, batch_id, profile_dir, run)

    score_pairs_stream(spark, base_dir, source_dir, output_dir, checkpoint_dir, embeddings, model, copy_delay_hours,
                       max_files_per_trigger, after=add_to_profile)


def prediction_drift(spark: SparkSession, base_dir: str, profile_dir: str, threshold: float = 0.5) -> DataFrame:
    """The current profile, one row per day, next to the labels that the model was trained on.

    `distance` is how far the day's mean prediction lies from the mean label, in
    standard deviations of the labels; `alert` tells whether it exceeds `threshold`.
    """
    labels = inputs(spark, base_dir).kept_pairs(labelled=True).select(parse_relevance("relevance").alias("label"))
    days = latest_attempts(spark.read.parquet(profile_dir)).groupBy("day").agg(*[F.sum(name).alias(name) for name in SUMS])
    n, mean = F.col("predictions"), F.col("total") / F.col("predictions")
    profile = days.where(n > 0).select(
        "day",
        "predictions",
        (mean + MIDDLE).alias("mean_prediction"),
        F.sqrt(F.greatest(F.col("squares") / n - mean * mean, F.lit(0.0))).alias("stddev_prediction"),
        (F.col("high") / n).alias("share_high"),
        labels.select(F.avg("label")).scalar().alias("label_mean"),
        labels.select(F.stddev_pop("label")).scalar().alias("label_stddev"),
    )
    spread = F.when(F.col("label_stddev") > 0, F.col("label_stddev"))
    distance = F.abs(F.col("mean_prediction") - F.col("label_mean")) / spread
    return profile.withColumn("distance", distance).withColumn("alert", F.coalesce(F.col("distance") > threshold, F.lit(False)))
