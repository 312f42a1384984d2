"""How far the relevance model can stand in for human raters: on new months, on unseen phrases, and which pairs to rate."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relevo.functions.text import normalize_phrase
from relevo.operators.embeddings import embed_tokens, fit_embeddings
from relevo.operators.features import ALL_FEATURES, LEXICAL_FEATURES, vector_features
from relevo.operators.model import fold_column, predict, predict_with_spread, rmse, train_forest
from relevo.operators.pairs import holdout_bucket, holdout_side, parse_relevance
from relevo.operators.ranking import number_rows
from relevo.operators.skew import left_join_hot
from relevo.plans.common import SearchInputs, inputs
from relevo.plans.modeling import fit_models, training_corpus
from relevo.plans.pairs import utc_day
from relevo.session import materialize

TOKENS = ("query", "title", "brand")
# Word vectors are trained by a single task, so the models of several months are fitted side by side.
MONTHS_AT_ONCE = 3


class PartedPairs:
    """Labelled pairs cut into parts, to train on some of them and to predict others.

    `part` is computed from a kept pair's columns. The lexical features are
    derived once for all parts; word vectors and forests see the training parts only.
    With `unlabelled`, pairs without a human grade are there too, to be predicted.
    """

    def __init__(self, src: SearchInputs, part: Column, keep: tuple[str, ...] = (), unlabelled: bool = False):
        columns = ("search_term", "logged_at", "labelled")
        self.corpus = materialize(training_corpus(src, columns).select("id", part.alias("part"), "sentence"), "parted_corpus")
        rows = src.lexical_rows(labelled=None if unlabelled else True).where(~F.col("labelled") | F.col("label").isNotNull())
        kept = ["id", "label", *LEXICAL_FEATURES, *keep, *[f"{name}_tokens" for name in TOKENS]]
        self.rows = materialize(rows.select(*kept, part.alias("part")), "parted_pairs")

    def predict(self, trained_on: Callable[[Column], Column], tested: Callable[[Column], Column]) -> DataFrame:
        """The rows of the tested parts with `prediction`, by models trained on other parts as in regular scoring."""
        part = F.col("part")
        embeddings = fit_embeddings(self.corpus.where(trained_on(part)).select("id", "sentence"))
        rows = self.rows.where(trained_on(part) | tested(part))
        for name in TOKENS:
            rows = embed_tokens(rows, embeddings, f"{name}_tokens", f"{name}_vector").drop(f"{name}_tokens")
        features = vector_features(rows).drop(*[f"{name}_vector" for name in TOKENS])
        features = materialize(features, "parted_features")
        model = train_forest(features.where(trained_on(part)), ALL_FEATURES)
        return predict(model, features.where(tested(part))).drop("features")


def monthly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month after the first, the error on its labelled rows of a model trained on all earlier months.

    baseline_rmse is the error of always guessing the mean label of the training
    rows. Months are those in which pairs were logged, in UTC.
    """
    month = F.trunc(utc_day("logged_at"), "month")
    pairs = PartedPairs(inputs(spark, base_dir), month)
    months = {row["part"]: row["n"] for row in pairs.rows.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}

    def backtest(tested: date) -> tuple:
        scored = pairs.predict(lambda part: part < F.lit(tested), lambda part: part == F.lit(tested))
        mean = pairs.rows.where(F.col("part") < F.lit(tested)).agg(F.avg("label")).first()[0]
        errors = scored.withColumn("mean", F.lit(mean)).agg(rmse(scored).alias("rmse"), rmse(scored, prediction="mean").alias("baseline")).first()
        n_train = sum(n for earlier, n in months.items() if earlier < tested)
        return tested, n_train, months[tested], errors["rmse"], errors["baseline"]

    with ThreadPool(MONTHS_AT_ONCE) as pool:
        found = pool.map(inheritable_thread_target(spark)(backtest), sorted(months)[1:], chunksize=1)
    return spark.createDataFrame(found, "month date, n_train bigint, n_test bigint, rmse double, baseline_rmse double")


def ndcg(rows: DataFrame, group: str, score: str, grade: str = "grade", tie: str = "product_uid") -> DataFrame:
    """(group, ndcg): how close the order by `score` comes to the order by `grade`, as discounted gain against the best possible."""

    def gain(by: str) -> Column:
        rank = F.row_number().over(Window.partitionBy(group).orderBy(F.desc(by), tie))
        return F.col(grade) / F.log2(rank + 1)

    gains = rows.select(group, gain(score).alias("gained"), gain(grade).alias("possible"))
    return gains.groupBy(group).agg((F.sum("gained") / F.sum("possible")).alias("ndcg"))


def unseen_phrase_predictions(src: SearchInputs, folds: int = 3) -> DataFrame:
    """Labelled pair rows with `phrase` and `prediction`, by models that saw no pair of the row's phrase."""
    phrase = normalize_phrase("search_term")
    fold = F.pmod(holdout_bucket(F.coalesce(phrase, F.lit("")), seed=3), F.lit(folds))
    pairs = PartedPairs(src, fold, keep=("product_uid", "search_term"))
    found = [pairs.predict(lambda part: part != n, lambda part: part == n) for n in range(folds)]
    every = found[0]
    for others in found[1:]:
        every = every.unionByName(others)
    return every.withColumn("phrase", phrase)


def ranking_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean NDCG of a phrase's products ordered by the model and by plain title matches, against the human grades.

    Phrases with at least two rated products count. One row.
    """
    scored = unseen_phrase_predictions(inputs(spark, base_dir)).where(F.col("phrase") != "")
    per_id = scored.groupBy("phrase", "product_uid", "id").agg(*[F.avg(c).alias(c) for c in ("label", "title_match", "prediction")])
    products = per_id.groupBy("phrase", "product_uid").agg(
        F.avg("label").alias("grade"), F.avg("title_match").alias("title_match"), F.avg("prediction").alias("prediction")
    )
    several = products.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("phrase"))).where(F.col("n") >= 2)
    several = materialize(several, "rated_products")
    model, words = (ndcg(several, "phrase", score).withColumnRenamed("ndcg", score) for score in ("prediction", "title_match"))
    return model.join(words, "phrase").agg(
        F.count(F.lit(1)).alias("phrases"),
        F.lit(several.count()).cast("long").alias("products"),
        F.avg("prediction").alias("model_ndcg"),
        F.avg("title_match").alias("title_match_ndcg"),
    )


def most_uncertain_pairs(src: SearchInputs, n: int = 1000) -> DataFrame:
    """The `n` unlabelled pairs about which the trees of the relevance forest disagree most.

    Columns: rank, id, product_uid, product_title, search_term, prediction and
    uncertainty, the standard deviation of the single trees' predictions. Pairs
    with an empty phrase are left out. Of an id's rows the most uncertain one counts.
    """
    _, model, features = fit_models(src)
    scored = predict_with_spread(model, features.where(~F.col("labelled") & (F.col("query_length") > 0)))
    best = scored.groupBy("id").agg(F.max(F.struct("uncertainty", "prediction")).alias("best"))
    chosen = materialize(best.select("id", "best.*").orderBy(F.desc("uncertainty"), "id").limit(n), "uncertain_pairs")
    pairs = src.kept_pairs(labelled=False).select("id", "product_uid", "product_title", "search_term")
    rank = F.row_number().over(Window.orderBy(F.desc("uncertainty"), "id"))  # over n rows
    return chosen.withColumn("rank", rank).join(pairs, "id").select("rank", *pairs.columns, "prediction", "uncertainty")


def pairs_to_rate_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 1,000 unlabelled pairs that human raters should grade next."""
    return most_uncertain_pairs(inputs(spark, base_dir))


def grade_ranges(rated: DataFrame, share: float = 0.9, groups: int = 10, least: int = 100) -> list[tuple[float, float, float]]:
    """(up_to, low, high): between which grades `share` of the pairs with about the same prediction lie.

    `rated` has (prediction, label), with predictions by models that did not see
    the label. They are cut at quantiles into `groups` groups, or fewer if a group
    would have below `least` rows, and each group gets its shortest range. A range
    counts for predictions up to `up_to`. Without rows there are no ranges.
    """
    n = rated.count()
    if n == 0:
        return []
    groups = max(1, min(groups, n // least))
    cuts = sorted(set(rated.agg(F.percentile_approx("prediction", [(i + 1) / groups for i in range(groups)])).first()[0]))
    cuts[-1] = float("inf")
    group = F.array_position(F.transform(F.lit(cuts), lambda cut: F.col("prediction") <= cut), True)
    starts = [(1 - share) * i / 10 for i in range(11)]
    quantiles = [F.percentile_approx("label", [min(1.0, start + more) for start in starts]).alias(name) for name, more in (("lows", 0), ("highs", share))]
    found = {row["part"]: min(zip(row["lows"], row["highs"]), key=lambda r: r[1] - r[0]) for row in rated.groupBy(group.alias("part")).agg(*quantiles).collect()}
    return [(cut, *found[number]) for number, cut in enumerate(cuts, 1) if number in found]


def grade_unrated_pairs(src: SearchInputs, max_width: float = 1.0, share: float = 0.9, folds: int = 3,
                        scale: tuple[float, float] = (1.0, 3.0)) -> DataFrame:
    """A prediction for every unlabelled and hold-out pair, and a range that holds its human grade with the chance `share`.

    Models learn from the training side alone. How far grades stray from
    predictions is measured there too, on folds that the model did not see, so the
    hold-out grades (`relevance`) stay an independent check of the ranges.
    `needs_rater` marks pairs whose range is wider than `max_width`.
    """
    fold = F.when(~F.col("labelled"), -2).when(holdout_side("id") == "holdout", -1).otherwise(fold_column("id", folds))
    pairs = PartedPairs(src, fold, keep=("labelled",), unlabelled=True)

    def per_pair(rows: DataFrame) -> DataFrame:
        prediction = F.greatest(F.lit(scale[0]), F.least(F.lit(scale[1]), F.avg("prediction")))
        return rows.groupBy("id", "labelled").agg(F.first("label").alias("label"), prediction.alias("prediction"))

    unseen = [pairs.predict(lambda part: (part >= 0) & (part != n), lambda part: part == n) for n in range(folds)]
    ranges = grade_ranges(materialize(per_pair(reduce(DataFrame.unionByName, unseen)), "unseen_predictions"), share)
    graded = per_pair(pairs.predict(lambda part: part >= 0, lambda part: part < 0))
    found = F.lit(None).cast("struct<low: double, high: double>")
    for up_to, low, high in reversed(ranges):
        found = F.when(F.col("prediction") <= up_to, F.struct(F.lit(low).alias("low"), F.lit(high).alias("high"))).otherwise(found)
    low = F.least("prediction", F.greatest(F.lit(scale[0]), F.coalesce("found.low", F.lit(scale[0]))))
    high = F.greatest("prediction", F.least(F.lit(scale[1]), F.coalesce("found.high", F.lit(scale[1]))))
    rows = graded.withColumn("found", found).withColumns({"low": low, "high": high})
    return rows.select("id", "labelled", F.col("label").alias("relevance"), "prediction", "low", "high", (F.col("high") - F.col("low") > max_width).alias("needs_rater"))


def grade_without_raters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unlabelled and hold-out pair with a range that holds its human grade nine times in ten."""
    return grade_unrated_pairs(inputs(spark, base_dir))


def label_noise_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far human grades of the same phrase and product differ: the error no model can be expected to beat."""
    labels = inputs(spark, base_dir).kept_pairs(labelled=True).select(
        normalize_phrase("search_term").alias("phrase"), "product_uid", parse_relevance("relevance").alias("label")
    )
    labels = labels.where((F.col("phrase") != "") & F.col("label").isNotNull())
    groups = labels.groupBy("phrase", "product_uid").agg(F.count(F.lit(1)).alias("n"), F.var_pop("label").alias("spread"))
    return groups.where(F.col("n") > 1).agg(
        F.count(F.lit(1)).alias("groups"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("ids"),
        F.sqrt(F.sum(F.col("spread") * F.col("n")) / F.sum(F.col("n") - 1)).alias("noise_rmse"),
    )


def rank_phrases(searches: DataFrame) -> DataFrame:
    """Ranks phrases by the relevance that their results lack, most first.

    `searches` has (id, phrase, product_uid, label, predicted); a missing human
    `label` is replaced by the prediction. Products are summed up for each phrase
    before phrases are, so a phrase typed very often stays small.
    """
    relevance = F.coalesce("label", "predicted")
    shown = searches.groupBy("phrase", "product_uid").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count("label").alias("graded"),
        F.sum(relevance).alias("total"),
        F.sum(3 - relevance).alias("missed"),
        F.avg(relevance).alias("mean"),
    )
    shown = materialize(shown, "phrase_products")
    phrases = shown.groupBy("phrase").agg(
        F.sum("searches").alias("searches"),
        F.sum("graded").alias("graded"),
        (F.sum("total") / F.sum("searches")).alias("mean_relevance"),
        F.sum("missed").alias("missed"),
        F.max("mean").alias("top"),
    )
    near_top = left_join_hot(shown.select("phrase", "product_uid", "mean"), phrases.select("phrase", "top"), "phrase", ("product_uid",))
    best = near_top.where(F.col("mean") >= F.col("top") - 1e-9).groupBy("phrase").agg(F.min("product_uid").alias("best_product"))
    ranked = number_rows(phrases.join(best, "phrase"), F.desc("missed"), F.asc("phrase"))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "phrase", "searches", "graded", "mean_relevance", "missed", "best_product")


def worst_served_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """All search phrases by how much relevance their results lack, by human grades where there are any."""
    src = inputs(spark, base_dir)
    _, model, features = fit_models(src)
    predicted = predict(model, features.where(F.col("label").isNull())).groupBy("id").agg(F.avg("prediction").alias("predicted"))
    searches = src.kept_pairs().select(
        "id", normalize_phrase("search_term").alias("phrase"), "product_uid", parse_relevance("relevance").alias("label")
    )
    return rank_phrases(searches.where(F.col("phrase") != "").join(predicted, "id", "left"))
