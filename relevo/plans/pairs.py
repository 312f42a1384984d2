"""Queries over the search-pair tables: labels, tokens, volumes, vocabulary and checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relevo.functions.text import normalize_phrase, query_length, token_match_score, tokenize
from relevo.operators.features import with_pair_tokens
from relevo.operators.pairs import earliest_copies, holdout_side, labelled_rows, parse_relevance
from relevo.operators.skew import left_join_hot
from relevo.plans.common import inputs
from relevo.session import materialize, scratch_path

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC hour holding a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(t) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def _token_counts(tokens: Column) -> Column:
    """Each distinct token of a row with how often it occurs in that row."""
    return F.transform(
        F.array_distinct(tokens),
        lambda t: F.struct(t.alias("token"), F.size(F.filter(tokens, lambda x: x == t)).alias("n")),
    )


def token_frequencies(pairs: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Per token of the search phrases: total occurrences and the rows containing it.

    Each row's tokens are counted in place first, so the shuffle carries one
    row per (row, distinct token) and partial aggregation merges popular
    tokens before the exchange.
    """
    tokens = tokenize("search_term")
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    per_row = pairs.select(tokens.alias("_tokens"))
    exploded = per_row.select(F.explode(_token_counts(F.col("_tokens"))).alias("t"))
    return exploded.groupBy(F.col("t.token").alias("token")).agg(
        F.sum("t.n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("pairs"),
    )


def cast_relevance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every labelled row with its grade parsed as a number (null when not numeric)."""
    train = inputs(spark, base_dir).train_pairs
    return train.select("id", "logged_at", parse_relevance("relevance").alias("relevance"))


def search_term_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count of every phrase of both pair tables, copies included."""
    rows = inputs(spark, base_dir).all_rows()
    return rows.select("id", "logged_at", query_length("search_term").alias("query_length"))


def tokenize_search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every phrase of both pair tables, copies included."""
    rows = inputs(spark, base_dir).all_rows()
    return rows.select("id", "logged_at", tokenize("search_term").alias("tokens"))


def title_match_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-match score of every phrase against its product title, copies included."""
    rows = with_pair_tokens(inputs(spark, base_dir).all_rows())
    score = token_match_score("query_tokens", "title_tokens", ignore_case=False)
    return rows.select("id", "logged_at", score.alias("title_match"))


def keyed_holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled id with its stable 'train' or 'holdout' side."""
    ids = inputs(spark, base_dir).train_pairs.select("id").distinct()
    return ids.select("id", holdout_side("id").alias("side"))


def title_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products shown under two or more distinct title texts, with the sorted texts."""
    rows = inputs(spark, base_dir).all_rows()
    distinct_titles = rows.where(F.col("product_uid").isNotNull()).select("product_uid", "product_title").distinct()
    grouped = distinct_titles.groupBy("product_uid").agg(
        F.count("product_title").cast("int").alias("n_titles"),
        F.array_sort(F.collect_list("product_title")).alias("titles"),
    )
    return grouped.where(F.col("n_titles") >= 2)


def daily_search_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept searches per UTC day of event time, labelled ones and distinct products."""
    kept = inputs(spark, base_dir).kept_pairs()
    return kept.groupBy(utc_day("searched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count(F.when(F.col("labelled"), 1)).alias("labelled"),
        F.count_distinct("product_uid").alias("distinct_products"),
    )


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC logging day: rows, rows over 1 hour and 1 day late, and the largest delay."""
    rows = inputs(spark, base_dir).all_rows().where(F.col("searched_at").isNotNull())
    delay = F.unix_micros("logged_at") - F.unix_micros("searched_at")
    return rows.groupBy(utc_day("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > 3_600 * MICROS_PER_SECOND, 1)).alias("late_1h"),
        F.count(F.when(delay > 86_400 * MICROS_PER_SECOND, 1)).alias("late_1d"),
        F.floor(F.max(delay) / MICROS_PER_SECOND).cast("bigint").alias("max_delay_seconds"),
    )


def _kept_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = earliest_copies(labelled_rows(inputs(spark, base_dir).train_pairs))
    return kept.withColumn("label", parse_relevance("relevance"))


def relevance_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept labelled ids per parsed grade (null for unparsable), with each grade's share."""
    labels = _kept_labels(spark, base_dir)
    total = labels.select(F.count(F.lit(1))).scalar()
    counts = labels.groupBy(F.col("label").alias("relevance")).agg(F.count(F.lit(1)).alias("pairs"))
    return counts.withColumn("share", F.col("pairs") / total)


def relevance_by_query_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs and mean, minimum and maximum grade per query word count."""
    labels = _kept_labels(spark, base_dir).where(F.col("label").isNotNull())
    return labels.groupBy(query_length("search_term").alias("query_length")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("label").alias("mean_relevance"),
        F.min("label").alias("min_relevance"),
        F.max("label").alias("max_relevance"),
    )


def constant_baseline_rmse(spark: SparkSession, base_dir: str, guess: float = 2.0) -> DataFrame:
    """RMSE of a constant grade over kept labelled ids with a numeric label."""
    labels = _kept_labels(spark, base_dir).where(F.col("label").isNotNull())
    return labels.agg(
        F.lit(float(guess)).alias("guess"),
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("label") - F.lit(float(guess)), 2))).alias("rmse"),
        F.avg("label").alias("mean_label"),
    )


def query_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tokens of the kept labelled phrases with occurrences and pair counts."""
    kept = earliest_copies(labelled_rows(inputs(spark, base_dir).train_pairs))
    return token_frequencies(kept)


def unseen_query_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of the unlabelled phrases' vocabulary the labelled phrases never use.

    The tokens of each pair are counted once and meet the vocabulary in one
    join, with popular tokens salted; all figures come from its rows.
    """
    src = inputs(spark, base_dir)
    vocabulary = token_frequencies(src.kept_pairs(labelled=True)).select("token", F.lit(True).alias("seen"))
    tokens = src.kept_pairs(labelled=False).select("id", F.explode_outer(tokenize("search_term")).alias("token"))
    counted = materialize(tokens.groupBy("id", "token").agg(F.count("token").alias("n")), "pair_tokens")
    rows = left_join_hot(counted, vocabulary, "token", ("id",))
    unseen = F.col("seen").isNull()
    zero = F.lit(0)
    return rows.agg(
        F.coalesce(F.sum("n"), zero).cast("bigint").alias("test_tokens"),
        F.coalesce(F.sum(F.when(unseen, F.col("n"))), zero).cast("bigint").alias("unseen_tokens"),
        F.count_distinct(F.when(unseen, F.col("token"))).alias("distinct_unseen"),
        (F.count_distinct("id") - F.count_distinct(F.when(~unseen, F.col("id")))).alias("pairs_all_unseen"),
    )


def top_products_by_searches(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The `n` products named by the most distinct ids, with share and first title."""
    # An id that names two products counts for both.
    rows = inputs(spark, base_dir).all_rows()
    total = rows.select(F.count_distinct("id")).scalar()
    per_product = rows.where(F.col("product_uid").isNotNull()).groupBy("product_uid").agg(
        F.count_distinct("id").alias("pairs"),
        F.min_by("product_title", "id").alias("product_title"),
    )
    top = per_product.orderBy(F.desc("pairs"), F.asc("product_uid")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("pairs"), F.asc("product_uid"))).cast("int")
    return top.select(
        rank.alias("rank"), "product_uid", "product_title", "pairs", (F.col("pairs") / total).alias("share")
    )


def top_query_tokens(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The `n` most frequent non-empty search tokens over kept pairs of both tables."""
    freq = token_frequencies(inputs(spark, base_dir).kept_pairs(), drop_empty=True)
    top = freq.orderBy(F.desc("occurrences"), F.asc("token")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), F.asc("token"))).cast("int")
    return top.select(rank.alias("rank"), "token", "occurrences", "pairs")


def pair_problems(rows: DataFrame) -> DataFrame:
    """Adds `problems`, the sorted codes of the input rules a pair row breaks.

    `rows` carries `source` ('train' or 'test'); a repeated id is one with an
    earlier-logged row of the same id in the same source.
    """
    first_logged = F.min("logged_at").over(Window.partitionBy("source", "id"))
    label = parse_relevance("relevance")
    is_train = F.col("source") == "train"
    checks = [
        ("blank_search_term", F.col("search_term").isNotNull() & (query_length("search_term") == 0)),
        ("late", (F.unix_micros("logged_at") - F.unix_micros("searched_at")) > 3_600 * MICROS_PER_SECOND),
        ("null_search_term", F.col("search_term").isNull()),
        ("null_searched_at", F.col("searched_at").isNull()),
        ("repeated_id", F.col("logged_at") > F.col("_first_logged")),
        ("bad_relevance", is_train & label.isNull()),
        ("relevance_out_of_range", is_train & label.isNotNull() & ((label < 1) | (label > 3))),
    ]
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    problems = F.array_sort(F.filter(codes, lambda c: c.isNotNull()))
    return rows.withColumn("_first_logged", first_logged).withColumn("problems", problems).drop("_first_logged")


def validate_pairs(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Lists pair rows that break an input rule, and splits the log into quarantine and clean rows.

    The rows are checked and written once (Parquet; `output_dir` must not exist
    yet): failing rows with their problem codes to `<output_dir>/status=quarantine`,
    the others to `<output_dir>/status=clean`. The returned table is read back
    from the failing rows.
    """
    src = inputs(spark, base_dir)
    rows = src.all_rows().withColumn("source", F.when(F.col("labelled"), "train").otherwise("test"))
    checked = pair_problems(rows)
    target = output_dir or scratch_path(spark, "pair_validation")
    status = F.when(F.size("problems") > 0, "quarantine").otherwise("clean")
    checked = checked.withColumn("status", status)
    checked.write.partitionBy("status").parquet(target)
    quarantined = spark.read.schema(checked.schema).parquet(target).where(F.col("status") == "quarantine")
    return quarantined.select("source", "id", "logged_at", "problems")


def approx_distinct_search_terms(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalized phrases per UTC search day."""
    rows = inputs(spark, base_dir).all_rows()
    rows = rows.where(F.col("searched_at").isNotNull() & F.col("search_term").isNotNull())
    phrases = rows.select(utc_day("searched_at").alias("day"), normalize_phrase("search_term").alias("phrase"))
    return (
        phrases.where(F.col("phrase") != "")
        .groupBy("day")
        .agg(F.approx_count_distinct("phrase", rsd).alias("approx_distinct"))
    )


def approx_query_length_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of query word counts, copies included."""
    rows = inputs(spark, base_dir).all_rows()
    q = F.percentile_approx(query_length("search_term"), [0.25, 0.5, 0.75, 0.99], accuracy)
    return rows.agg(q.alias("q")).select(*[F.col("q")[i].cast("int").alias(c) for i, c in enumerate(("q25", "q50", "q75", "q99"))])


# Products that the frequency estimate tracks; the error of a count is a small multiple of rows / TOP_TRACKED.
TOP_TRACKED = 20_000


def approx_top_products(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products that may carry `min_share` of all pair rows, by bounded-memory counting."""
    rows = inputs(spark, base_dir).all_rows().select("product_uid")
    total = rows.select(F.count(F.lit(1))).scalar()
    top = rows.agg(F.explode(F.call_function("approx_top_k", F.col("product_uid"), F.lit(TOP_TRACKED // 10), F.lit(TOP_TRACKED))).alias("top"))
    found = top.select(F.col("top.item").alias("product_uid"), F.col("top.count").alias("est_pairs"))
    return found.where(F.col("product_uid").isNotNull() & (F.col("est_pairs") >= min_share * total))
