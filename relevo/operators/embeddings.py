"""Word vectors: training skip-gram embeddings and averaging them per text field."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relevo.operators.skew import MIN_ROWS_PER_PART, hot_key_splits, salted_left_join

VECTOR_SIZE = 10
# Above this many words the fitted vectors are joined to the tokens with a
# shuffle instead of being broadcast to every task by Word2VecModel.transform.
MAX_BROADCAST_WORDS = 2_000_000
# Tasks that train word vectors at the same time. Spark lets the tasks of one
# executor update the same vectors, so only a single task gives repeatable ones.
TRAINING_TASKS = 1
# Word2Vec keeps all words and vectors on the driver: about 300 bytes a word with 10 dimensions.
MAX_DRIVER_WORDS = 10_000_000


def check_vocabulary(corpus: DataFrame, input_col: str, min_count: int, max_words: int) -> None:
    """Raises a ValueError if the words with at least `min_count` occurrences are too many for the driver."""
    counts = corpus.select(F.explode(input_col).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    kept = counts.where(F.col("n") >= min_count).groupBy("n").agg(F.count(F.lit(1)).alias("words"))
    above = kept.select("n", F.sum("words").over(Window.orderBy(F.desc("n"))).alias("words"))
    total, enough = above.agg(F.max("words"), F.min(F.when(F.col("words") <= max_words, F.col("n")))).first()
    if total is not None and total > max_words:
        advice = f"min_count={enough}" if enough is not None else "a larger max_words"
        raise ValueError(f"{total} words exceed the {max_words} that the driver may hold; use {advice}")


def fit_embeddings(corpus: DataFrame, input_col: str = "sentence", size: int = VECTOR_SIZE,
                   min_count: int = 0, window: int = 5, seed: int = 42, num_partitions: int = TRAINING_TASKS,
                   max_iter: int = 1, max_words: int = MAX_DRIVER_WORDS) -> Word2VecModel:
    """Trains skip-gram word vectors; every word is kept with the default `min_count` of 0.

    Sentences are dealt to `num_partitions` training tasks by a hash of all
    columns of the corpus and sorted there; columns besides `input_col`, such as
    an id, only spread repeated sentences. With one task, equal rows give equal
    vectors from any layout of the input. Raise it for a corpus too large for one
    task, at the price of vectors that differ a little from run to run.

    The vocabulary and its vectors are held by the driver. More than `max_words`
    distinct words raise an error that names the `min_count` to use.
    """
    dealt = corpus.repartition(num_partitions, *corpus.columns).sortWithinPartitions(*corpus.columns)
    # The vocabulary is counted twice and the sentences are read once more, so
    # they are kept for the fit; lost blocks are recomputed from lineage.
    sentences_df = dealt.select(input_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_vocabulary(sentences_df, input_col, min_count, max_words)
        w2v = Word2Vec(
            vectorSize=size,
            minCount=min_count,
            windowSize=window,
            seed=seed,
            numPartitions=num_partitions,
            maxIter=max_iter,
            inputCol=input_col,
            outputCol="_w2v_unused",
        )
        return w2v.fit(sentences_df)
    finally:
        sentences_df.unpersist()


def word_vectors(model: Word2VecModel) -> DataFrame:
    """The fitted vocabulary as (word, vector ARRAY<DOUBLE>)."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


_VOCABULARY_SIZES: dict[str, int] = {}


def vocabulary_size(model: Word2VecModel) -> int:
    """Number of words of a fitted model, counted once per model."""
    if model.uid not in _VOCABULARY_SIZES:
        _VOCABULARY_SIZES[model.uid] = model.getVectors().count()
    return _VOCABULARY_SIZES[model.uid]


def _embed_broadcast(df: DataFrame, model: Word2VecModel, col: str, out: str) -> DataFrame:
    tmp = f"_{out}_vec"
    embedded = model.copy().setInputCol(col).setOutputCol(tmp).transform(df)
    return embedded.withColumn(out, vector_to_array(tmp)).drop(tmp)


def _embed_shuffle(df: DataFrame, model: Word2VecModel, col: str, out: str,
                   min_rows_per_part: int = MIN_ROWS_PER_PART) -> DataFrame:
    """Means of word vectors computed once per distinct sentence, joined back by sentence.

    Popular sentences (a brand shared by many products, say) are salted on
    the way back, and the per-dimension sums use partial aggregation.
    """
    size = model.getVectorSize()
    key = f"_{out}_key"
    keyed = df.withColumn(key, F.to_json(F.col(col)))
    distinct = keyed.select(key, F.col(col).alias("_tokens")).dropDuplicates([key])
    words = distinct.select(key, F.size("_tokens").alias("_n"), F.explode("_tokens").alias("word"))
    vectors = word_vectors(model)
    word_splits = hot_key_splits(words, "word", min_rows_per_part=min_rows_per_part)
    joined = salted_left_join(words, vectors, "word", word_splits, (key,))
    sums = joined.groupBy(key).agg(
        F.first("_n").alias("_n"),
        *[F.sum(F.coalesce(F.col("vector")[i], F.lit(0.0))).alias(f"_d{i}") for i in range(size)],
    )
    means = sums.select(key, F.array(*[F.col(f"_d{i}") / F.col("_n") for i in range(size)]).alias(out))
    splits = hot_key_splits(keyed, key, min_rows_per_part=min_rows_per_part)
    zeros = F.array(*[F.lit(0.0) for _ in range(size)])
    result = salted_left_join(keyed, means, key, splits, tuple(df.columns))
    return result.withColumn(out, F.coalesce(F.col(out), zeros)).drop(key, "_salt")


def embed_tokens(df: DataFrame, model: Word2VecModel, col: str, out: str,
                 max_broadcast_words: int = MAX_BROADCAST_WORDS) -> DataFrame:
    """Adds `out`, the mean of the word vectors of the tokens in `col`, as ARRAY<DOUBLE>.

    Unknown words add zero but count in the divisor, and an empty list gives
    the zero vector. Small vocabularies are broadcast (Word2VecModel.transform);
    beyond `max_broadcast_words` the vectors are joined with a shuffle.
    """
    if vocabulary_size(model) <= max_broadcast_words:
        return _embed_broadcast(df, model, col, out)
    return _embed_shuffle(df, model, col, out)
