"""Draws documents that resemble a target collection, by importance resampling on hashed n-grams.

Runs of words are hashed into buckets. What a bucket's share in the target
exceeds its share in the documents by is its gain, a document's weight is the sum
of its gains, and documents are drawn without replacement in proportion to the
exponential of their weights: noise from a Gumbel distribution is added to every
weight, and the highest scores win. The noise follows from the doc_id, so a draw
can be repeated.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm.row_numbers import number_rows

# Lower-cases A-Z and blanks every other ASCII byte that is no letter or digit; bytes of other characters stay.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def bucket_counts(words: list[bytes], longest: int, buckets: int) -> Counter:
    """How often each bucket occurs among the runs of 1 to `longest` words, joined by a space.

    The checksum of a run is the seed from which that of the next longer one goes on.
    """
    sums = list(map(crc32, words))
    counts = Counter(sums)
    for length in range(1, longest):
        sums = [crc32(b" " + word, seed) for seed, word in zip(sums, words[length:])]
        counts.update(sums)
    found: Counter = Counter()
    for checksum, n in counts.items():
        found[checksum % buckets] += n
    return found


def corpus_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Occurrences of each bucket in all texts of a one-column table. Each task sends a row for each bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(bucket_counts((value.as_py() or "").encode().translate(WORD_BYTES).split(), longest, buckets))
        columns = [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["bucket", "n"])

    summed = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets)
    counts[summed["bucket"].to_numpy(int)] = summed["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and source."""
    size = len(source)
    ratio = (target + 1) * (source.sum() + size) / ((source + 1) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray, longest: int = 1, text: str = "text") -> DataFrame:
    """Adds n_words, n_features and weight to every row; columns with these names are replaced."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = []
            for value in batch.column(batch.num_columns - 1):
                words = (value.as_py() or "").encode().translate(WORD_BYTES).split()
                found = bucket_counts(words, longest, len(gains))
                weight = sum(int(gains[bucket]) * n for bucket, n in found.items())
                totals.append((len(words), found.total(), weight))
            columns = [pa.array(values, pa.int64()) for values in (zip(*totals) if totals else ([], [], []))]
            names = [*batch.schema.names[:-1], "n_words", "n_features", "weight"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=names)

    kept = [c for c in documents.columns if c not in ("n_words", "n_features", "weight")]
    rows = documents.select(*kept, F.col(text).alias("weight"))
    schema = rows.drop("weight").schema.add("n_words", "long").add("n_features", "long").add("weight", "long")
    return rows.mapInArrow(weigh, schema)


def gumbel_noise(key: str, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that follows from the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def score_documents(
    documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, seed: int = 2024, text: str = "text"
) -> DataFrame:
    """Adds n_words, n_features, weight and score to every document; columns with these names are replaced.

    Null texts have no words and a weight of 0. Repeated rows are scored each. A
    document without doc_id has no score. Without target texts, rare words count
    for a document.
    """
    source, wanted = (corpus_counts(rows.select(text), longest, buckets) for rows in (documents, target))
    weighed = weigh_documents(documents.drop("score"), bucket_gains(source, wanted), longest, text)
    return weighed.withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))


def draw_highest(scored: DataFrame, percent: int = 10, least_words: int = 20) -> DataFrame:
    """Draws `percent` of the scored documents that have at least `least_words` words.

    Every row gets a rank: 1 for the highest score, ties to the smaller doc_id,
    null if not drawn. A column `rank` is replaced. Rows without a score are not
    drawn. All columns are sorted along, so leave out long texts and join them later.
    """
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    ranked = number_rows(scored.drop("rank"), "rank", F.desc(able), F.desc("score"), "doc_id")
    drawn = ranked.where(able).count() * percent // 100
    return ranked.withColumn("rank", F.when(able & (F.col("rank") <= drawn), F.col("rank")))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts; the others have no rank."""
    documents, benchmark = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    scored = score_documents(documents.select("doc_id", "text"), benchmark).drop("text")
    return draw_highest(scored).select("doc_id", "n_features", "weight", "score", "rank")
