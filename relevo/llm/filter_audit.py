"""Shows how text filters interact: what each removes, in every order in which they can run.

The documents become a sparse matrix of word counts in compressed rows, cut into
shards. Words are columns, coded alike in all shards. A row's sum is a document's
number of words and its non-zero cells are its distinct words, by which two of the
filters decide; the other filters' decisions are attached to the rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from relevo.operators.skew import hot_key_splits, salted_left_join
from relevo.session import materialize

FILTERS = "ABCDE"
# A shard ends with the row that brings it to this many cells.
SHARD_CELLS = 1_000_000


def word_code(word: bytes) -> int:
    """The column of a word. It follows from the word alone, so all shards agree without exchanging their words."""
    return xxh3_64_intdigest(word) - (1 << 63)


def document_term_matrix(documents: DataFrame) -> DataFrame:
    """The sparse matrix of word counts of the texts in `documents`, with a row for each shard.

    `rows` holds the documents' columns other than text. Document i of a shard has
    the cells from starts[i] to starts[i + 1] of `columns`, the codes of its words,
    and `counts`. Words are runs of characters other than ASCII white space; their
    case counts. `word_dictionary` tells which word a column stands for.
    """
    rows = documents.select(F.struct(*[c for c in documents.columns if c != "text"]).alias("row"), F.col("text").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()

    def shard(held: pa.Array, starts: list[int], cells: list[Counter]) -> pa.RecordBatch:
        columns = np.fromiter((word_code(word) for cell in cells for word in cell), np.int64, starts[-1])
        counts = np.fromiter((n for cell in cells for n in cell.values()), np.int32, starts[-1])
        rows = pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), held)
        lists = [pa.array([values]) for values in (np.array(starts, np.int32), columns, counts)]
        return pa.RecordBatch.from_arrays([rows, *lists], names=["rows", "starts", "columns", "counts"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, starts, cells = 0, [0], []
            for at, value in enumerate(batch.column(1), 1):
                cells.append(Counter((value.as_py() or "").encode().split()))
                starts.append(starts[-1] + len(cells[-1]))
                if starts[-1] >= SHARD_CELLS or at == batch.num_rows:
                    yield shard(batch.column(0).slice(first, at - first), starts, cells)
                    first, starts, cells = at, [0], []

    return rows.mapInArrow(build, f"rows array<{kind}>, starts array<int>, columns array<long>, counts array<int>")


def word_dictionary(documents: DataFrame) -> DataFrame:
    """(column, word) for every distinct word of the texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = list({word for value in batch.column(0) for word in (value.as_py() or "").encode().split()})
            columns = [pa.array(map(word_code, words), pa.int64()), pa.array(map(bytes.decode, words), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["column", "word"])

    return documents.select("text").mapInArrow(read, "column long, word string").distinct()


def row_measures(matrix: DataFrame) -> DataFrame:
    """The documents' columns with n_words, the sum of their cells, and n_distinct, the number of cells that are not zero."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, starts, counts in zip(*batch.columns):
                starts, counts = starts.values.to_numpy(), counts.values.to_numpy()
                sums, filled = (np.concatenate([[0], np.cumsum(cells, dtype=np.int64)])[starts] for cells in (counts, counts > 0))
                values = [pa.array(np.diff(totals), pa.int64()) for totals in (sums, filled)]
                yield pa.RecordBatch.from_arrays([rows.values, *values], names=["row", "n_words", "n_distinct"])

    kind = matrix.schema["rows"].dataType.elementType.simpleString()
    measured = matrix.select("rows", "starts", "counts").mapInArrow(measure, f"row {kind}, n_words long, n_distinct long")
    return measured.select("row.*", "n_words", "n_distinct")


def later_copies(documents: DataFrame) -> DataFrame:
    """Adds `copied`: a smaller doc_id has the same text. `documents` has doc_id and digest, which goes."""
    first = documents.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    splits = hot_key_splits(documents, "digest")
    joined = salted_left_join(documents, first, "digest", splits, ("doc_id",))
    return joined.withColumn("copied", F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False))).drop("digest", "first_id", "_salt")


def failed_filters(documents: DataFrame) -> DataFrame:
    """(doc_id, part, failed) of rows (doc_id, part, text); bit i of `failed` is set if filter i of FILTERS fails.

    A: under 50 words. B: under 65 percent of the words distinct. C: over 5 percent
    of the characters are A to Z. D: one of # $ % & * | occurs. E: a smaller doc_id
    has the same text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        "part",
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text)).alias("capitals"),
        text.rlike("[#$%&*|]").alias("symbols"),
        F.sha2(text, 256).alias("digest"),
        text.alias("text"),
    )
    measured = later_copies(materialize(row_measures(document_term_matrix(rows)), "row-measures"))
    words = F.col("n_words")
    fails = [words < 50, 100 * F.col("n_distinct") < 65 * words, F.col("capitals"), F.col("symbols"), F.col("copied")]
    failed = sum((F.when(fail, 1 << at).otherwise(0) for at, fail in enumerate(fails)), F.lit(0))
    return measured.select("doc_id", "part", failed.alias("failed"))


def audit_orders(counts: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, for each part.

    `counts` has (part, failed, good, toxic, n): n documents that fail the same
    filters. The result has a row for each part, filter_order and step; see
    `audit_filters`.
    """
    orders = F.explode(F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)]))
    steps = counts.withColumn("filter_order", orders).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))

    def bits(letters: Column) -> Column:
        """The filters named by a text of letters, as bits."""
        return sum((F.when(letters.contains(letter), 1 << at).otherwise(0) for at, letter in enumerate(FILTERS)), F.lit(0))

    own, earlier = bits(F.substring("filter_order", F.col("step"), F.lit(1))), bits(F.substring("filter_order", F.lit(1), F.col("step") - 1))
    steps = steps.withColumns({"own": own, "gone": F.col("failed").bitwiseAND(earlier) > 0})
    fails = F.col("failed").bitwiseAND(F.col("own")) > 0
    removed = fails & ~F.col("gone")
    # Of the orders, equally many remove a document by each of the filters that it fails.
    n_orders = len(list(permutations(FILTERS)))
    share = F.when(fails, F.floor(n_orders * F.col("n") / F.bit_count("failed"))).otherwise(0)

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~F.col("gone")).alias("kept"),
        total(removed).alias("removed"),
        total(fails & F.col("gone")).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
        F.sum(share).alias("shapley"),
    )


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Per value of `part`, order of the filters and step: the documents it keeps and removes.

    `redundant` ones fail the step's filter but were removed before;
    `unique_fails` fail no other filter; `good_lost` and `toxic_lost` are removed
    documents with these labels; `shapley` is what the filter removes, summed over
    all orders. A null part counts as empty, as does a null text. Repeated rows
    are counted each and a repeated label once. An empty table gives an empty
    result.
    """
    rows = documents.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    judged = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = failed_filters(rows).join(judged, "doc_id", "left")
    marked = marked.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    counts = marked.groupBy("part", "failed", "good", "toxic").agg(F.count("*").alias("n"))
    return audit_orders(materialize(counts, "failed-filters"))


def audit_document_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How five common text filters interact on the documents of each source."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(documents, labels)
