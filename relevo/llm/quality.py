"""Grades documents with an ordinal regression on hashed text.

Ratings are ordered grades. One set of weights for the hashed text features gives
each document a score, and ordered thresholds turn it into the chances of
exceeding each grade. They give the expected grade and the chance of the best
grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm.decontamination import words_of
from relevo.llm.memo import CACHES, Memo, start_task

FEATURES = 1 << 20

# Beginnings of words, in bytes, are features too: they carry over to inflections and compounds not met in training.
BEGINNINGS = (4, 5, 6)


def feature_of(token: bytes) -> int:
    return xxhash.xxh32_intdigest(token) % FEATURES


def features_of_word(word: bytes) -> bytes:
    beginnings = [b"\x00" + word[:size] for size in BEGINNINGS if len(word) >= size]
    return np.array([*map(feature_of, [word, *beginnings])], np.int32).tobytes()


word_features = Memo(features_of_word, limit=200_000)
CACHES.append(word_features.clear)

UPPER, SPACE = (np.array([chr(b) in chars for b in range(256)]) for chars in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", " \t\r\n"))
SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:'\"()?-" for b in range(256)])
LEVELS = {name: [feature_of(f"\x00 {name} {level}".encode()) for level in range(73)] for name in ("symbols", "capitals", "variety")}
EMPTY = feature_of(b"\x00 empty")
MEASURED = [EMPTY, *(number for levels in LEVELS.values() for number in levels)]


def features_of(text: str | None) -> np.ndarray:
    """Numbers of a text's distinct features: its words, their beginnings, and levels of its symbols, capitals and variety."""
    raw = (text or "").encode()
    if not raw:
        return np.array([EMPTY], np.int32)
    words = words_of(text)
    distinct = set(words)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    visible = max(1, len(raw) - counts[SPACE].sum())
    levels = {
        "symbols": counts[SYMBOL].sum() / visible,
        "capitals": counts[UPPER].sum() / visible,
        "variety": len(distinct) / max(1, len(words)) ** 0.8,
    }
    found = []
    for name, value in levels.items():
        # Four steps to each halving; a text has every level up to its own, so neighbouring levels share weights.
        top = 48 + max(-48, min(24, int(np.floor(4 * np.log2(value))))) if value > 0 else -1
        found.extend(LEVELS[name][: top + 1])
    words_found = np.frombuffer(b"".join(map(word_features.__getitem__, distinct)), np.int32)
    return np.unique(np.concatenate([words_found, np.array(found, np.int32)]))


class GradeModel:
    """Cumulative-link regression: the chance of a grade above j is a logistic function of a document's score plus threshold j.

    The score is the sum of the weights of its features, shared by all grades; the
    thresholds fall from grade to grade. Both are fitted by gradient steps on the
    likelihood of the grades.
    """

    def __init__(self, rows: list[np.ndarray], grades: np.ndarray, n_grades: int, rounds: int = 1000, sure: float = 3.0, shrink: float = 0.01):
        self.weights = np.zeros(FEATURES, np.float32)
        self.trained = len(rows) > 0
        above = np.array([(grades > grade).sum() for grade in range(n_grades - 1)])
        self.thresholds = np.log((above + 0.5) / (len(rows) - above + 0.5))
        if not self.trained:
            return
        # Levels may count for or against a document. Words only count against it: long texts have more of the harmless ones.
        free = np.isin(np.arange(FEATURES), MEASURED)
        telling = self.telling_features(rows, grades, n_grades, sure, free)
        rows = [row[telling[row]] for row in rows]
        owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
        numbers, at = np.unique(np.concatenate(rows), return_inverse=True)
        weights = np.zeros(len(numbers))
        slopes = np.full(len(numbers), 1e-8), np.full(n_grades - 1, 1e-8)
        top = np.arange(n_grades - 1)
        for _ in range(rounds):
            scores = np.bincount(owner, weights[at], minlength=len(rows))
            chances = 1 / (1 + np.exp(-np.clip(scores[:, None] + self.thresholds, -30, 30)))
            bounded = np.hstack([np.ones((len(rows), 1)), chances, np.zeros((len(rows), 1))])
            higher, beyond = (np.take_along_axis(bounded, (grades + up)[:, None], axis=1)[:, 0] for up in (0, 1))
            pull = np.bincount(at, (1 - higher - beyond)[owner], minlength=len(numbers)) - shrink * weights
            steep = chances * (1 - chances) / np.maximum(higher - beyond, 1e-9)[:, None]
            lift = (steep * ((grades[:, None] == top + 1).astype(float) - (grades[:, None] == top))).sum(axis=0)
            for value, slope, change in zip((weights, self.thresholds), slopes, (pull, lift)):
                slope += change**2
                value += 0.6 * change / np.sqrt(slope)
            np.minimum(weights, 0, out=weights, where=~free[numbers])
            np.minimum.accumulate(self.thresholds, out=self.thresholds)
        self.weights[numbers] = weights

    @staticmethod
    def telling_features(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, sure: float, free: np.ndarray) -> np.ndarray:
        """Which features go with a higher share of low grades than chance explains, by the likelihood ratio.

        Most words say nothing about quality, and together they would outweigh those
        that do. A grade is held against all documents that reach it.
        """
        held = np.zeros((n_grades, FEATURES), np.int32)
        for row, grade in zip(rows, grades):
            held[grade, row] += 1
        telling = np.zeros(FEATURES, bool)
        for step in range(n_grades - 1):
            failed, counts = held[step], held[step:].sum(axis=0)
            share = (grades == step).sum() / max(1, (grades >= step).sum())
            if 0 < share < 1:
                own = failed / np.maximum(counts, 1)
                surprise = failed * np.log(np.maximum(own, 1e-12) / share) + (counts - failed) * np.log(np.maximum(1 - own, 1e-12) / (1 - share))
                telling |= (2 * surprise >= sure**2) & ((own > share) | free)
        return telling

    def chances(self, features: np.ndarray) -> np.ndarray:
        """The chance of a grade above 0, above 1, and so on."""
        return 1 / (1 + np.exp(-np.clip(self.weights[features].sum() + self.thresholds, -30, 30)))


def fit_grades(documents: DataFrame, ratings: DataFrame, n_grades: int, rows: int = 10_000) -> GradeModel:
    """Fits the model to rated documents: `ratings` has doc_id and an integer grade from 0 to n_grades - 1.

    At most `rows` ratings are used, those with the smallest hash of their
    doc_id. Null grades are left out. Without ratings of these documents the model
    is untrained and rejects none.
    """
    sample = ratings.where(F.col("grade").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_task("quality")
        for batch in batches:
            features = [features_of(value.as_py()) for value in batch.column(1)]
            columns = [batch.column(0), pa.array(features, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["grade", "features"])

    # The sample's size is bounded, so it can go to every executor.
    rated = documents.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "grade")), "doc_id")
    rated = rated.select(F.col("grade").cast("int").alias("grade"), "text")
    found = rated.mapInArrow(read, "grade int, features array<int>").toArrow()
    # Views of the Arrow table: lists of Python integers would take ten times its memory.
    return GradeModel([row.values.to_numpy() for row in found["features"]], found["grade"].to_numpy().astype(int), n_grades)


def grade_documents(documents: DataFrame, model: GradeModel, least: float = 0.7) -> DataFrame:
    """Adds expected_grade, best_chance and accepted (best_chance >= least) to every document.

    A null text counts as empty and is graded like one. Repeated rows are graded
    each; columns with the three new names are replaced. An untrained model has
    no ground to reject any document: it accepts all, with null grades and chances.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_task("quality")
        for batch in batches:
            chances = [model.chances(features_of(value.as_py())) for value in batch.column(batch.num_columns - 1)]
            columns = [pa.array([c.sum() for c in chances], pa.float64()), pa.array([c[-1] for c in chances], pa.float64())]
            names = [*batch.schema.names[:-1], "expected_grade", "best_chance"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=names)

    kept = [c for c in documents.columns if c not in ("expected_grade", "best_chance", "accepted")]
    if not model.trained:
        unknown = F.lit(None).cast("double")
        return documents.select(*kept, unknown.alias("expected_grade"), unknown.alias("best_chance"), F.lit(True).alias("accepted"))
    rows = documents.select(*kept, F.col("text").alias("expected_grade"))
    others = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema[:-1])
    graded = rows.mapInArrow(grade, f"{others}expected_grade double, best_chance double")
    return graded.withColumn("accepted", F.col("best_chance") >= least)


def rated_quality(labels: DataFrame) -> DataFrame:
    """Grades from the two judgements of a label: 0 for poor text, 1 for sound but toxic text, 2 for sound text."""
    toxic = F.coalesce("toxic", F.lit(0)) == 1
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(toxic, 1).when(F.col("quality") == 1, 2).alias("grade"))


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is good enough to train on."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_grades(documents, rated_quality(spark.read.parquet(f"{sf_dir}/labels.parquet")), n_grades=3)
    return grade_documents(documents, model).drop("text")
