"""Finds credentials in documents by known forms and by how random a string looks.

Two first-order Markov models over characters are counted from the corpus
itself: one from values in the known forms of secrets (the labelled sample of
random strings), one from all other text. An identifier of any length outside
the known forms is reported when the random model explains it far better.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm.memo import start_task

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

# Character classes: each identifier character is its own, 1 is any byte outside ASCII, 0 anything else.
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CLASSES = np.array([ALPHABET.find(b) + 2 if b in ALPHABET else int(b >= 128) for b in range(256)], dtype=np.int32)
N_CLASSES = len(ALPHABET) + 2

Span = tuple[int, int, int]


def known_secrets(text: str) -> list[Span]:
    """(kind number, start, end) of every string in a known form, leftmost and non-overlapping per kind."""
    found = [(0, *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
    found += [(1, *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [(2, *m.span()) for m in HEX_RUN.finditer(text)]
    return found


def secret_values(text: str) -> list[str]:
    """The secrets themselves, without the names they are assigned to; overlapping ones are joined."""
    spans = [m.span(2) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
    spans += [m.span() for form in (ACCESS_KEY, HEX_RUN) for m in form.finditer(text)]
    values, at = [], 0
    for start, end in sorted(spans):
        if start < at:
            values[-1] += text[at:end]
        else:
            values.append(text[start:end])
        at = max(at, end)
    return values


def pair_counts(text: bytes) -> np.ndarray:
    classes = CLASSES[np.frombuffer(text, dtype=np.uint8)]
    return np.bincount(classes[:-1] * N_CLASSES + classes[1:], minlength=N_CLASSES**2)


def count_pairs(documents: DataFrame, text: str = "text") -> DataFrame:
    """How often each character class follows another, in known secrets and in all other text of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_task("secret scan")
        ordinary = np.zeros(N_CLASSES**2, dtype=np.int64)
        secret = ordinary.copy()
        for batch in batches:
            for value in batch.column(0):
                if content := value.as_py():
                    ordinary += pair_counts(content.encode())
                    if values := secret_values(content):
                        inside = pair_counts(" ".join(["", *values, ""]).encode())
                        secret += inside
                        ordinary -= np.minimum(inside, ordinary)
        pairs = np.arange(N_CLASSES**2)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (pairs, ordinary, secret)], names=["pair", "ordinary", "secret"])

    counts = documents.select(text).mapInArrow(count, "pair long, ordinary long, secret long")
    return counts.groupBy("pair").agg(F.sum("ordinary").alias("ordinary"), F.sum("secret").alias("secret"))


def evidence_table(counts: pd.DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random against ordinary, of each character following another."""
    tables = []
    for name in ("secret", "ordinary"):
        table = np.zeros(N_CLASSES**2)
        table[counts["pair"]] = counts[name]
        table = table.reshape(N_CLASSES, N_CLASSES)
        # In a random string no character depends on the one before, so few samples are filled up by how frequent each is.
        single = (table.sum(axis=0) + 1) / (table.sum() + N_CLASSES)
        added = N_CLASSES * single if name == "secret" else np.full(N_CLASSES, 1 / N_CLASSES)
        shares = (table + added) / (table.sum(axis=1, keepdims=True) + added.sum())
        # Random strings draw on their whole alphabet, so pairs that neither sample has are likelier there.
        even = 0.1 if name == "secret" else 0.02
        tables.append(np.log((1 - even) * shares + even / N_CLASSES))
    return tables[0] - tables[1]


def random_runs(text: str, evidence: np.ndarray, least: float) -> list[tuple[int, int]]:
    """(start, end) of the runs of identifier characters whose evidence adds up to `least`."""
    raw = text.encode()
    classes = CLASSES[np.frombuffer(raw, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(classes >= 2, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([[0.0], np.cumsum(evidence[classes[:-1], classes[1:]])])
    found = np.flatnonzero(sums[ends - 1] - sums[starts] >= least)
    # Random strings hardly repeat a pair, rulers such as ===== do nothing else: each pair counts once.
    pairs = classes[:-1] * N_CLASSES + classes[1:]
    found = [i for i in found if evidence.ravel()[np.unique(pairs[starts[i] : ends[i] - 1])].sum() >= least]
    if len(raw) == len(text):
        return [(int(starts[i]), int(ends[i])) for i in found]
    places = [len(raw[: starts[i]].decode()) for i in found]
    return [(at, at + int(ends[i] - starts[i])) for at, i in zip(places, found)]


def find_secrets(documents: DataFrame, text: str = "text", odds: float = 1e9) -> DataFrame:
    """Adds `secrets`, an array of (kind, start, end) in code points, to every document.

    Kinds are assign, access and hex for the known forms and random for
    identifiers that the random model explains at least `odds` times better. Spans of the known forms are always
    kept; a random span never overlaps them. Null and empty texts have none,
    repeated rows are searched each, and a column named `secrets` is replaced.
    """
    evidence = evidence_table(count_pairs(documents, text).toPandas())
    least = math.log(odds)

    def search(content: str) -> list[dict]:
        found = known_secrets(content)
        known = list(found)
        for start, end in random_runs(content, evidence, least) if content else []:
            if all(end <= a or b <= start for _, a, b in known):
                found.append((3, start, end))
        found.sort(key=lambda span: (span[1], span[0]))
        return [{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end in found]

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [search(value.as_py() or "") for value in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], names=batch.schema.names)

    rows = documents.select(*[c for c in documents.columns if c != "secrets"], F.col(text).alias("secrets"))
    others = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(scan, f"{others}, secrets array<struct<kind:string,start:long,end:long>>")


def redact(documents: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replaces every secret in the texts by a mark; overlapping ones by a single mark. Null texts stay null."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value, spans in zip(batch.column("text").to_pylist(), batch.column("secrets").to_pylist()):
                parts, at = [], 0
                for span in spans:
                    if span["start"] >= at:
                        parts += [value[at : span["start"]], mark]
                    at = max(at, span["end"])
                texts.append("".join([*parts, value[at:]]) if spans else value)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())], names=names)

    others = [c for c in documents.columns if c not in (text, "secrets")]
    found = find_secrets(documents, text).select(*others, F.col(text).alias("text"), "secrets")
    names = [*others, text]
    schema = ", ".join(f"`{name}` {documents.schema[name].dataType.simpleString()}" for name in names)
    return found.mapInArrow(replace, schema)


def spans_text(spans: F.Column) -> F.Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the number of secrets of each known form, and all spans."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents)
    spans = F.col("secrets")

    def number(kind: str) -> F.Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter(spans, lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[number(kind) for kind in KINDS[:3]],
        F.sha2(spans_text(known), 256).alias("base_sha256"),
        spans_text(spans).alias("spans"),
    )
