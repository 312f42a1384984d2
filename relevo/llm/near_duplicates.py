"""Groups documents whose word shingles overlap almost entirely.

Every text becomes a set of hashed shingles, and the set a sketch of fixed
length by fast similarity sketching: in each round the elements are thrown into
bins by a new hash and every still empty bin keeps its smallest; later rounds
send all elements to one bin each, so no bin stays empty. Two sets agree in a
bin with the probability of their Jaccard similarity.

Texts whose sketches agree in a whole band are candidates. Candidates are
gathered into clusters, and inside a cluster every pair is compared on the full
sets by counting shared shingles in matrix products. Equal sets are compared
once, whatever their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relevo.llm.components import connected_components
from relevo.llm.memo import CACHES, Memo, start_task
from relevo.session import materialize

BANDS, BAND_SIZE = 30, 5
BINS = BANDS * BAND_SIZE
LARGEST_GROUP = 4000
HUBS = 64

word_hashes = Memo(xxhash.xxh3_64_intdigest, limit=200_000)
CACHES.append(word_hashes.clear)


def mix(values: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each value."""
    values = (values ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `size` words; a shorter text is one run, an empty one none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        runs = mix(runs ^ hashes[at : at + len(runs)], at + 1)
    return np.unique(runs)


def sketch(elements: np.ndarray) -> np.ndarray:
    """One element's hash per bin; equal sets give equal sketches. The set must not be empty."""
    empty = np.uint64(2**64 - 1)
    kept = np.full(BINS, empty)
    for number in range(2 * BINS):
        hashes = mix(elements, number + 100)
        if number < BINS:
            bins = (hashes % np.uint64(BINS)).astype(np.int64)
            thrown = np.full(BINS, empty)
            np.minimum.at(thrown, bins, hashes)
            kept = np.where(kept == empty, thrown, kept)
        elif kept[number - BINS] == empty:
            kept[number - BINS] = hashes.min()
        if (kept != empty).all():
            break
    return kept


def describe(texts: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_hash, bands) of rows (doc_id, text); set_hash and bands are null for empty sets."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_task("near duplicates")
        for batch in batches:
            counts, names, bands = [], [], []
            for value in batch.column(1):
                elements = shingle_set(value.as_py(), size)
                counts.append(len(elements))
                if len(elements):
                    parts = sketch(elements).reshape(BANDS, BAND_SIZE)
                    keys = np.arange(BANDS, dtype=np.uint64)
                    for at in range(BAND_SIZE):
                        keys = mix(keys ^ parts[:, at], at + 1)
                    names.append(hashlib.blake2b(elements.tobytes(), digest_size=16).digest())
                    bands.append(keys.view(np.int64))
                else:
                    names.append(None)
                    bands.append(None)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(names, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_hash", "bands"]
            )

    return texts.mapInArrow(apply, "doc_id long, n_shingles long, set_hash binary, bands array<long>")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of each pair of sets.

    Elements of few sets are counted pair by pair, the others by products of
    membership matrices, a few thousand elements at a time.
    """
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements, owners = elements[order], owners[order]
    starts = np.flatnonzero(np.concatenate([[True], elements[1:] != elements[:-1]]))
    sizes = np.diff(np.append(starts, len(elements)))
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for size in range(2, 7):
        members = owners[starts[sizes == size][:, None] + np.arange(size)]
        for left, right in combinations(range(size), 2):
            np.add.at(shared, (members[:, left], members[:, right]), np.float32(1))
    shared += shared.T
    starts, sizes = starts[sizes > 6], sizes[sizes > 6]
    for at in range(0, len(starts), 4096):
        block = np.zeros((len(sets), 4096), np.float32)
        for column, (start, size) in enumerate(zip(starts[at : at + 4096], sizes[at : at + 4096])):
            block[owners[start : start + size], column] = 1
        shared += block @ block.T
    return shared


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set it is connected with, over pairs with enough similarity."""
    sizes = np.array([len(s) for s in sets])
    shared = shared_counts(sets)
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    groups = np.full(len(sets), -1)
    for first in range(len(sets)):
        if groups[first] < 0:
            reached = np.zeros(len(sets), bool)
            reached[first] = True
            fresh = reached
            while fresh.any():
                fresh = linked[fresh].any(axis=0) & ~reached
                reached |= fresh
            groups[reached] = first
    return groups


def comparison_groups(members: DataFrame, largest: int) -> DataFrame:
    """(doc_id, cluster, part): which documents of large clusters are compared first.

    `members` has a row (doc_id, cluster, n, number, band) for each band of a
    document. A cluster is cut several times, each time along another band, so
    that similar documents tend to stay together; every part also gets the
    cluster's HUBS most typical documents, through which copies of one original
    meet.
    """
    common = members.groupBy("cluster", "band").agg(F.count("*").alias("sharing"))
    members = materialize(members.join(common, ["cluster", "band"]), "large-clusters")
    typical = members.groupBy("cluster", "doc_id").agg(F.sum("sharing").alias("weight"))
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("weight"), "doc_id"))
    hubs = typical.withColumn("rank", rank).where(F.col("rank") <= HUBS).select("cluster", F.col("doc_id").alias("hub"))
    # A band shared by too many documents is spread by document.
    spread = F.ceil(F.col("sharing") / (largest // 2))
    slot = F.when(F.col("sharing") > largest // 2, F.xxhash64("band", F.pmod(F.xxhash64("doc_id"), spread)))
    slots = F.ceil(2 * F.col("n") / largest)
    slot = F.coalesce(slot, F.pmod(F.xxhash64("band"), slots))
    parts = members.where(F.col("number") < 8).select("doc_id", "cluster", F.xxhash64("number", slot).alias("part"))
    with_hubs = parts.select("cluster", "part").distinct().join(hubs, "cluster").select(F.col("hub").alias("doc_id"), "cluster", "part")
    return parts.unionByName(with_hubs).distinct()


def remaining_groups(members: DataFrame, components: DataFrame, largest: int) -> DataFrame:
    """(doc_id, cluster, part): comparisons still due between documents that agree in a band but are not connected.

    In each such band all documents outside its most frequent component meet all
    documents of the band, block by block. Bands within one component need
    nothing more, so this stays small when most copies are connected already.
    """
    named = members.join(components, members["doc_id"] == components["node"], "left").select(
        "doc_id", "band", F.coalesce("component", "doc_id").alias("component")
    )
    sizes = named.groupBy("band", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("band").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    blocks, other_blocks = (F.ceil(4 * n / largest) for n in (F.col("n"), F.col("n") - F.col("main.n")))
    placed = named.join(mixed.withColumn("blocks", blocks).withColumn("other_blocks", other_blocks), "band")

    def dealt(own: str, across: str) -> tuple[Column, Column]:
        return F.pmod(F.xxhash64("doc_id"), own).alias(own), F.explode(F.sequence(F.lit(0), F.col(across) - 1)).alias(across)

    everyone = placed.select("doc_id", "band", *dealt("blocks", "other_blocks"))
    others = placed.where("component != main.component").select("doc_id", "band", *dealt("other_blocks", "blocks"))
    part = F.xxhash64("blocks", "other_blocks").alias("part")
    return everyone.unionByName(others).select("doc_id", F.col("band").alias("cluster"), part).distinct()


def group_near_duplicates(
    documents: DataFrame, size: int = 5, percent: int = 80, text: str = "text", largest: int = LARGEST_GROUP
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `documents`.

    Documents are linked when `percent` of their shingles of `size` words are
    common; component_id is the smallest doc_id reachable over links and kept
    marks that document. Null and empty texts are linked with nothing. Rows that
    repeat a doc_id count as versions of one document. Other columns are left
    out; join them by doc_id. An empty table gives an empty result. Clusters of
    over `largest` different texts are compared in parts, without losing links.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = materialize(describe(texts, size), "sketches")
    equal = described.where("set_hash is not null").groupBy("set_hash").agg(
        F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands")
    )
    equal = materialize(equal, "distinct-sets")
    bands = equal.select(F.col("first_id").alias("doc_id"), F.posexplode("bands").alias("number", "band"))
    least = bands.groupBy("band").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    candidates = bands.join(least, "band").select(F.col("doc_id").alias("a"), F.col("least").alias("b"))
    clusters = connected_components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    clusters = materialize(clusters, "clusters")
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"))
    large = materialize(sizes.where(F.col("n") > largest), "large-cluster-sizes")
    whole = clusters.join(large, "cluster", "left_anti").select("doc_id", "cluster", F.lit(0).cast("long").alias("part"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        start_task("near duplicates")
        groups = linked_groups([shingle_set(value, size) for value in rows["text"]], percent)
        linked = pd.DataFrame({"a": rows["doc_id"], "b": rows["doc_id"].to_numpy()[groups]})
        return linked[linked["a"] != linked["b"]]

    def links_within(groups: DataFrame) -> DataFrame:
        # One plan at every size: documents and groups meet by a shuffle, never by a broadcast.
        compared = texts.where(F.length("text") > 0).join(groups.hint("merge"), "doc_id")
        return compared.groupBy("cluster", "part").applyInPandas(compare, "a long, b long")

    if large.isEmpty():
        components = connected_components(links_within(whole))
    else:
        members = materialize(clusters.join(large, "cluster").join(bands, "doc_id"), "large-cluster-bands")
        links = materialize(links_within(whole.unionByName(comparison_groups(members, largest))), "links")
        more = links_within(remaining_groups(members, connected_components(links), largest))
        components = connected_components(links.unionByName(more))
    named = equal.join(components, equal["first_id"] == components["node"], "left").select(
        "set_hash", F.coalesce("component", "first_id").alias("component_id")
    )
    result = described.select("doc_id", "n_shingles", "set_hash").join(named, "set_hash", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, over three-word shingles with 85 percent in common."""
    return group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=3, percent=85)
