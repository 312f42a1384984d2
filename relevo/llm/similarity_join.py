"""Joins documents that share most of their word shingles, exactly.

In a fixed order of all shingles, two sets with enough in common also share one
of their first few shingles, so only documents that meet there are compared.
The order puts frequent shingles last, which keeps those meetings small.

Every set has bitmap signatures: each shingle sets one bit. Bits that differ
between two signatures need different shingles, so they bound the overlap from
above, and only pairs within that bound have their sorted sets intersected. A
short signature rules out most pairs, one that grows with the set the others.
First each document is compared with the smallest of those it meets. What is then
still unconnected is compared in tiles, in which a document meets only the next
larger ones, as far as sizes allow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relevo.llm.components import connected_components
from relevo.llm.near_duplicates import remaining_groups, shingle_set
from relevo.session import materialize

SIGNATURE_BITS = 1024
# Documents compared at once, in a tile or with one other document.
TILE_ROWS = 4000
# Shingles by which a tile knows the pairs that another tile compares.
KNOWN_MEETINGS = 16


def signature(elements: np.ndarray, size: int = SIGNATURE_BITS) -> np.ndarray:
    """A bitmap with the bits set that the shingles hash to, as 64-bit integers. `size` is a power of 2."""
    bits = np.zeros(size, np.uint8)
    bits[elements % np.uint64(size)] = 1
    return np.packbits(bits).view(np.int64)


def long_signature(elements: np.ndarray) -> np.ndarray:
    """A signature with at least four bits for each shingle, so that few of them share one."""
    return signature(elements, max(SIGNATURE_BITS, 4 << len(elements).bit_length()))


def differing_bits(one: np.ndarray, other: np.ndarray) -> int:
    """How many bits differ, after the longer signature is folded to the length of the other."""
    one, other = sorted((one.view(np.uint64), other.view(np.uint64)), key=len)
    folded = np.bitwise_or.reduce(other.reshape(-1, len(one)), axis=0)
    return int(np.bitwise_count(one ^ folded).sum())


def frequent_shingles(texts: DataFrame, size: int, rows: int = 5_000, most: int = 100_000) -> np.ndarray:
    """Sorted hashes of the shingles that most documents of a sample hold.

    `rows` documents, those with the smallest hashed doc_id, are read and at most
    `most` shingles kept. They only shape the order in which shingles are looked
    at: any choice gives the same links.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_set(value.as_py(), size).view(np.int64))], names=["shingle"])

    chosen = texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = texts.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    counts = sample.mapInArrow(read, "shingle long").groupBy("shingle").agg(F.count("*").alias("n")).where("n > 3")
    found = counts.orderBy(F.desc("n"), "shingle").limit(most).toPandas()["shingle"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def describe(texts: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """(doc_id, n_shingles, set_hash, bits, long_bits, leading) of rows (doc_id, text).

    `leading` holds the first shingles in the common order, as many as a document
    of enough similarity cannot all lack. Empty sets have nulls.
    """

    bounded = np.append(frequent, np.uint64(0))  # for elements after the last one

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, bits, long_bits, leading = [], [], [], [], []
            for value in batch.column(1):
                elements = shingle_set(value.as_py(), size)
                counts.append(len(elements))
                if len(elements):
                    late = bounded[np.searchsorted(frequent, elements)] == elements
                    ordered = np.concatenate([elements[~late], elements[late]])
                    names.append(hashlib.blake2b(elements.tobytes(), digest_size=16).digest())
                    bits.append(signature(elements))
                    long_bits.append(long_signature(elements))
                    leading.append(ordered[: len(elements) + percent * len(elements) // -100 + 1].view(np.int64))
                else:
                    for values in (names, bits, long_bits, leading):
                        values.append(None)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(names, pa.binary())]
            lists = [pa.array(values, pa.list_(pa.int64())) for values in (bits, long_bits, leading)]
            names = ["doc_id", "n_shingles", "set_hash", "bits", "long_bits", "leading"]
            yield pa.RecordBatch.from_arrays([*columns, *lists], names=names)

    bitmaps = "bits array<long>, long_bits array<long>"
    return texts.mapInArrow(apply, f"doc_id long, n_shingles long, set_hash binary, {bitmaps}, leading array<long>")


def with_sets(pairs: DataFrame, sets: DataFrame, **columns: str) -> DataFrame:
    """Pairs (a, b) with columns of both sets; `size="n_shingles"` adds size_a and size_b, for example."""
    for side in "ab":
        named = sets.select(F.col("doc_id").alias(side), *[F.col(c).alias(f"{name}_{side}") for name, c in columns.items()])
        pairs = pairs.join(named.hint("merge"), side)
    return pairs


def possible_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes, and then short signatures, leave room for `percent` common shingles."""
    sized = with_sets(pairs, sets, size="n_shingles")
    pairs = sized.where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")).select("a", "b")
    different = F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    n_different = F.aggregate(different, F.lit(0), lambda n, x: n + x)
    within = (100 + percent) * n_different <= (100 - percent) * (F.col("size_a") + F.col("size_b"))
    return with_sets(pairs, sets, size="n_shingles", bits="bits").where(within).select("a", "b")


def likely_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose long signatures leave room for `percent` common shingles."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
            bits = zip(batch["bits_a"], batch["bits_b"])
            different = np.array([differing_bits(a.values.to_numpy(), b.values.to_numpy()) for a, b in bits], np.int64)
            within = (100 + percent) * different <= (100 - percent) * sizes
            yield batch.select(["a", "b"]).filter(pa.array(within, pa.bool_()))

    return with_sets(pairs, sets, size="n_shingles", bits="long_bits").mapInArrow(apply, "a long, b long")


def different_meetings(meetings: DataFrame) -> DataFrame:
    """The rows (doc_id, band) without the bands in which the same documents meet as in another one."""
    names = [F.sum(F.xxhash64("doc_id", F.lit(seed)).cast("decimal(38,0)")).alias(f"name_{seed}") for seed in (0, 1)]
    bands = meetings.groupBy("band").agg(F.count("*").alias("n"), *names)
    first = bands.groupBy("n", "name_0", "name_1").agg(F.min("band").alias("band"))
    return meetings.join(first.select("band").hint("merge"), "band", "left_semi")


def with_known_meetings(tiles: DataFrame) -> DataFrame:
    """Adds `known`: the smallest clusters of each document, KNOWN_MEETINGS at most."""
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("cluster"))
    least = tiles.select("doc_id", "cluster").distinct().withColumn("rank", rank).where(F.col("rank") <= KNOWN_MEETINGS)
    known = least.groupBy("doc_id").agg(F.collect_list("cluster").alias("known"))
    return tiles.join(known.hint("merge"), "doc_id")


def compare_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    """(a, b): pairs that may be linked, of documents in one tile but in different components.

    Rows are (cluster, part, doc_id, component, n_shingles, bits, long_bits); a tile
    is a (cluster, part). Long documents set nearly all short bits, so the pairs
    that those leave are held to their long signatures before they leave the tile.
    Documents that meet in several clusters are compared in the smallest of those
    that both know of, or in each cluster if they know of none.
    """

    def pairs(table: pa.Table) -> pa.RecordBatch:
        cluster, part, names, components, sizes = (table[c].to_numpy() for c in range(5))
        bits = table[5].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SIGNATURE_BITS // 64)
        long_bits = [value.values.to_numpy() for value in table[6].combine_chunks()]
        known = [set(value) for value in table[7].to_pylist()]
        found = []
        at, step = np.arange(len(names)), 0
        while len(at):
            # Each row meets the row `step` places on, until its tile ends or the sizes differ too much.
            step += 1
            at = at[at + step < len(names)]
            to = at + step
            near = (cluster[to] == cluster[at]) & (part[to] == part[at]) & (100 * sizes[at] >= percent * sizes[to])
            at, to = at[near], to[near]
            open_pair = components[at] != components[to]
            left, right = at[open_pair], to[open_pair]
            differing = np.bitwise_count(bits[left] ^ bits[right]).sum(axis=1, dtype=np.int64)
            possible = (100 + percent) * differing <= (100 - percent) * (sizes[left] + sizes[right])
            left, right = left[possible], right[possible]
            here = [min(known[i] & known[j], default=cluster[i]) >= cluster[i] for i, j in zip(left, right)]
            left, right = left[np.array(here, bool)], right[np.array(here, bool)]
            differing = np.array([differing_bits(long_bits[i], long_bits[j]) for i, j in zip(left, right)], np.int64)
            likely = (100 + percent) * differing <= (100 - percent) * (sizes[left] + sizes[right])
            found.append((names[left[likely]], names[right[likely]]))
        a, b = (np.concatenate([pair[side] for pair in found] or [np.empty(0, np.int64)]) for side in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            keys = np.stack([rows[0].to_numpy(), rows[1].to_numpy()])
            complete = int((keys != keys[:, -1:]).any(axis=0).sum())  # the last tile may go on in the next batch
            waiting = rows.slice(complete)
            if complete:
                yield pairs(rows.slice(0, complete))
        if waiting is not None:
            yield pairs(waiting)

    rows = with_known_meetings(tiles).select("cluster", "part", "doc_id", "component", "n_shingles", "bits", "long_bits", "known")
    dealt = rows.repartition("cluster", "part").sortWithinPartitions("cluster", "part", "n_shingles", "doc_id")
    return dealt.mapInArrow(apply, "a long, b long").distinct()


def confirmed_links(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have `percent` of their shingles in common.

    The documents paired with one b are read together with it, in blocks.
    """
    blocks = pairs.groupBy("b").agg(F.ceil(F.count("*") / TILE_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("a"), F.col("blocks")).alias("block")
    others = pairs.join(blocks, "b").select(F.col("a").alias("doc_id"), "b", block)
    own = others.select(F.col("b").alias("doc_id"), "b", "block").distinct()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        b = rows["b"].iloc[0]
        first = rows["doc_id"] == b
        versions = [shingle_set(text, size) for text in rows["text"][first]]
        found = []
        for name, text in zip(rows["doc_id"][~first], rows["text"][~first]):
            other = shingle_set(text, size)
            for chosen in versions:
                shared = len(np.intersect1d(chosen, other, assume_unique=True))
                if 100 * shared >= percent * (len(chosen) + len(other) - shared):
                    found.append((name, b))
        return pd.DataFrame(found, columns=["a", "b"])

    # One plan at every size: the texts are shuffled, never the pairs broadcast.
    return texts.join(others.unionByName(own).hint("merge"), "doc_id").groupBy("b", "block").applyInPandas(compare, "a long, b long")


def join_similar(documents: DataFrame, size: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `documents`.

    Two documents are linked when `percent` of their distinct shingles of `size`
    words are common; component_id is the smallest doc_id reachable over links.
    A text of fewer words is one shingle. Null texts and texts without words have
    no shingles and are linked with nothing. Rows that repeat a doc_id count as
    versions of one document. Other columns are left out; join them by doc_id. An
    empty table gives an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = materialize(describe(texts, size, percent, frequent_shingles(texts, size)), "shingle-sets")
    # Equal sets are compared once, under their smallest doc_id.
    kept = F.min_by(F.struct("n_shingles", "bits", "long_bits", "leading"), "doc_id").alias("kept")
    equal = described.where("set_hash is not null").groupBy("set_hash").agg(F.min("doc_id").alias("doc_id"), kept)
    sets = materialize(equal.select("set_hash", "doc_id", "kept.*"), "distinct-shingle-sets")

    held = sets.select("doc_id", F.explode("leading").alias("band"))
    least = held.groupBy("band").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    meetings = materialize(held.join(least.hint("merge"), "band").select("doc_id", "band", "least"), "shared-shingles")

    pairs = meetings.where("doc_id != least").select(F.col("doc_id").alias("a"), F.col("least").alias("b")).distinct()
    likely = materialize(likely_links(possible_links(pairs, sets, percent), sets, percent), "likely-links")
    links = materialize(confirmed_links(texts, likely, size, percent), "links")

    components = materialize(connected_components(links), "linked-sets")
    tiles = materialize(remaining_groups(different_meetings(meetings), components, TILE_ROWS), "tiles")
    tiles = tiles.join(sets.select("doc_id", "n_shingles", "bits", "long_bits").hint("merge"), "doc_id")
    tiles = tiles.join(components, tiles["doc_id"] == components["node"], "left").withColumn("component", F.coalesce("component", "doc_id"))
    likely = materialize(compare_tiles(tiles, percent), "more-likely-links")
    more = confirmed_links(texts, likely, size, percent)

    components = connected_components(links.unionByName(more))
    named = sets.join(components, sets["doc_id"] == components["node"], "left")
    named = named.select("set_hash", F.coalesce("component", "doc_id").alias("component_id"))
    result = described.select("doc_id", "n_shingles", "set_hash").join(named, "set_hash", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_similarity_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of linked documents of every document, over five-word shingles with 80 percent in common."""
    return join_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"))
