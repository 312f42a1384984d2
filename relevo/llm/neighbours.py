"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

The tree is fitted to a bounded sample; every vector is filed in the leaf it
descends to. A query visits leaves best bin first: a priority queue always opens
the node whose centre is nearest. How many leaves it visits is calibrated on the
sample, by widening until enough of the true neighbours are found. Neighbouring
leaves are searched together in shards, so a query gets one short list from each
shard that it visits. Equal vectors are filed and compared once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relevo.operators.skew import default_partitions
from relevo.llm.sampling import sample_by_hash
from relevo.session import materialize

# Vectors in a shard, and queries searched there at once, at most.
SHARD_ROWS = 100_000
# Shards that smaller tables are cut into, so that several tasks share the search.
LEAST_SHARDS = 12
SHARD_QUERIES = 16_384


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class ClusterTree:
    """A tree of k-means centres over unit vectors. Nodes are numbered; leaves also have leaf numbers."""

    def __init__(self, sample: np.ndarray, branches: int = 8, leaf_rows: int = 250, seed: int = 11):
        self.dice = np.random.default_rng(seed)
        self.branches, self.leaf_rows, self.leaves = branches, leaf_rows, 0
        self.root = self.grow(sample)

    def grow(self, rows: np.ndarray) -> tuple[np.ndarray, list] | int:
        """(centres, subtrees), or the number of a leaf."""
        if len(rows) > self.leaf_rows:
            centres = rows[self.dice.choice(len(rows), self.branches, replace=False)]
            for _ in range(8):
                nearest = (rows @ centres.T).argmax(axis=1)
                means = [rows[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(self.branches)]
                centres = np.array([m / (np.linalg.norm(m) or 1.0) for m in means])
            nearest = (rows @ centres.T).argmax(axis=1)
            used = np.unique(nearest)
            if len(used) > 1:
                return centres[used], [self.grow(rows[nearest == c]) for c in used]
        self.leaves += 1
        return self.leaves - 1

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector."""
        found = np.zeros(len(rows), int)
        waiting = [(self.root, np.arange(len(rows)))]
        while waiting:
            node, at = waiting.pop()
            if isinstance(node, int):
                found[at] = node
            elif len(at):
                nearest = (rows[at] @ node[0].T).argmax(axis=1)
                waiting += [(child, at[nearest == c]) for c, child in enumerate(node[1])]
        return found

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue: list = [(0.0, 0, self.root)]
        pushed = 0
        while queue:
            _, _, node = heappop(queue)
            if isinstance(node, int):
                yield node
            else:
                for near, child in zip(node[0] @ query, node[1]):
                    pushed += 1
                    heappush(queue, (-near, pushed, child))

    def calibrate(self, sample: np.ndarray, k: int, recall: float, queries: int = 500) -> int:
        """Leaves to visit so that this share of the sample's true neighbours is found."""
        filed, ranks = self.file(sample), []
        for at in range(min(queries, len(sample))):
            near = sample @ sample[at]
            near[at] = -2
            order = {leaf: rank for rank, leaf in enumerate(self.visit(sample[at]), 1)}
            ranks += [order[filed[other]] for other in np.argsort(-near)[: min(k, len(sample) - 1)]]
        return int(np.quantile(ranks, recall, method="higher")) if ranks else 1


def deal_leaves(held: dict[int, int], shard_rows: int) -> dict[int, tuple[int, int]]:
    """The first shard of each leaf and how many shards it has, from the leaves' sizes.

    Leaves with neighbouring numbers share a shard; a leaf too large for one has several of its own.
    """
    dealt, shard, filled = {}, 0, 0
    for leaf, n in sorted(held.items()):
        if filled and filled + n > shard_rows:
            shard, filled = shard + 1, 0
        parts = -(-n // shard_rows)
        dealt[leaf] = (shard, parts)
        shard, filled = (shard, filled + n) if parts == 1 else (shard + parts, 0)
    return dealt


def usable(vector: str) -> Column:
    """Whether a vector has a direction: components all finite, one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.98, sample_rows: int = 20_000
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each query, itself excepted.

    Both tables have vec_id and embedding. The score is the cosine in double
    precision; equal scores go by the smaller vec_id. Null vectors, zero vectors,
    vectors with null or non-finite components and vectors of another length
    than most take no part. A query gets k rows, or all candidates if there are
    fewer. The tree is fitted to `sample_rows` vectors, those with the smallest
    hashes, and its size follows from theirs.
    """
    rows = vectors.where(usable("embedding")).select("vec_id", "embedding")
    asked = queries.where(usable("embedding")).select(F.col("vec_id").alias("query_id"), "embedding")
    # Of equal vectors, the k + 1 smallest ids are all that a query can return.
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    kept = rows.withColumn("copy", rank).where(F.col("copy") <= k + 1)
    distinct = kept.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = materialize(distinct, "distinct-vectors")

    sample = sample_by_hash(distinct, "embedding", "embedding", sample_rows)
    sample = sample.orderBy(F.xxhash64("embedding"), "embedding").toPandas()
    lengths = sample["embedding"].map(len)
    result = "query_id long, rank int, vec_id long, score double"
    if lengths.empty:
        return vectors.sparkSession.createDataFrame([], result)
    length = int(lengths.mode()[0])
    points = unit(np.stack(sample["embedding"][lengths == length]).astype(float))
    tree = ClusterTree(points)
    visits = tree.calibrate(points, k, recall)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.file(unit(np.stack(batch["embedding"]).astype(float))))

    distinct = distinct.where(F.size("embedding") == length)
    kind = distinct.schema["embedding"].dataType.simpleString()
    filed = materialize(distinct.mapInPandas(file, f"embedding {kind}, ids array<long>, leaf int"), "filed-vectors")
    counts = filed.groupBy("leaf").agg(F.count("*").alias("n"))  # one row for each leaf of the bounded tree
    held = {leaf: n for leaf, n in counts.collect()}
    dealt = deal_leaves(held, min(SHARD_ROWS, -(-sum(held.values()) // LEAST_SHARDS)))

    # Equal queries are searched once, under their smallest id.
    asked = asked.where(F.size("embedding") == length)
    named = materialize(asked.groupBy("embedding").agg(F.min("query_id").alias("key")), "distinct-queries")
    query_blocks = max(1, -(-named.count() * visits // (SHARD_QUERIES * tree.leaves)))
    named = named.withColumn("query_block", F.pmod(F.xxhash64("key"), F.lit(query_blocks)).cast("int"))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for vector, key, query_block in zip(batch["embedding"], batch["key"], batch["query_block"]):
                seen, visited = 0, defaultdict(list)
                for number, leaf in enumerate(tree.visit(unit(vector[None].astype(float))[0]), 1):
                    seen += held.get(leaf, 0)
                    shard, parts = dealt.get(leaf, (0, 0))
                    for part in range(parts):
                        visited[shard + part].append(leaf)
                    if number >= visits and seen > k:
                        break
                found += [(vector, key, query_block, shard, leaves) for shard, leaves in visited.items()]
            yield pd.DataFrame(found, columns=["embedding", "key", "query_block", "shard", "leaves"])

    def roughly_nearest(points: np.ndarray, leaf_of: np.ndarray, wanted: np.ndarray, leaves: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of queries and points in the leaves they visit: a few more of the nearest than needed, which exact scores can order otherwise."""
        visitors = defaultdict(list)
        for at, visited in enumerate(leaves):
            for leaf in visited:
                visitors[leaf].append(at)
        asker, found, scores = [], [], []
        for leaf, queries in visitors.items():
            start, end = np.searchsorted(leaf_of, [leaf, leaf + 1])
            first = min(k + 5, end - start)
            if first:
                rough = wanted[queries] @ points[start:end].T
                at = np.argpartition(-rough, first - 1, axis=1)[:, :first]
                asker.append(np.repeat(queries, first))
                scores.append(np.take_along_axis(rough, at, axis=1).ravel())
                found.append(start + at.ravel())
        if not found:
            return np.empty(0, int), np.empty(0, int)
        asker, found, scores = map(np.concatenate, (asker, found, scores))
        order = np.lexsort((-scores, asker))
        rank = np.arange(len(order)) - np.searchsorted(asker[order], asker[order])
        order = order[rank < k + 5]
        return asker[order], found[order]

    def search(near: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if near.empty or asking.empty:
            return pd.DataFrame({"key": [], "vec_id": [], "score": []})
        near = near.sort_values("leaf", ignore_index=True)
        points = np.stack(near["embedding"]).astype(float)
        lengths, answers = np.linalg.norm(points, axis=1), []
        directions = points / lengths[:, None]
        for begin in range(0, len(asking), 256):
            chunk = asking.iloc[begin : begin + 256]
            wanted = np.stack(chunk["embedding"]).astype(float)
            asker, at = roughly_nearest(directions, near["leaf"].to_numpy(), wanted, chunk["leaves"])
            scores = np.einsum("ij,ij->i", points[at], wanted[asker]) / (lengths[at] * np.linalg.norm(wanted, axis=1)[asker])
            ids = near["ids"].to_numpy()[at]
            copies = [len(names) for names in ids]
            asker, scores, ids = np.repeat(asker, copies), np.repeat(scores, copies), np.concatenate([*ids, np.empty(0, int)]).astype(int)
            order = np.lexsort((ids, -scores, asker))
            rank = np.arange(len(order)) - np.searchsorted(asker[order], asker[order])
            order = order[rank <= k]
            answers.append(pd.DataFrame({"key": chunk["key"].to_numpy()[asker[order]], "vec_id": ids[order], "score": scores[order]}))
        return pd.concat(answers)

    shards = [(leaf, *place) for leaf, place in dealt.items()] or [(0, 0, 1)]
    places = vectors.sparkSession.createDataFrame(shards, "leaf int, first_shard int, parts int")
    near = filed.join(F.broadcast(places), "leaf").select(
        "leaf",
        (F.col("first_shard") + F.pmod(F.xxhash64("ids"), F.col("parts"))).cast("int").alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
        "embedding",
        "ids",
    )
    routed = named.repartition(default_partitions(named), "key").mapInPandas(
        route, f"embedding {kind}, key long, query_block int, shard int, leaves array<int>"
    )
    place = ["shard", "query_block"]
    found = near.groupBy(place).cogroup(routed.groupBy(place)).applyInPandas(search, "key long, vec_id long, score double")
    best = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).drop("rank")
    answers = asked.join(named, "embedding").select("query_id", "key").join(found, "key").where("vec_id != query_id")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = answers.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
    return answers.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
