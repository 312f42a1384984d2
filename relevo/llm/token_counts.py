"""Token counts of whole texts under a byte-level byte-pair vocabulary, without producing token ids.

A text is cut into the pieces the vocabulary's rules keep apart. Inside a piece
the lowest-ranked adjacent pair is merged again and again: a heap gives the next
pair, a linked list its neighbours. The count is the piece's bytes minus its
merges. Pieces repeat a lot, so each Python worker remembers recent counts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm.memo import CACHES, Memo, start_task

# The split rule that byte-level vocabularies of this kind are built with.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Where a text has none of these, every single space starts a new piece.
UNEVEN_SPACE = regex.compile(r"\s\s|\A\s|\s\Z")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairMerger:
    """Counts tokens by merging byte pairs in the order of their ranks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids = content["model"]["vocab"]
        self.first = [ids[letter] for letter in byte_letters()]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[ids[left] << 32 | ids[right]] = rank
            self.merged.append(ids[left + right])
        special = [token["content"] for token in content["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.piece_tokens = Memo(self.merge)
        self.chunk_tokens = Memo(lambda chunk: self.count_pieces(" " + chunk))

    def merge(self, piece: str) -> int:
        """Tokens of one piece: its bytes minus the merges they allow."""
        rank_of = self.ranks.get
        symbols = [self.first[byte] for byte in piece.encode()]
        size = count = len(symbols)
        # A heap entry is rank * size + position: the lowest rank first, then the leftmost.
        heap = [
            rank * size + at
            for at, (left, right) in enumerate(pairwise(symbols))
            if (rank := rank_of(left << 32 | right)) is not None
        ]
        if not heap:
            return count
        heapify(heap)
        symbols.append(-1)  # stands after the last symbol, and before the first as index -1
        following = list(range(1, size + 2))
        previous = list(range(-1, size))
        while heap:
            rank, at = divmod(heappop(heap), size)
            after = following[at]
            if symbols[at] < 0 or symbols[after] < 0 or rank_of(symbols[at] << 32 | symbols[after]) != rank:
                continue  # one side has been merged since
            symbol = symbols[at] = self.merged[rank]
            symbols[after] = -1
            count -= 1
            after = following[at] = following[after]
            previous[after] = at
            if symbols[after] >= 0 and (rank := rank_of(symbol << 32 | symbols[after])) is not None:
                heappush(heap, rank * size + at)
            before = previous[at]
            if symbols[before] >= 0 and (rank := rank_of(symbols[before] << 32 | symbol)) is not None:
                heappush(heap, rank * size + before)
        return count

    def count_pieces(self, text: str) -> int:
        return sum(map(self.piece_tokens.__getitem__, PIECES.findall(text)))

    def count_plain(self, text: str) -> int:
        if not text:
            return 0
        if UNEVEN_SPACE.search(text):
            return self.count_pieces(text)
        first, *chunks = text.split(" ")
        return self.count_pieces(first) + sum(map(self.chunk_tokens.__getitem__, chunks))

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's string inside it counts as that one token."""
        if self.special is None or not self.special.search(text):
            return self.count_plain(text)
        return len(self.special.findall(text)) + sum(map(self.count_plain, self.special.split(text)))


@cache
def load_merger(path: str) -> PairMerger:
    """One merger per Python worker, kept between tasks."""
    return PairMerger(path)


CACHES.append(load_merger.cache_clear)


def worker_file(path: str) -> str:
    """The path itself where the worker sees it, else the copy that SparkContext.addFile shipped."""
    return path if os.path.exists(path) else SparkFiles.get(os.path.basename(path))


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """Adds n_bytes, n_tokens and over_limit (n_tokens > limit) to every row.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows are counted
    each, other columns stay (columns with the three new names are replaced),
    and an empty table gives an empty result. `vocabulary` is a tokenizer JSON
    file that the workers can read or that was shipped with addFile.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_task("token counts")
        merger = load_merger(worker_file(vocabulary))
        for batch in batches:
            tokens = [merger.count(value.as_py() or "") for value in batch.column(batch.num_columns - 1)]
            columns = [*batch.columns[:-1], pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "n_tokens"])

    kept = [c for c in documents.columns if c not in ("n_bytes", "n_tokens", "over_limit")]
    rows = documents.select(
        *kept,
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text).alias("n_tokens"),
    )
    schema = rows.drop("n_tokens").schema.add("n_tokens", "long")
    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 1,024-token context."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(documents, vocabulary).drop("text")
