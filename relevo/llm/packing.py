"""Packs tokenized documents into as few training sequences as possible.

Pieces are spread over shards of a bounded size. Each shard is packed by a
grouping genetic algorithm: an individual is a list of whole sequences, and
crossover carries well-filled sequences of one parent into the other, drops the
sequences that now repeat a piece, and puts their other pieces where they fit
best. Several islands evolve each shard from different starts and pass their
best packing on to the next island between epochs. What the shards leave in
poorly filled sequences is packed once more together.
"""

from __future__ import annotations

import os
import random
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from relevo.llm.memo import CACHES, Memo, start_task
from relevo.llm.token_counts import byte_letters, worker_file
from relevo.session import limit_text_batches, materialize

Packing = list[list[int]]

SHARD_PIECES = 4096
WELL_FILLED = 0.97


def characters(pattern: str) -> str:
    """The characters that match, as ranges: a set of ranges is searched faster than classes that exclude others.

    Covers all characters that usual texts have after normalization and in lower case.
    """
    codes = [code for code in range(0x3000) if re.match(pattern, chr(code))]
    starts = [code for code, before in zip(codes, [-1, *codes]) if code != before + 1 or before < 0]
    ends = [code for code, after in zip(codes, [*codes[1:], -1]) if after != code + 1]
    return "".join(f"\\u{start:04x}-\\u{end:04x}" for start, end in zip(starts, ends))


# The split rule of lower-case vocabularies with word ends: letters, short forms, other signs, single digits.
DIGIT = r"[\d²³¹¼½¾]"
PIECES = re.compile(
    rf"[{characters(rf'(?!{DIGIT})[^\W_]')}]+|'(?:[stmd]|re|ve|ll)|[{characters(r'[^\w\s]|_')}]+|{DIGIT}"
)


def best_fit(packing: Packing, pieces: list[int], lengths: list[int], capacity: int) -> Packing:
    """Puts each piece in turn into the sequence it fills best, or into a new one."""
    # Free room and number of a sequence in one integer, which compares faster than a pair.
    room = sorted(capacity - sum(map(lengths.__getitem__, group)) << 32 | at for at, group in enumerate(packing))
    packing = [list(group) for group in packing]
    for piece in pieces:
        length = lengths[piece] << 32
        at = bisect_left(room, length)
        if at < len(room):
            free = room.pop(at)
            packing[free & 0xFFFFFFFF].append(piece)
        else:
            free = capacity << 32 | len(packing)
            packing.append([piece])
        insort(room, free - length)
    return packing


def cross(giver: Packing, taker: Packing, lengths: list[int], capacity: int, dice: random.Random) -> Packing:
    """Injects half of the giver's well-filled sequences into the taker."""
    full = [group for group in giver if sum(map(lengths.__getitem__, group)) >= WELL_FILLED * capacity]
    injected = dice.sample(full, (len(full) + 1) // 2)
    held = {i for group in injected for i in group}
    kept = [group for group in taker if held.isdisjoint(group)]
    displaced = [i for group in taker if not held.isdisjoint(group) for i in group if i not in held]
    return best_fit(injected + kept, sorted(displaced, key=lambda i: (-lengths[i], i)), lengths, capacity)


def evolve(
    lengths: list[int], capacity: int, elites: list[Packing], seed: int, population: int = 5, generations: int = 30
) -> Packing:
    """The best packing bred from the given elites and from packings of the pieces in random order.

    In every generation a child of two of the better packings takes the place of
    the worst. Ends early when the number of sequences equals the proven minimum,
    the total length divided by the capacity.
    """
    dice = random.Random(seed)
    fewest = -(-sum(lengths) // capacity)

    def cost(packing: Packing) -> tuple[int, int]:
        return len(packing), -sum(sum(map(lengths.__getitem__, group)) ** 2 for group in packing)

    people = [(cost(packing), packing) for packing in elites]
    for _ in range(population - len(people) + generations):
        people.sort(key=itemgetter(0))
        if people and len(people[0][1]) <= fewest:
            break
        if len(people) < population:
            child = best_fit([], dice.sample(range(len(lengths)), len(lengths)), lengths, capacity)
        else:
            (_, giver), (_, taker) = dice.sample(people[:-1], 2)
            child = cross(giver, taker, lengths, capacity, dice)
            people.pop()
        people.append((cost(child), child))
    return min(people, key=itemgetter(0))[1]


def groups_of(numbers: pd.Series) -> Packing:
    return [list(at) for at in pd.Series(range(len(numbers))).groupby(numbers.to_numpy()).indices.values()]


def pack_shards(pieces: DataFrame, capacity: int, islands: int, epochs: int) -> DataFrame:
    """Adds `bin`, the sequence within the shard, to rows of (shard, piece_key, length, ...)."""
    schema = T.StructType([*pieces.schema, T.StructField("island", T.IntegerType()), T.StructField("bin", T.IntegerType())])

    def ordered(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.sort_values(["length", "piece_key"], ascending=[False, True], ignore_index=True)

    def epoch(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        shard, island = int(key[0]), int(key[1])
        arrivals = [ordered(part) for _, part in rows.groupby("origin")]
        first = arrivals[0]
        elites = [groups_of(part["bin"]) for part in arrivals if part["bin"].iloc[0] >= 0]
        packing = evolve(first["length"].tolist(), capacity, elites, seed=shard * 1000 + island)
        bins = np.empty(len(first), np.int32)
        for number, group in enumerate(packing):
            bins[group] = number
        return first.assign(island=island, bin=bins)[schema.names]

    def elite(rows: pd.DataFrame) -> pd.DataFrame:
        counts = rows.groupby("island")["bin"].max()
        return rows[rows["island"] == counts.idxmin()][schema.names]

    rows = pieces.withColumn("bin", F.lit(-1))
    rows = rows.withColumn("island", F.explode(F.array(*[F.lit(i) for i in range(islands)])))
    rows = rows.withColumn("origin", F.col("island"))
    for number in range(epochs):
        if number:  # each island keeps its best packing and sends a copy to the next island
            targets = F.array(F.col("island"), (F.col("island") + 1) % islands)
            rows = rows.withColumn("origin", F.col("island")).withColumn("island", F.explode(targets))
        rows = rows.groupBy("shard", "island").applyInPandas(epoch, schema)
    return rows.groupBy("shard").applyInPandas(elite, schema).drop("island")


def pack(pieces: DataFrame, capacity: int, islands: int = 2, epochs: int = 2, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Adds sequence_id and offset to rows with an integer `length` of 0 to `capacity`.

    Every row is placed exactly once; offsets within a sequence run from 0
    without gaps. Equal rows are separate pieces. An empty table gives an empty
    result. The names shard, piece_key, bin, island, origin and level are used
    inside and must not be among the columns.
    """
    rows = materialize(pieces.withColumn("piece_key", F.monotonically_increasing_id()), "pieces")

    def deal(rows: DataFrame, level: int) -> DataFrame:
        shards = max(1, -(-rows.count() // shard_pieces))
        shard = F.pmod(F.xxhash64("piece_key", F.lit(level)), F.lit(shards)).cast("int")
        return pack_shards(rows.withColumn("shard", shard), capacity, islands, epochs).withColumn("level", F.lit(level))

    first = materialize(deal(rows, 0), "packed")
    fill = first.groupBy("shard", "bin").agg(F.sum("length").alias("fill"))
    loose = first.join(fill.where(F.col("fill") < WELL_FILLED * capacity), ["shard", "bin"], "left_semi")
    kept = first.join(fill.where(F.col("fill") >= WELL_FILLED * capacity), ["shard", "bin"], "left_semi")
    again = deal(materialize(loose.select(rows.columns), "loose-pieces"), 1)
    placed = kept.unionByName(again)
    sequence = F.shiftleft(F.col("level").cast("long"), 60) + F.shiftleft(F.col("shard").cast("long"), 24) + F.col("bin")
    placed = placed.withColumn("sequence_id", sequence).drop("shard", "bin", "level")

    before = Window.partitionBy("sequence_id").orderBy("piece_key").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")
    return placed.withColumn("offset", offset).drop("piece_key")


class TextEncoder:
    """Token ids of a text as little-endian 32-bit bytes.

    Texts are normalized and split here as a whole, and only parts not met before
    go to the vocabulary's merge rules: the library's own way through these steps
    costs several times the merging.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.letters = dict(enumerate(byte_letters()))
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Special tokens, and characters whose case and class depend on the version of Unicode.
        self.unusual = re.compile("|".join([r"[^\x00-\x1b\x20-\u052f\u2000-\u2027]", *special]))
        self.parts = Memo(self.encode_part, limit=400_000)

    def encode_part(self, part: str) -> bytes:
        # ASCII letters stand for themselves.
        plain = part.isascii() and part.isalpha()
        tokens = self.merge(part if plain else part.encode().decode("latin-1").translate(self.letters))
        return array("I", [token.id for token in tokens]).tobytes()

    def encode_usual(self, text: str) -> bytes:
        # The vocabulary lower-cases letter by letter, so a capital sigma never becomes a final one.
        plain = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        return b"".join(map(self.parts.__getitem__, PIECES.findall(plain)))

    def encode_any(self, word: str) -> bytes:
        if self.unusual.search(word):
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return self.encode_usual(word)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.encode_any, text.split(" "))) if self.unusual.search(text) else self.encode_usual(text)


@cache
def load_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    return TextEncoder(path)


CACHES.append(load_encoder.cache_clear)


def cut_documents(
    documents: DataFrame, vocabulary: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenizes texts and cuts those above the capacity into pieces: key, piece, start, length, ids_crc32.

    The vocabulary must be a lower-case one with word ends that drops white
    space, so that words can be encoded one by one. Every text ends with `end_id`; a null or empty text is only that token.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_task("packing")
        encoder = load_encoder(worker_file(vocabulary))
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            rows = []
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(value.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((name, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    limit_text_batches(documents.sparkSession)
    kind = documents.schema[key].dataType.simpleString()
    names = [key, "piece", "start", "length", "ids_crc32"]
    types = [{"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind], pa.int32(), *[pa.int64()] * 3]
    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long"
    return documents.select(key, text).mapInArrow(cut, schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4,096 tokens."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(cut_documents(documents, vocabulary, capacity=4096, end_id=1), capacity=4096)
