"""Finds passages of benchmark items in documents with one Aho-Corasick automaton.

Benchmark texts are normalised to words and cut into windows. All windows go
into one automaton over word numbers, which reads each document once, however
many items there are. Hits are given as offsets into the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm.memo import start_task
from relevo.session import materialize

# Words are runs of ASCII digits, ASCII letters in either case, and any character outside ASCII.
ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
NORMAL_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).translate(bytes(range(256)).lower())

FOUND_TYPE = "struct<n_words:long,n_hit:long,spans:array<struct<start:long,end:long>>,items:array<string>>"


def words_of(text: str) -> list[bytes]:
    """The lower-cased words of a text, as UTF-8."""
    return text.encode().translate(NORMAL_BYTES).split()


class PassageFinder:
    """An automaton over the word windows of benchmark items."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners = defaultdict(set)
        for name, text in items:
            words = tuple(self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text))
            for start in range(max(1, len(words) - window + 1) if words else 0):
                owners[words[start : start + window]].add(name)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, names in owners.items():
            self.automaton.add_word(words, (len(words), names))
        self.empty = not owners
        if not self.empty:
            self.automaton.make_automaton()

    def find(self, text: str, earlier: dict | None = None) -> dict:
        """What `found` holds for a text; with the result for other items in `earlier`, for both together."""
        words = words_of(text)
        ranges: list[list[int]] = []
        items = set()
        if words and not self.empty:
            known = tuple(map(self.numbers.get, words, repeat(0)))
            for last, (length, names) in self.automaton.iter(known):
                start, end = last - length + 1, last + 1
                while ranges and ranges[-1][1] >= start:  # a longer window can reach back over several ranges
                    start = min(start, ranges.pop()[0])
                ranges.append([start, end])
                items |= names
        places = []
        if ranges or (earlier and earlier["spans"]):
            places = [match.span() for match in ORIGINAL_WORD.finditer(text)]
        if earlier:
            items |= set(earlier["items"])
            starts, ends = zip(*places) if earlier["spans"] else ((), ())
            before = [[bisect_left(starts, span["start"]), bisect_left(ends, span["end"]) + 1] for span in earlier["spans"]]
            every, ranges = sorted(ranges + before), []
            for start, end in every:
                if ranges and ranges[-1][1] >= start:
                    ranges[-1][1] = max(ranges[-1][1], end)
                else:
                    ranges.append([start, end])
        spans = []
        if ranges:
            spans = [{"start": places[start][0], "end": places[end - 1][1]} for start, end in ranges]
        return {
            "n_words": len(words),
            "n_hit": sum(end - start for start, end in ranges),
            "spans": spans,
            "items": sorted(items - {None}),
        }


def find_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", max_items: int = 1_000_000
) -> DataFrame:
    """Adds `found` to every document: its words, the words that lie in benchmark windows, where, and from which items.

    A window is `window` consecutive words of an item; a shorter item is one
    window. Null and empty texts have no words; items without words match
    nothing. An item without an item_id marks words but is not listed. Repeated
    documents are searched each. A column named `found` is replaced. Every worker
    holds the automaton, so a benchmark of more than `max_items` rows is cut by
    hash into parts of about that size, and the documents are read once for each.
    """
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where(F.col("text").isNotNull()).distinct()
    parts = -(-rows.count() // max_items)
    if parts <= 1:
        return search_passages(documents, [tuple(row) for row in rows.collect()], window, F.col(text))
    rows = materialize(rows.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))), "benchmark-parts")
    found = documents.withColumn("_searched", F.col(text))
    for part in range(parts):
        items = [tuple(row) for row in rows.where(F.col("part") == part).select("item_id", "text").collect()]
        read = F.struct(F.col("_searched").alias("text"), F.col("found").alias("earlier")) if part else F.col("_searched")
        found = materialize(search_passages(found, items, window, read), "passages")
    return found.drop("_searched")


def search_passages(documents: DataFrame, items: list[tuple[str | None, str]], window: int, read: Column) -> DataFrame:
    """Adds `found` for the given items. `read` is the text, or the text with the result for earlier items."""
    kind = pa.struct(
        [
            ("n_words", pa.int64()),
            ("n_hit", pa.int64()),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ("items", pa.list_(pa.string())),
        ]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_task("decontamination")
        finder = PassageFinder(items, window)
        for batch in batches:
            values = (value.as_py() for value in batch.column(batch.num_columns - 1))
            found = [finder.find(v["text"] or "", v["earlier"]) if isinstance(v, dict) else finder.find(v or "") for v in values]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], names=batch.schema.names)

    kept = documents.select(*[c for c in documents.columns if c != "found"], read.alias("found"))
    others = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1])
    return kept.mapInArrow(search, f"{others}, found {FOUND_TYPE}")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages and from how many items."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.col("text"))
    found = find_passages(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
