"""Similarity join, filter audit and resampling against plain versions that look at all pairs, orders or words."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations, permutations

import numpy as np
from pyspark.sql import functions as F

from relevo.llm.filter_audit import audit_filters, document_term_matrix, word_dictionary
from relevo.llm.resampling import draw_highest, score_documents
from relevo.llm.row_numbers import number_rows
from relevo.llm.similarity_join import compare_tiles, describe, different_meetings, join_similar

DOCUMENTS = "doc_id long, text string, source string"


def made_up_texts(seed: int, n: int = 150) -> list[str | None]:
    """Texts made up for the tests: copies with small edits, shared passages, empty and null ones."""
    dice = random.Random(seed)
    words = [f"{a}{b}" for a in ("la", "Mo", "ti", "réd", "#x") for b in ("ra", "SUN", "vel", "kö", "7")]
    shared = [dice.choice(words) for _ in range(60)]
    texts: list[str | None] = [None, "", " \t ", "one", "ONE", "two words", "a\x0bb c d e f", "x " * 300]
    while len(texts) < n:
        kind = dice.random()
        if kind < 0.5:
            copied = (dice.choice(texts) or "").split(" ")
            for _ in range(dice.randrange(4)):
                copied.insert(dice.randrange(len(copied) + 1), dice.choice(words))
            texts.append(" ".join(copied))
        else:
            own = [dice.choice(words) + str(dice.randrange(40)) for _ in range(dice.randrange(1, 90))]
            texts.append(" ".join(own + (shared if kind > 0.8 else [])))
    return texts


def numbered(spark, texts):
    rows = [(3 * at + 2, text, ("a", "b", None)[at % 3]) for at, text in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return rows, spark.createDataFrame(rows, DOCUMENTS).repartition(5)


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[at : at + size]) for at in range(max(1, len(words) - size + 1))} if words else set()


def linked_by_all_pairs(rows, size: int, percent: int) -> dict:
    sets = {name: shingles(text, size) for name, text, _ in rows}
    found = {name: name for name in sets}

    def root(name):
        while found[name] != name:
            name = found[name]
        return name

    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            first, last = sorted((root(a), root(b)))
            found[last] = first
    return {name: (len(sets[name]), root(name)) for name in sets}


def test_similarity_join_equals_all_pairs(spark):
    for size, percent in ((5, 80), (2, 60)):
        rows, documents = numbered(spark, made_up_texts(size))
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(documents, size, percent).collect()}
        assert found == linked_by_all_pairs(rows, size, percent)
        assert len({component for _, component in found.values()}) < len(rows) - 20


def test_similarity_join_in_many_tiles_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr("relevo.llm.similarity_join.TILE_ROWS", 4)
    words = [f"w{at}" for at in range(160)]
    rows, documents = numbered(spark, [" ".join(words[at : at + 60]) for at in range(0, 100, 3)])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(documents).collect()}
    assert found == linked_by_all_pairs(rows, 5, 80)
    assert {component for _, component in found.values()} == {2}


def test_long_documents_in_a_tile_are_told_apart(spark):
    # Made-up texts of 4,000 different words each, which set nearly all bits of a short signature.
    texts = [(at, " ".join(f"w{at}x{word}" for word in range(4000))) for at in range(20)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    sets = describe(rows, 5, 80, np.empty(0, np.uint64))
    tiles = sets.withColumns({"cluster": F.lit(1).cast("long"), "part": F.lit(0).cast("long"), "component": F.col("doc_id")})
    assert compare_tiles(tiles, 80).count() == 0


def test_documents_below_the_limit_do_not_leave_their_tile(spark):
    # Made-up texts of 504 words, each pair with 414 of 586 shingles in common.
    common = " ".join(f"w{word}" for word in range(418))
    texts = [(at, common + "".join(f" own{at}x{word}" for word in range(86))) for at in range(20)]
    sets = describe(spark.createDataFrame(texts, "doc_id long, text string"), 5, 80, np.empty(0, np.uint64))
    tiles = sets.withColumns({"cluster": F.lit(1).cast("long"), "part": F.lit(0).cast("long"), "component": F.col("doc_id")})
    assert compare_tiles(tiles, 80).count() == 0


def test_the_same_documents_meet_once(spark):
    meetings = [(1, 10), (2, 10), (1, 11), (2, 11), (1, 12), (2, 12), (3, 12), (1, 13), (3, 13)]
    kept = different_meetings(spark.createDataFrame(meetings, "doc_id long, band long"))
    assert sorted((r.band, r.doc_id) for r in kept.collect()) == [(10, 1), (10, 2), (12, 1), (12, 2), (12, 3), (13, 1), (13, 3)]


def test_similarity_join_of_an_empty_table_is_empty(spark):
    assert join_similar(spark.createDataFrame([], DOCUMENTS)).collect() == []


def audited_one_by_one(rows, labels: dict) -> dict:
    """The audit by running every order of the filters over the documents."""
    first = {}
    for name, text, _ in rows:
        first[text or ""] = min(name, first.get(text or "", name))
    failing = {}
    for name, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": first[text] < name,
        }
        failing[name] = {letter for letter, fail in fails.items() if fail}
    result, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {source or "" for *_, source in rows}:
            left = [name for name, _, source in rows if (source or "") == part]
            everyone = left
            for step, letter in enumerate(order, 1):
                removed = [name for name in left if letter in failing[name]]
                left = [name for name in left if letter not in failing[name]]
                fail = [name for name in everyone if letter in failing[name]]
                shapley[part, letter] += len(removed)
                result[part, order, step] = [
                    len(left),
                    len(removed),
                    len(fail) - len(removed),
                    sum(failing[name] == {letter} for name in everyone),
                    sum(labels.get(name, (0, 0))[0] == 1 for name in removed),
                    sum(labels.get(name, (0, 0))[1] == 1 for name in removed),
                ]
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in result.items()}


def test_filter_audit_equals_running_every_order(spark, monkeypatch):
    monkeypatch.setattr("relevo.llm.filter_audit.SHARD_CELLS", 500)
    rows, documents = numbered(spark, made_up_texts(7) + ["plain words " * 3, "plain words " * 3])
    labels = {name: (name % 2, name % 5 == 0 and 1 or None) for name, *_ in rows[:80]}
    judged = spark.createDataFrame([(name, *values) for name, values in labels.items()] * 2, "doc_id long, quality int, toxic int")
    found = audit_filters(documents, judged).collect()
    expected = audited_one_by_one(rows, labels)
    assert len(found) == len(expected) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == expected
    assert audit_filters(documents.limit(0), judged).collect() == []


def test_document_term_matrix_can_be_read_back(spark):
    rows, documents = numbered(spark, made_up_texts(3, 40))
    words = {r.column: r.word for r in word_dictionary(documents).collect()}
    found = {}
    for shard in document_term_matrix(documents.select("doc_id", "text")).collect():
        for document, start, end in zip(shard.rows, shard.starts, shard.starts[1:]):
            found[document.doc_id] = {words[c]: n for c, n in zip(shard.columns[start:end], shard.counts[start:end])}
    assert found == {name: Counter(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for name, text, _ in rows}


def drawn_in_plain_python(rows, target: list, longest: int, percent: int) -> dict:
    def buckets(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        runs = [" ".join(words[at : at + n]) for n in range(1, longest + 1) for at in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]

    described = {name: buckets(text) for name, text, _ in rows}
    source = Counter(b for _, found in described.values() for b in found)
    wanted = Counter(b for text in target for b in buckets(text)[1])
    s_all, t_all = source.total(), wanted.total()
    result = {}
    for name, (n_words, found) in described.items():
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000)))) for b in found]
        h = int(hashlib.sha256(f"2024:{name}".encode()).hexdigest()[:8], 16)
        score = sum(gains) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        result[name] = [len(found), sum(gains), score, None]
    able = sorted((-values[2], name) for name, values in result.items() if described[name][0] >= 20)
    for rank, (_, name) in enumerate(able[: len(able) * percent // 100], 1):
        result[name][3] = rank
    return {name: tuple(values) for name, values in result.items()}


def test_resampling_equals_plain_python(spark):
    rows, documents = numbered(spark, made_up_texts(11))
    target = [None, "", "Lara1 lasun2, lavel3; réDra4 " * 9]
    aims = spark.createDataFrame([(text,) for text in target], "text string")
    for longest, percent in ((1, 10), (3, 50)):
        found = draw_highest(score_documents(documents.withColumn("rank", documents["source"]), aims, longest), percent)
        assert found.columns[:3] == ["doc_id", "text", "source"]
        got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()}
        assert got == drawn_in_plain_python(rows, target, longest, percent)
    assert draw_highest(score_documents(documents.limit(0), aims)).collect() == []
    assert draw_highest(score_documents(documents, aims.limit(0))).count() == len(rows)


def test_rows_are_numbered_without_gaps(spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 as value").repartition(9)
    found = number_rows(rows, "place", "value", "id").collect()
    assert {r.place: r.id for r in found} == dict(enumerate(sorted(range(1000), key=lambda i: (i % 7, i)), 1))
