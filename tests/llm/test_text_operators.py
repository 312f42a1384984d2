"""Token counts, packing, passages, secrets, personal data and near duplicates against plain Python versions."""

from __future__ import annotations

import os
import random
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relevo.llm import decontamination, near_duplicates, packing, personal_data, quality, secret_scan, token_counts
from relevo.session import limit_text_batches

SCHEMA = "doc_id long, text string, n_tokens string"
# Made-up texts: null, empty, white space only, control characters, special strings, a very long word, repeats.
ODD = [None, "", "  \n\t ", "a\x1cb  c ", "don't <|endoftext|> stop", "x" * 5000, "Zwei Wörter", "Zwei Wörter", "漢字 ½ 😀 é"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows, with a column whose name clashes with a result's."""
    return spark.createDataFrame([(i, t, "old") for i, t in enumerate(ODD)], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark, odd, data_dir):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    real = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", F.lit("old").alias("n_tokens"))
    for rows in (odd, real):
        for row in token_counts.count_tokens(rows, path, limit=10).collect():
            wanted = len(library.encode(row.text or "", add_special_tokens=False).ids)
            assert (row.n_tokens, row.n_bytes, row.over_limit) == (wanted, len((row.text or "").encode()), wanted > 10)
    assert token_counts.count_tokens(odd.limit(0), path).count() == 0


def test_packing_encodes_like_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), packing.load_encoder(path)
    # Made-up texts with short forms, odd white space, case rules, signs of several scripts and special tokens.
    texts = [
        "", " ", "  a  b ", "The cat's THEY'LL 'S don't.\nNext_line 12345 ½²", "ΑΣΟΣ Σ İI e\u0301 Å", "\x1c\x1f\x85\u200b\xa0x",
        "漢字 한글 😀👍 Привет", "a<|endoftext|>b <|startoftext|> <|EndOfText|>",
    ]
    for text in texts:
        assert encoder.encode(text) == array("I", library.encode(text, add_special_tokens=False).ids).tobytes(), text


def test_packing_splits_every_usual_character_like_the_library():
    path = vocabulary("word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), packing.load_encoder(path)
    for code in [*range(1, 0x530), *range(0x2000, 0x2028)]:
        text = f"A{chr(code)}b'S {chr(code)}{chr(code)}9"
        assert encoder.encode(text) == array("I", library.encode(text, add_special_tokens=False).ids).tobytes(), code


def test_a_perfect_packing_is_kept_without_packing_again(monkeypatch):
    perfect = [[0, 1], [2, 3], [4, 5]]
    monkeypatch.setattr(packing, "best_fit", None)
    assert packing.evolve([3, 5, 4, 4, 1, 7], 8, [perfect], seed=1) == perfect


def test_long_texts_reach_python_in_small_batches(spark):
    session = spark.newSession()
    limit_text_batches(session)
    texts = session.range(0, 200, 1, 1).select(F.repeat(F.lit("made up "), 10_000).alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"]) for b in batches), "size long")
    assert max(row["size"] for row in sizes.collect()) < 5_000_000
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "9m")
    limit_text_batches(session)
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "9m"


def test_packing_places_every_token_once(spark, odd):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(packing.cut_documents(odd, path, capacity=64, end_id=1), capacity=64).collect()
    for number, text in enumerate(ODD):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((p for p in pieces if p.doc_id == number), key=lambda p: p.piece)
        parts = [ids[at : at + 64] for at in range(0, len(ids), 64)]
        assert [(p.start, p.length, p.ids_crc32) for p in own] == [
            (64 * n, len(part), zlib.crc32(array("I", part).tobytes())) for n, part in enumerate(parts)
        ]
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for piece in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 64
    assert packing.pack(packing.cut_documents(odd.limit(0), path, 64, 1), 64).count() == 0


def test_crossover_keeps_every_piece():
    dice = random.Random(1)
    lengths = [dice.randint(1, 60) for _ in range(200)]
    first = packing.best_fit([], list(range(200)), lengths, 100)
    second = packing.best_fit(packing.best_fit([], list(range(0, 200, 3)), lengths, 100), [i for i in range(200) if i % 3], lengths, 100)
    child = packing.cross(first, second, lengths, 100, dice)
    assert sorted(i for group in child for i in group) == list(range(200))
    assert all(sum(lengths[i] for i in group) <= 100 for group in child)


def test_passages_equal_a_plain_search():
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    dice = random.Random(3)
    for _ in range(500):
        items = [(str(i), " ".join(dice.choices(["a", "B", "c9", "é"], k=dice.randint(0, 6)))) for i in range(3)]
        text = "-".join(dice.choices(["a", "B", "c9", "é", "d"], k=dice.randint(0, 25)))
        found = decontamination.PassageFinder(items, 3).find(text)
        words, hit, names = word.findall(text.lower()), set(), set()
        for name, content in items:
            parts = word.findall(content.lower())
            for start in range(max(1, len(parts) - 2) if parts else 0):
                window = parts[start : start + 3]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(name)
        assert (found["n_words"], found["n_hit"], found["items"]) == (len(words), len(hit), sorted(names))
        first = decontamination.PassageFinder(items[:1], 3).find(text)
        assert decontamination.PassageFinder(items[1:], 3).find(text, first) == found


def test_passages_in_odd_documents(spark, odd):
    benchmark = spark.createDataFrame([(1, "zwei wörter"), (2, None), (3, "...")], "item_id long, text string")
    found = {r.doc_id: r.found for r in decontamination.find_passages(odd, benchmark).collect()}
    assert [i for i, f in found.items() if f.n_hit] == [6, 7]
    assert found[6].spans[0].asDict() == {"start": 0, "end": 11}
    assert all(r.found.n_hit == 0 for r in decontamination.find_passages(odd, benchmark.limit(0)).collect())


def test_a_benchmark_searched_in_parts(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", F.lit("clash").alias("found"))
    benchmark = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    whole, parts = (
        {r.doc_id: r.found for r in decontamination.find_passages(documents, benchmark, max_items=most).collect()} for most in (10**6, benchmark.count() // 3)
    )
    assert parts == whole and any(found.n_hit for found in whole.values())


def test_random_strings_are_secrets_and_names_are_not(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    # Made-up credentials and an ordinary identifier.
    extra = [(-1, 'x password="hunter2hunter2" y'), (-2, "id f3K9xQ27LmZp04VbTw81RyNc end"), (-3, "the_quick_brown_fox_jumps_2"), (-4, None)]
    extra += [(-6, "key QzXvKpLmTwRbHjNcGdYf end"), (-7, "international responsibilities"), (-8, "=" * 80 + " " + "-=" * 40)]
    rows = secret_scan.find_secrets(documents.union(spark.createDataFrame(extra, documents.schema))).where("doc_id < 0")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in rows.collect()}
    assert found == {-1: [("assign", 2, 26)], -2: [("random", 3, 27)], -3: [], -4: [], -6: [("random", 4, 24)], -7: [], -8: []}


def test_assigned_values_tell_short_random_strings(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text")
    # A made-up key of 16 characters after a sign of two bytes.
    extra = spark.createDataFrame([(-1, "é key Zq7Xv2Kp9LmT4wRb end")], documents.schema)
    found = secret_scan.find_secrets(documents.union(extra)).where("doc_id < 0").first().secrets
    assert [(s.kind, s.start, s.end) for s in found] == [("random", 6, 22)]


def test_assigned_values_are_samples_of_secrets():
    # Made-up credentials; the second is also a hexadecimal one and counts once.
    text = "token=Zq7Xv2Kp9LmT4wRb secret: 0123456789abcdef0123 password=short"
    assert secret_scan.secret_values(text) == ["Zq7Xv2Kp9LmT4wRb", "0123456789abcdef0123"]


def test_personal_data_positions(spark):
    # Made-up personal data between characters outside the basic plane.
    text = "😀 a.b@c.de, 1.2.3.400 1.2.3.40, 4111 1111 1111 1111 +1 (212) 555-0100"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    spans = {r.doc_id: r.s for r in rows.select("doc_id", personal_data.spans_text(personal_data.known_spans(F.coalesce("text", F.lit("")))).alias("s")).collect()}
    places = [("email", "a.b@c.de"), ("ip", "1.2.3.40,"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]
    wanted = [(text.index(v) if k != "ip" else text.index(" " + v) + 1, k, len(v.strip(","))) for k, v in places]
    assert spans == {1: ",".join(f"{k}:{at}:{at + n}" for at, k, n in wanted), 2: "", 3: ""}


def test_common_national_numbers_are_likely_personal(spark):
    # Made-up phone numbers, order numbers and dates; the national form is more frequent than any other.
    texts = [f"Ring ({200 + i}) 555-{1000 + i} soon" for i in range(300)]
    texts += [f"order {10**9 + 7919 * i} of 2024-{i % 12 + 1:02}-{i % 28 + 1:02}" for i in range(200)]
    texts += [f"write to a{i}@b.example or +1 (212) 555-{1000 + i}" for i in range(50)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(rows).select("doc_id", personal_data.spans_text(F.col("personal")).alias("s"))
    spans = {r.doc_id: r.s for r in found.collect()}
    assert all(spans[i] == "likely:5:19" for i in range(300))
    assert not any(spans[i] for i in range(300, 500))


def test_the_judge_learns_from_every_text(spark, monkeypatch):
    # Made-up order numbers; the first text is there twice and counts once.
    texts = [(f"order 2024/{at}",) for at in [0, *range(5200)]]
    written = []

    def keep(rows, name):
        written.append(rows.localCheckpoint())
        return written[-1]

    monkeypatch.setattr(personal_data, "materialize", keep)
    assert personal_data.train_judge(spark.createDataFrame(texts, "text string")) is not None
    whole = written[0].where("not made").agg(F.sum("times")).first()[0]
    each = personal_data.proposals(F.col("text"))
    assert whole == spark.createDataFrame(texts[1:], "text string").agg(F.sum(F.size(each))).first()[0] >= 5200


@pytest.mark.parametrize("largest", [4000, 8])
def test_near_duplicates_equal_all_pairs(spark, odd, largest, monkeypatch):
    monkeypatch.setattr(near_duplicates, "HUBS", 1)
    dice = random.Random(5)
    texts = list(ODD)
    for _ in range(12):
        original = [f"w{dice.randrange(10**6)}" for _ in range(120)]
        for _ in range(dice.choice([1, 2, 12])):
            copy = list(original)
            for _ in range(dice.randrange(4)):
                copy[dice.randrange(120)] = f"e{dice.randrange(10**6)}"
            texts.append(" ".join(copy))
    # A long chain: each text is similar to its neighbours only.
    chain = [f"c{i}" for i in range(600)]
    texts += [" ".join(chain[at : at + 200]) for at in range(0, 400, 10)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(near_duplicates.shingle_set(t, 3).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(rows, 3, 85, largest=largest).collect()}
    assert found == dict(enumerate(group))
    assert near_duplicates.group_near_duplicates(rows.limit(0)).count() == 0


def test_sketches_estimate_similarity():
    one = np.arange(1000, dtype=np.uint64)
    other = np.arange(200, 1200, dtype=np.uint64)
    same = (near_duplicates.sketch(near_duplicates.mix(one, 1)) == near_duplicates.sketch(near_duplicates.mix(other, 1))).mean()
    assert abs(same - 800 / 1200) < 0.15
    assert len(near_duplicates.sketch(one[:1])) == near_duplicates.BINS


def test_few_ratings_tell_toxic_words():
    dice = random.Random(7)
    plain = [f"{a}{b}" for a in ("stone", "river", "cloud", "table", "green") for b in ("", "s", "like", "ward")]
    # Made-up texts of very different lengths: the toxic ones hold one word that no other has, the poor ones many signs.
    texts = [dice.choices(plain, k=dice.choice([20, 60, 400])) for _ in range(120)]
    grades = [{0: 1, 5: 0, 7: 0}.get(number % 12, 2) for number in range(120)]
    added = [[["%$#@"] * len(words), ["vilest"], []][grade] for words, grade in zip(texts, grades)]
    rows = [quality.features_of(" ".join(words + more)) for words, more in zip(texts, added)]
    model = quality.GradeModel(rows[:60], np.array(grades[:60]), 3)
    assert [model.chances(row)[-1] >= 0.35 for row in rows[60:]] == [grade == 2 for grade in grades[60:]]


def test_grades_on_held_out_documents(spark, odd, data_dir):
    base = f"{data_dir}/sf0.1"
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    ratings = quality.rated_quality(spark.read.parquet(f"{base}/labels.parquet")).cache()
    model = quality.fit_grades(documents, ratings.where("doc_id % 2 = 0"), 3)
    graded = quality.grade_documents(documents, model).join(ratings.where("doc_id % 2 = 1"), "doc_id")
    shares = {r.grade: r.share for r in graded.groupBy("grade").agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert shares[2] > 0.98 and shares[0] < 0.1 and shares[1] < 0.25
    assert quality.grade_documents(odd, model).count() == len(ODD)


def test_without_ratings_no_document_is_rejected(spark, odd):
    ratings = spark.createDataFrame([(1, None), (-5, 2)], "doc_id long, grade int")
    for unusable in (ratings.limit(0), ratings.where("grade is null"), ratings.where("doc_id < 0")):
        untrained = quality.fit_grades(odd, unusable, 3)
        assert quality.grade_documents(odd, untrained).where("accepted").count() == len(ODD)
        assert quality.grade_documents(odd.limit(0), untrained).count() == 0
