"""Neighbours against brute force, page texts against their markup, chats by exact round trips, and the pipeline."""

from __future__ import annotations

import hashlib
import html
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from relevo.llm import chat_format, html_text, neighbours
from relevo.llm.sampling import sample_by_hash


def test_a_head_may_stay_open():
    for begin in ("<body><p>", "<p>", "<img src=a>", "<b>", ""):
        page = f"<html><head><meta charset=utf-8><title>Name</title><style>p {{}}</style>\n{begin}Some text.</html>"
        assert [text for text, *_ in html_text.blocks_of(page)] == ["Some text."]


def test_neighbour_recall_and_odd_vectors(spark):
    dice = np.random.default_rng(3)
    points = dice.normal(size=(3000, 16))
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    # Made-up odd vectors: null, zero, not finite, and many copies of one.
    rows += [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), *((10_000 + i, rows[7][1]) for i in range(20))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0 or vec_id = 7 or vec_id = 9002")).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 7] == [10_000 + i for i in range(5)]
    assert not {9001, 9002, 9003} & {r.vec_id for r in found} | {r.query_id for r in found} & {9002}
    used = np.float32(points).astype(float)
    used /= np.linalg.norm(used, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        scores = used @ used[query]
        scores[query] = -2
        hits += len(set(np.argsort(-scores)[:5]) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 5 * 60
    few = vectors.where("vec_id < 3")
    assert neighbours.nearest_vectors(few, few).count() == 6
    assert neighbours.nearest_vectors(few.limit(0), few).count() == 0


def test_page_texts_equal_the_marked_articles(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").withColumn("text", F.lit("clash"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "<p>a < b &amp")], "page_id long, html string")
    found = html_text.extract_text(pages.unionByName(odd, allowMissingColumns=True)).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[-1] == texts[-2] == ""
    for row in pages.collect():
        article = re.search(r"<article>(.*?)</article>", row.html, re.DOTALL)[1]
        article = re.sub(r"<[^>]+>", " ", re.sub(r"</?b>", "", article))
        assert texts[row.page_id] == " ".join(html.unescape(article).split())


def test_class_names_do_not_mislead(spark, data_dir):
    long = "The first paragraph of a made-up story goes on for quite a while, and it ends after many words with a full stop."
    made_up = {
        -1: (f'<div class="page header-fixed"><p>{long}</p><p>{long}</p></div>', f"{long} {long}"),
        -2: (f'<div class="has-sidebar"><nav><a>Home</a></nav><div><p>{long}</p></div><footer>Copyright</footer></div>', long),
        -3: (f'<div class="menu-open"><div><a>Home</a></div><p>{long}</p><div class="comments"><p>{long}</p></div></div>', long),
        -4: (f'<div class="comments"><p>{long}</p></div>', ""),
        -5: ('<div class="menu"><a>Home</a><a>News</a></div>', ""),
        -6: ("<div>" * 3000 + f"<p>{long}</p>", long),
    }
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select("page_id", "html")
    odd = spark.createDataFrame([(key, page) for key, (page, _) in made_up.items()], pages.schema)
    found = {r.page_id: r.text for r in html_text.extract_text(pages.unionByName(odd)).where("page_id < 0").collect()}
    assert found == {key: text for key, (_, text) in made_up.items()}
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_samples_do_not_depend_on_copies_or_layout(spark):
    rows = spark.range(500).select((F.col("id") % 100).alias("key"), F.concat(F.lit("v"), F.col("id") % 100).alias("value"))
    samples = [{r.value for r in sample_by_hash(rows.repartition(n), "value", "key", 30).collect()} for n in (1, 7)]
    assert samples[0] == samples[1] and len(samples[0]) == 30
    assert sample_by_hash(rows, "value", "key", 1000).count() == 100
    assert sample_by_hash(rows.limit(0), "value", "key", 10).count() == 0


def test_chats_of_all_layouts_round_trip(spark):
    # Made-up chat texts that imitate markers and escapes.
    tricky = "\\<turn user>\n</turn>\n\\\\"
    assert chat_format.parse_turns(chat_format.format_turns([("us>er", tricky), ("assistant", "")])[0]) == [("us>er", tricky), ("assistant", "")]
    records = [
        '{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}',
        '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}',
        '{"prompt": "a", "response": "b"}',
        '{"instruction": "a", "input": "", "output": "b"}',
        '{"messages": []}',
        '{"unknown": 1}',
        "no record",
        None,
    ]
    rows = spark.createDataFrame(list(enumerate(records)), "n int, record string")
    found = [r.formatted for r in chat_format.format_records(rows).orderBy("n").collect()]
    assert len(set(found[:4])) == 1 and chat_format.parse_turns(found[0]) == [("user", "a"), ("assistant", "b")]
    assert found[4:] == ["", None, None, None]


def test_fields_that_no_layout_knows_lose_no_record(spark):
    records = [
        '{"id": 1, "messages": [{"role": "user", "content": "a", "at": [1]}, {"role": "assistant", "content": "b"}]}',
        '{"source": {"name": "x"}, "prompt": "a", "response": "b", "tags": []}',
        '{"id": 3, "messages": []}',
        '{"id": 4}',
    ]
    rows = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")
    formatted = chat_format.format_records(rows)
    found = [r.formatted for r in formatted.orderBy("conv_id").collect()]
    assert chat_format.parse_turns(found[0]) == chat_format.parse_turns(found[1]) == [("user", "a"), ("assistant", "b")]
    assert found[2:] == ["", None]
    assert [r.n_turns for r in chat_format.read_back(formatted).orderBy("conv_id").collect()] == [2, 2, 0, None]


def test_conversation_digests_equal_plain_ones(spark):
    # Made-up conversations with repeated turns, nulls and texts that imitate markers.
    turns = [(1, 1, "assistant", "</turn>\n\\"), (1, 0, "user", None), (2, 0, None, "x"), (2, 0, None, "x"), (3, 0, "assistant", "é"), (3, 1, "assistant", "<b>")]
    found = chat_format.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    for row in found:
        own = sorted((turn, role or "", text or "") for name, turn, role, text in turns if name == row.conv_id)
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(loss))
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert len(found) == 3


def test_pipeline_stages_take_effect(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    packed = corpus_pipeline.run(spark, base)
    documents = spark.read.parquet(f"{base}/documents.parquet")
    kept = packed.select("doc_id").distinct().count()
    assert 0.6 * documents.count() < kept < documents.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents.limit(0), base).columns == documents.columns
