"""Extracts the main text of web pages with a linear-chain conditional random field.

A page becomes a sequence of text blocks, the leaves of its element tree. The
field labels each block as article text or not, from its ancestors' tags and
names, its text, and the labels of its neighbours; Viterbi decoding finds the
best labelling of the whole page. It is trained on pages that mark their
article, and on variants of them with further page furniture.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm.sampling import sample_by_hash

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time u var wbr".split())
HIDDEN = set("script style head title template noscript svg iframe object select textarea button".split())
# All that can stand in a head; anything else ends a head that is still open.
HEAD = set("base link meta noscript script style template title".split())
# Words in tags, classes and ids that tell page furniture from articles.
FURNITURE = set(
    "nav navbar menu breadcrumb breadcrumbs header masthead footer sidebar aside notice cookie cookies consent banner ad ads "
    "advert adverts advertisement sponsor sponsored promo form comment comments reply replies discussion related share "
    "social subscribe newsletter popup modal widget copyright".split()
)
ARTICLE = set("article main content post entry story text body".split())
# Furniture by its text, however much of the page it takes.
REMARKS = set("comment comments reply replies discussion".split())
NAME_PART = re.compile(r"[a-z]+")


class BlockParser(HTMLParser):
    """Collects (text, ancestors, linked characters); ancestors are (tag, words of class and id, number) from the outside in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, frozenset, int]] = []
        self.elements = 0
        self.blocks: list[tuple[str, tuple, int]] = []
        self.parts: list[str] = []
        self.around: tuple = ()
        self.linked = self.hidden = self.links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.around, self.linked))
        self.parts, self.linked = [], 0

    def leave_head(self) -> None:
        if self.stack and self.stack[-1][0] == "head":
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD:
            self.leave_head()
        if tag not in INLINE:
            self.flush()
        if tag in VOID:
            return
        words = frozenset(w for k, v in attrs if k in ("class", "id", "role") and v for w in NAME_PART.findall(v.lower()))
        self.elements += 1
        self.stack.append((tag, words, self.elements))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.flush()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if any(tag == name for name, *_ in self.stack):
            while self.stack:
                name, *_ = self.stack.pop()
                self.hidden -= name in HIDDEN
                self.links -= name == "a"
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.leave_head()
        if self.hidden:
            return
        if not self.parts:
            self.around = tuple(self.stack)
        self.parts.append(data)
        if self.links:
            self.linked += len(data)


Block = tuple[str, tuple, int]


def blocks_of(html: str | None) -> list[Block]:
    """The page's blocks, with ancestors as (tag, words of class and id).

    What surrounds nearly all text is no furniture, even if a class such as
    "header-fixed" or "has-sidebar" sounds like it, so such words are left out there.
    """
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    held = Counter()
    for text, around, _ in parser.blocks:
        for *_, number in around:
            held[number] += len(text)
    most = 0.9 * sum(len(text) for text, *_ in parser.blocks)
    layout = FURNITURE - REMARKS

    def ancestors(around: tuple) -> tuple:
        return tuple((tag, words - layout if held[number] > most else words) for tag, words, number in around)

    return [(text, ancestors(around), linked) for text, around, linked in parser.blocks]


def kind_of(tag: str, words: frozenset) -> str:
    """furniture, article or plain, by the tag and then by class and id."""
    names = {tag} | words
    if tag != "body" and names & FURNITURE:
        return "furniture"
    return "article" if tag != "body" and names & ARTICLE else "plain"


def kinds_around(block: Block) -> list[str]:
    """The kinds of the elements around a block that say something about it, from the outside in."""
    return [kind for kind in (kind_of(*element) for element in block[1]) if kind != "plain"] or ["plain"]


def features_of(blocks: list[Block]) -> list[list[str]]:
    """The features of each block of a page. Where no element marks an article, the text itself has to tell."""
    kinds = [kinds_around(block) for block in blocks]
    marked = any(kind[-1] == "article" for kind in kinds)
    every = []
    for (text, around, linked), kind in zip(blocks, kinds):
        words = text.count(" ") + 1
        own = [
            "words " + ("few" if words < 6 else "some" if words < 25 else "many"),
            "linked" if 2 * linked > len(text) else "unlinked",
            "sentence" if text[-1] in ".!?\"»" else "fragment",
        ]
        found = ["always", "inner " + kind[-1], "outer " + kind[0], *own]
        if not marked:
            found += ["unmarked " + name for name in (kind[-1], *own)]
        every.append(found + ["under " + tag for tag in {tag for tag, _ in around if tag not in INLINE}])
    return every


class ChainField:
    """Two labels, 1 for article text; scores for features of label 1, for pairs of labels and for the first."""

    def __init__(self, pages: list[tuple[list[list[str]], list[int]]], rounds: int = 120, shrink: float = 1e-3):
        names = sorted({name for features, _ in pages for block in features for name in block})
        at = {name: number for number, name in enumerate(names)}
        longest = max((len(labels) for _, labels in pages), default=0)
        inputs = np.zeros((len(pages), longest, len(names)))
        labels = np.zeros((len(pages), longest), int)
        present = np.zeros((len(pages), longest), bool)
        for page, (features, truth) in enumerate(pages):
            labels[page, : len(truth)], present[page, : len(truth)] = truth, True
            for block, found in enumerate(features):
                inputs[page, block, [at[name] for name in found]] = 1
        flat = inputs.reshape(len(pages) * longest, len(names))
        weights, pairs = np.zeros(len(names)), np.zeros((2, 2))
        slopes = [np.zeros_like(weights), np.zeros_like(pairs)]
        both = (present[:, 1:] & present[:, :-1])[..., None, None]
        seen_pairs = np.zeros((2, 2))
        if longest:
            np.add.at(seen_pairs, (labels[:, :-1][both[..., 0, 0]], labels[:, 1:][both[..., 0, 0]]), 1)
        for _ in range(rounds if longest else 0):
            chance, expected = self.marginals(inputs @ weights, pairs, present, both)
            steps = [
                ((labels - chance) * present).ravel() @ flat / present.sum() - shrink * weights,
                (seen_pairs - expected) / present.sum() - shrink * pairs,
            ]
            for value, slope, step in zip((weights, pairs), slopes, steps):
                slope += step**2
                value += 0.5 * step / np.sqrt(slope + 1e-12)
        self.weights = dict(zip(names, weights.tolist()))
        self.pairs = pairs.tolist()

    @staticmethod
    def marginals(scores: np.ndarray, pairs: np.ndarray, present: np.ndarray, both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of label 1 for every block, and expected counts of label pairs, by the forward-backward method."""
        own = np.stack([np.zeros_like(scores), scores], axis=-1)
        forward, backward = own.copy(), np.zeros_like(own)
        for at in range(1, own.shape[1]):
            joint = forward[:, at - 1, :, None] + pairs
            forward[:, at] += np.logaddexp(joint[:, 0], joint[:, 1])
        for at in range(own.shape[1] - 2, -1, -1):
            joint = pairs + (own[:, at + 1] + backward[:, at + 1])[:, None, :]
            backward[:, at] = np.where(present[:, at + 1, None], np.logaddexp(joint[..., 0], joint[..., 1]), 0)
        total = forward + backward
        chance = 1 / (1 + np.exp(total[..., 0] - total[..., 1]))
        joint = forward[:, :-1, :, None] + pairs + (own + backward)[:, 1:, None, :]
        joint = np.exp(joint - np.logaddexp.reduce(joint, axis=(2, 3), keepdims=True)) * both
        return chance, joint.sum(axis=(0, 1))

    def decode(self, features: list[list[str]]) -> list[int]:
        """The most likely labels of a page's blocks."""
        if not features:
            return []
        no, yes, back = 0.0, 0.0, []
        for number, found in enumerate(features):
            own = sum(self.weights.get(name, 0.0) for name in found)
            if number:
                (a, b), (c, d) = self.pairs
                back.append((int(yes + c > no + a), int(yes + d > no + b)))
                no, yes = max(no + a, yes + c), max(no + b, yes + d)
            yes += own
        labels = [int(yes > no)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def marked_label(block: Block) -> int:
    """1 for text in an element that marks an article, unless page furniture is nested in it."""
    return int(kinds_around(block)[-1] == "article")


def variant(texts: list[str], dice: random.Random, marked: bool) -> tuple[str, list[int]]:
    """The texts as an article in a page of another make, and the label of each of its blocks.

    There is furniture before, inside and after the article. With `marked`, an
    element names the article. Otherwise it lies in plain elements, as do some
    links, and an element around the page has a class that sounds like furniture.
    """
    frame = dice.choice(["main", 'div class="post-content"', 'section id="article"', 'div id="content"', "article"]) if marked else "div"

    def furniture() -> tuple[str, int]:
        name = dice.choice(sorted(FURNITURE))
        tag = name if name in ("nav", "header", "footer", "aside", "form") else f'div class="{name}"'
        text = escape(" ".join(dice.choice(texts).split()[: dice.choice([4, 12, 60])]))
        if not marked and dice.random() < 0.4:
            return f"<div><a>{escape(' '.join(dice.choice(texts).split()[:3]))}</a></div>", 0
        return f"<{tag}><p>{text}</p></{tag.split()[0]}>", 0

    inside = [(f"<p>{escape(text)}</p>", 1) for text in texts]
    for _ in range(dice.randrange(3)):
        inside.insert(dice.randrange(len(inside) + 1), furniture())
    before, after = ([furniture(), furniture()] for _ in range(2))
    html = ["".join(piece for piece, _ in part) for part in (before, inside, after)]
    around = "" if marked else f' class="page {dice.choice(sorted(FURNITURE - REMARKS))}-fixed"'
    page = f"<body><div{around}>{html[0]}<{frame}>{html[1]}</{frame.split()[0]}>{html[2]}</div></body>"
    return page, [label for _, label in before + inside + after]


def train_field(pages: list[str], longest: int = 200) -> ChainField:
    """Fits the field to pages that mark their article and to two variants of each, one of which doesn't mark it.

    Of a page with over `longest` blocks the first ones are used for training.
    """
    dice = random.Random(7)
    labelled = []
    for html in pages:
        blocks = blocks_of(html)[:longest]
        labels = [marked_label(block) for block in blocks]
        if not any(labels):
            continue
        labelled.append((features_of(blocks), labels))
        texts = [text for (text, *_), label in zip(blocks, labels) if label]
        for marked in (True, False):
            page, labels = variant(texts, dice, marked)
            labelled.append((features_of(blocks_of(page))[:longest], labels[:longest]))
    return ChainField(labelled)


def extract_text(pages: DataFrame, html: str = "html", key: str = "page_id", training_pages: int = 300) -> DataFrame:
    """Replaces the column `html` by `text`, the article's text.

    Inside a block white space becomes one space, and blocks are joined by one
    space. A null or empty page, or one without article text, gives an empty
    text. Repeated rows are read each. The field is trained on at most
    `training_pages` pages, those with the smallest hashes of their keys; if none of
    them marks an article, nothing counts as article text.
    """
    sample = sample_by_hash(pages.where(F.length(html) > 0), html, key, training_pages)
    field = train_field(sorted(row[0] for row in sample.collect()))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value in batch.column(batch.num_columns - 1):
                blocks = blocks_of(value.as_py())
                labels = field.decode(features_of(blocks))
                texts.append(" ".join(block[0] for block, label in zip(blocks, labels) if label))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=batch.schema.names)

    rows = pages.select(*[c for c in pages.columns if c not in (html, "text")], F.col(html).alias("text"))
    return rows.mapInArrow(extract, rows.schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
