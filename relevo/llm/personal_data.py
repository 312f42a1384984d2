"""Finds personal data in texts, with Spark's own functions only.

E-mail addresses, IP addresses, card numbers and phone numbers in their usual
forms are always reported. Two generous generators propose further spans, such
as phone numbers without a country code. Boosted trees judge each proposal by its
format and by the words before it, and a threshold with few errors among held-out
proposals selects those to report. The trees are applied as plain column expressions, so
documents are neither shuffled nor handed to Python.
"""

from __future__ import annotations

import random
import re
from functools import reduce
from operator import add

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.session import materialize

KINDS = ("email", "ip", "card", "phone", "likely")
# Possessive repeats and starts at the edge of a run keep the search linear on very long runs of characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# Proposals: words with a digit or @ and the numbers after them; and long numbers with separators.
WORDS = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[0-9(]\S*+)*+"
NUMBERS = r"(?<![0-9])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"
# Numbers without a country code, d for any digit. The trees learn them from made-up examples.
NATIONAL = (
    "(ddd) ddd-dddd", "ddd-ddd-dddd", "ddd.ddd.dddd", "ddd ddd dddd", "0dd dddd dddd", "0ddd ddddddd", "(0ddd) dddddd", "0d dd dd dd dd", "ddd-dd-dddd",
)
IS_NATIONAL = "(?<![0-9])(?:" + "|".join(re.escape(layout).replace("d", "[0-9]") for layout in NATIONAL) + ")(?![0-9])"
CUES = r"(?i)(?:call|tel|phone|mobile|fax|mail|contact|card|account|iban|passport|ssn)\W*$"

SPAN = "struct<start:bigint,kind:int,end:bigint,value:string>"
# The made-up numbers weigh as if one set of them came with so many proposals, so that large tables don't drown them.
PROPOSALS_PER_SET = 12_000


def matches(text: Column, pattern: str, kind: int, needs: Column) -> Column:
    """All matches of a pattern as (start, kind, end, value), in code points; none where `needs` is false.

    Positions are sums of the lengths of the matches and of the texts between
    them, which the same pattern cuts out.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.zip_with(values, F.slice(between, 1, F.size(values)), lambda v, b: F.struct(v.alias("v"), F.length(b).alias("b")))
    nothing = F.array().cast(f"array<{SPAN}>")

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["b"]
        end = start + F.length(pair["v"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["v"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    start = F.struct(F.lit(0).cast("long").alias("at"), nothing.alias("found"))
    return F.when(needs, F.aggregate(pairs, start, place, lambda state: state["found"])).otherwise(nothing)


def plain_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def known_spans(text: Column) -> Column:
    """Spans in the usual forms; matches that fail their kind's check are dropped."""
    digit = text.rlike("[0-9]")

    def length_between(value: Column, least: int, most: int) -> Column:
        return F.length(plain_digits(value)).between(least, most)

    emails = matches(text, EMAIL, 0, F.contains(text, F.lit("@")))
    ips = F.filter(matches(text, IP, 1, digit), lambda s: s["value"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"))
    cards = matches(text, CARD, 2, digit)
    cards = F.filter(cards, lambda s: length_between(s["value"], 12, 19))
    cards = F.filter(cards, lambda s: F.call_function("luhn_check", plain_digits(s["value"])))
    phones = F.filter(matches(text, PHONE, 3, digit & F.contains(text, F.lit("+"))), lambda s: length_between(s["value"], 9, 15))
    return F.array_sort(F.concat(emails, ips, cards, phones))


def proposals(text: Column) -> Column:
    """Spans that could be personal data, overlapping ones included, without closing punctuation."""
    found = F.concat(matches(text, WORDS, 4, text.rlike("[0-9@]")), matches(text, NUMBERS, 4, text.rlike("[0-9]")))

    def trim(span: Column) -> Column:
        value = F.regexp_replace(span["value"], r"[^A-Za-z0-9)]+$", "")
        return F.struct(span["start"], span["kind"], (span["start"] + F.length(value)).alias("end"), value.alias("value"))

    return F.filter(F.transform(found, trim), lambda s: s["end"] - s["start"] >= 6)


def features_of(text: Column, span: Column) -> dict[str, Column]:
    """Format and context of a proposal."""
    value = span["value"]

    def number(kept: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{kept}]", "")).cast("double")

    before = F.substring(text, F.greatest(span["start"] - 15, F.lit(1)).cast("int"), F.least(span["start"], F.lit(16)).cast("int"))
    return {
        "length": F.length(value).cast("double"),
        "digits": number("0-9"),
        "letters": number("A-Za-z"),
        "dots": number("."),
        "separators": number(r"\x20()-"),
        "ats": number("@"),
        "others": number("""=:_/"'"""),
        "opens": value.rlike(r"^[+(]").cast("double"),
        "cue": before.rlike(CUES).cast("double"),
    }


def tree_score(lines: list[str], features: dict[str, Column]) -> Column:
    """One tree's prediction as an expression, from the lines of the description that Spark gives of it."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    number, limit = re.search(r"feature (\d+) <= ([-\d.Ee]+)", line).groups()
    below = tree_score(lines, features)
    lines.pop(0)  # Else
    return F.when(list(features.values())[int(number)] <= float(limit), below).otherwise(tree_score(lines, features))


class ProposalJudge:
    """Boosted trees over proposals, and the least score that a proposal needs."""

    def __init__(self, trees: list[tuple[float, list[str]]], least: float = 0.0):
        self.trees, self.least = trees, least

    def score(self, features: dict[str, Column]) -> Column:
        return reduce(add, (weight * tree_score(list(lines), features) for weight, lines in self.trees))


def national_examples(each: int = 60) -> list[str]:
    """Made-up texts that end with a national number, with and without a word that announces it."""
    dice = random.Random(11)
    numbers = [re.sub("d", lambda _: str(dice.randrange(10)), layout) for layout in NATIONAL for _ in range(each)]
    return [dice.choice(["", "and ", "is at ", "Call ", "phone: "]) + number for number in numbers]


def least_score(scores: list[tuple[float, float, float]], precision: float) -> float:
    """The lowest limit above which at least `precision` of the examples are personal data; scores are (score, personal, all)."""
    least, personal, total = float("inf"), 0.0, 0.0
    scores = sorted(scores, reverse=True)
    for (score, right, number), (below, *_) in zip(scores, [*scores[1:], (float("-inf"),)]):
        personal, total = personal + right, total + number
        if personal >= precision * total:
            least = (score + below) / 2
    return max(0.0, least)


def train_judge(documents: DataFrame, text: str = "text", precision: float = 0.95) -> ProposalJudge | None:
    """Fits the judge on the proposals of all different texts with digits.

    Proposals with equal features are counted and weigh as often as they occur, so
    what is trained on stays small.

    Proposals that hold a span in a usual form and made-up national numbers are
    examples of personal data. All others are counterexamples, except those with
    a national number: they may be personal, so they teach nothing. The trees see
    neither check sums nor value ranges, so they learn what such data look like.
    Half of the proposals set the threshold: of those outside the usual forms,
    `precision` of the ones above it are personal. Without counterexamples there
    is no judge.
    """
    texts = documents.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9]"))
    texts = texts.select("text", F.xxhash64("text").alias("source"), known_spans(F.col("text")).alias("known"))
    each = texts.select("text", "source", "known", F.posexplode(proposals(F.col("text"))).alias("place", "span"))
    personal = F.exists("known", lambda s: overlap(s, F.col("span"))).cast("double").alias("personal")
    each = each.select("text", "source", "place", "span", personal, F.lit(False).alias("made"))
    each = each.where((F.col("personal") == 1) | ~F.col("span.value").rlike(IS_NATIONAL))
    made = documents.sparkSession.range(1).select(F.explode(F.lit(national_examples())).alias("text"))
    made = made.select("text", F.xxhash64("text").alias("source"), F.posexplode(proposals(F.col("text"))).alias("place", "span"),
                       F.lit(1.0).alias("personal"), F.lit(True).alias("made"))
    features = features_of(F.col("text"), F.col("span"))
    held_out = (F.pmod(F.xxhash64("span.value"), F.lit(2)) == 1).alias("held_out")
    rated = each.union(made).select("personal", "made", held_out, "source", "place", *[c.alias(name) for name, c in features.items()])
    # A text that is repeated counts once.
    counted = rated.groupBy("personal", "made", "held_out", *features).agg(F.count_distinct("source", "place").alias("times"))
    rated = materialize(counted, "proposals")
    found = rated.where("not made").agg(F.sum("times")).first()[0] or 0
    times = F.when(F.col("made"), F.col("times") * max(1.0, found / PROPOSALS_PER_SET)).otherwise(F.col("times"))
    rated = rated.withColumn("times", times)
    if rated.where("not held_out").agg(F.count_distinct("personal")).first()[0] < 2:
        return None
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(rated.where("not held_out"))
    model = GBTClassifier(labelCol="personal", weightCol="times", maxIter=12, maxDepth=3, stepSize=0.3, seed=5).fit(assembled)
    trees = [(weight, tree.toDebugString.splitlines()[1:]) for weight, tree in zip(model.treeWeights, model.trees)]
    judge = ProposalJudge(trees)
    score = judge.score({name: F.col(name) for name in features})
    outside = rated.where("held_out and (made or personal = 0)").groupBy(score.alias("score"))
    judge.least = least_score([tuple(r) for r in outside.agg(F.sum(F.col("personal") * F.col("times")), F.sum("times")).collect()], precision)
    return judge


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds `personal`, an array of (start, kind, end, value) in code points, to every document.

    `kind` is a position in KINDS. Spans of the first four kinds are always
    kept. A likely span overlaps none of them, and no likely span with a higher
    score. Null and empty texts have none, repeated rows are searched each, and
    a column named `personal` is replaced.
    """
    judge = train_judge(documents, text)
    content = F.coalesce(F.col(text), F.lit(""))
    found = documents.withColumn("personal", known_spans(content))
    if judge is None:
        return found

    def scored(span: Column) -> Column:
        return F.struct(span.alias("span"), judge.score(features_of(content, span)).alias("score"))

    def beaten(one: Column, other: Column) -> Column:
        better = (other["score"] > one["score"]) | (
            (other["score"] == one["score"]) & (F.struct(other["span"]["start"], -other["span"]["end"]) < F.struct(one["span"]["start"], -one["span"]["end"]))
        )
        return better & overlap(one["span"], other["span"])

    free = F.filter(proposals(content), lambda p: ~F.exists("personal", lambda s: overlap(s, p)))
    likely = F.filter(F.transform(F.array_distinct(free), scored), lambda s: s["score"] > judge.least)
    # Found before the overlaps are settled, so that each proposal is judged once.
    found = found.withColumn("_likely", F.when(content.rlike("[0-9@]"), likely))
    best = F.filter("_likely", lambda s: ~F.exists("_likely", lambda o: beaten(s, o)))
    both = F.concat("personal", F.coalesce(F.transform(best, lambda s: s["span"]), F.array().cast(f"array<{SPAN}>")))
    return found.withColumn("personal", F.array_sort(both)).drop("_likely")


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the number of personal data of each usual form, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))

    def number(kind: int) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    known = F.filter("personal", lambda s: s["kind"] < 4)
    return found.select(
        "doc_id",
        *map(number, range(4)),
        F.sha2(spans_text(known), 256).alias("base_sha256"),
        spans_text(F.col("personal")).alias("spans"),
    )
