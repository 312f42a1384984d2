"""Known forms of personal data and secrets, compared with plain patterns whose matches are checked one by one."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from relevo.llm import personal_data, secret_scan

# Pieces of made-up texts, joined at random so that forms touch, overlap and fail.
PERSONAL = [
    "a.b+c@mail.example.org", "@", "x@y", "@host.", "192.168.0.1", "10.0.0.256", "1.2.3.4.5.6.7.8", ".", "-", " ", "  ", "\n",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "5500005555555559", "0", "7", "42", "+49 (30) 123-4567", "+1", "+", "(", ")", "é", "\U0001f600", "word",
]
SECRETS = [
    "password", "API_KEY", "apikey", "Secret", "token", "ſecret", '"', "'", " ", ":", "=", "== ", "abcdefghijkl", "short", "Zx9/+=._-Q", "AKIA", "AKIAABCDEFGHIJKLMN",
    "AKIA0123456789ABC", "0123456789abcdef", "deadbeef", "f", "G", "\n", "é", "\U0001f600", "word ",
]


def made_up_texts(pieces: list[str], number: int) -> list[str]:
    dice = random.Random(5)
    return ["", *["".join(dice.choices(pieces, k=dice.randint(1, 14))) for _ in range(number)]]


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def personal_by_hand(text: str) -> list[tuple]:
    def digits(match: re.Match) -> str:
        return re.sub("[^0-9]", "", match[0])

    forms = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (form, right) in enumerate(forms) for m in re.finditer(form, text) if right(m))


def secrets_by_hand(text: str) -> list[tuple]:
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in name) for name in ("password", "passwd", "secret", "token", "api_?key"))
    forms = [
        (rf"""({names})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
        (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (form, right) in enumerate(forms) for m in re.finditer(form, text) if right(m))


def test_personal_data_in_known_forms(spark):
    texts = made_up_texts(PERSONAL, 6_000)
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", personal_data.known_spans(F.col("text")).alias("spans")).collect()
    found = {r.text: sorted((s["start"], s["kind"], s["end"]) for s in r.spans) for r in rows}
    assert found == {text: personal_by_hand(text) for text in texts}
    assert {kind for spans in found.values() for _, kind, _ in spans} == {0, 1, 2, 3}


def test_secrets_in_known_forms():
    texts = made_up_texts(SECRETS, 30_000)
    for text in texts:
        assert sorted((start, kind, end) for kind, start, end in secret_scan.known_secrets(text)) == secrets_by_hand(text), text
    assert {kind for text in texts for kind, _, _ in secret_scan.known_secrets(text)} == {0, 1, 2}
