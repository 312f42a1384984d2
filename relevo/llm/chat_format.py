"""Turns chat records of different layouts into one marked-up text with a loss mask.

The layout of a record is recognised by a fingerprint: a hash of those of its
nested field paths that layouts know. Each fingerprint selects a declarative mapping, which says where
the turns, roles and texts are. Formatted turns look like

    <turn user>
    How do I ...</turn>

and every `\\`, `<` and `>` inside a role or text gets a backslash, so no text
can imitate a marker and everything can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that some layouts give to the three canonical roles.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# Layouts: the field paths of a record, and where its turns are. `turns` names a
# list of objects with a role and a text field; `fields` gives single-turn
# layouts as (role, fields joined by an empty line).
LAYOUTS = [
    {"paths": ["messages[].role", "messages[].content"], "turns": ("messages", "role", "content")},
    {"paths": ["conversations[].from", "conversations[].value"], "turns": ("conversations", "from", "value"), "names": ROLE_NAMES},
    {"paths": ["dialog[].speaker", "dialog[].text"], "turns": ("dialog", "speaker", "text"), "names": ROLE_NAMES},
    {"paths": ["instruction", "output"], "fields": [("user", ["instruction"]), ("assistant", ["output"])]},
    {"paths": ["instruction", "input", "output"], "fields": [("user", ["instruction", "input"]), ("assistant", ["output"])]},
    {"paths": ["prompt", "completion"], "fields": [("user", ["prompt"]), ("assistant", ["completion"])]},
    {"paths": ["prompt", "response"], "fields": [("user", ["prompt"]), ("assistant", ["response"])]},
    {"paths": ["question", "answer"], "fields": [("user", ["question"]), ("assistant", ["answer"])]},
    {
        "paths": ["system", "prompt", "response"],
        "fields": [("system", ["system"]), ("user", ["prompt"]), ("assistant", ["response"])],
    },
]
MARKED_TURN = re.compile(r"<turn ([^\\<>]*(?:\\.[^\\<>]*)*)>\n([^\\<>]*(?:\\.[^\\<>]*)*)</turn>\n", re.DOTALL)

Turn = tuple[str, str]


def field_paths(value: object, path: str = "") -> set[str]:
    if isinstance(value, dict):
        return {p for name, inner in value.items() for p in field_paths(inner, f"{path}.{name}" if path else name)}
    if isinstance(value, list):
        return {p for inner in value for p in field_paths(inner, f"{path}[]")} or {f"{path}[]"}
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(set(layout["paths"])): layout for layout in LAYOUTS}
MAPPINGS |= {fingerprint({layout["turns"][0] + "[]"}): layout for layout in LAYOUTS if "turns" in layout}
# The fields that layouts know, those of the most specific layouts first, then those of lists without turns.
KNOWN_FIELDS = sorted((frozenset(layout["paths"]) for layout in LAYOUTS), key=len, reverse=True)
KNOWN_FIELDS += [frozenset({layout["turns"][0] + "[]"}) for layout in LAYOUTS if "turns" in layout]


@lru_cache(maxsize=10_000)
def mapping_of(paths: frozenset[str]) -> dict | None:
    """The mapping for a record with these field paths; fields that its layout does not know, such as an id, don't matter."""
    for fields in KNOWN_FIELDS:
        if fields <= paths:
            return MAPPINGS[fingerprint(paths & fields)]
    return None


def turns_of(record: dict) -> list[Turn] | None:
    """The record's (role, text) turns, or None if no mapping fits its layout."""
    layout = mapping_of(frozenset(field_paths(record)))
    if layout is None:
        return None
    if "fields" in layout:
        joined = [(role, "\n\n".join(str(record[name]) for name in names if record[name])) for role, names in layout["fields"]]
        return [(role, text) for role, text in joined if role != "system" or text]
    turns, role, text = layout["turns"]
    named = [(str(turn.get(role) or ""), str(turn.get(text) or "")) for turn in record[turns] if isinstance(turn, dict)]
    return [(layout.get("names", {}).get(name, name), content) for name, content in named]


def escape(text: str) -> str:
    return re.sub(r"([\\<>])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text and the ranges (start, end) of the assistant's texts in it."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"<turn {escape(role)}>\n", escape(text)
        if role == "assistant":
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</turn>\n"]
        at += len(head) + len(body) + len("</turn>\n")
    return "".join(parts), mask


def parse_turns(formatted: str) -> list[Turn]:
    """Reads the turns back from a marked-up text."""
    turns, at = [], 0
    while at < len(formatted):
        match = MARKED_TURN.match(formatted, at)
        if match is None:
            raise ValueError(f"no turn starts at position {at}")
        turns.append((unescape(match[1]), unescape(match[2])))
        at = match.end()
    return turns


RANGE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
RANGES = "array<struct<start:long,end:long>>"


def format_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Replaces a column of JSON records by `formatted` and `loss_mask`.

    Both are null for a null record, for one that isn't a JSON object and for a
    layout without a mapping. A conversation without turns gives an empty text.
    Null roles and texts count as empty. Repeated rows are formatted each.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, masks = [], []
            for value in batch.column(batch.num_columns - 1):
                try:
                    parsed = json.loads(value.as_py() or "null")
                except ValueError:
                    parsed = None
                turns = turns_of(parsed) if isinstance(parsed, dict) else None
                text, mask = (None, None) if turns is None else format_turns(turns)
                texts.append(text)
                masks.append(None if mask is None else [{"start": a, "end": b} for a, b in mask])
            columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(masks, pa.list_(RANGE))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "formatted", "loss_mask"])

    kept = [c for c in records.columns if c not in (record, "formatted", "loss_mask")]
    rows = records.select(*kept, F.col(record).alias("formatted"))
    others = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema[:-1])
    return rows.mapInArrow(apply, f"{others}formatted string, loss_mask {RANGES}")


def gather_conversations(turns: DataFrame) -> DataFrame:
    """One JSON record (conv_id, record) per conversation from rows (conv_id, turn, role, text).

    Turns are ordered by turn, then role, then text; repeated rows stay. Null
    roles and texts become empty. A conversation is one training text, so its
    turns meet in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    ordered = F.sort_array(F.collect_list(turn))
    messages = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return turns.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what the formatted texts hold: turns, and the text under the loss mask.

    A record that could not be formatted keeps its row, with nulls.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                if text is None:
                    rows.append({"conv_id": row["conv_id"]})
                    continue
                turns = parse_turns(text)
                said = "".join(f"{role}\n{content}\n" for role, content in turns)
                masked = "".join(unescape(text[part["start"] : part["end"]]) for part in row["loss_mask"])
                rows.append(
                    {
                        "conv_id": row["conv_id"],
                        "n_turns": len(turns),
                        "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                        "loss_chars": len(masked),
                        "loss_sha256": hashlib.sha256(masked.encode()).hexdigest(),
                        "formatted_chars": len(text),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    texts, numbers = pa.string(), pa.int64()
    kinds = pa.schema(
        [
            ("conv_id", numbers),
            ("n_turns", numbers),
            ("turns_sha256", texts),
            ("loss_chars", numbers),
            ("loss_sha256", texts),
            ("formatted_chars", numbers),
        ]
    )
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(digest, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats every conversation and reports what can be read back from the result."""
    return read_back(format_records(gather_conversations(turns)))
