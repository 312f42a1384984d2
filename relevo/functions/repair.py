"""Repairs text that was UTF-8 but was read as Latin-1, and HTML remains in it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid UTF-8 forms of one character outside ASCII, by length, each byte shown as the character of that number.
_UTF8_FORMS = (
    r"[\u00C2-\u00DF][\u0080-\u00BF]",
    r"\u00E0[\u00A0-\u00BF][\u0080-\u00BF]",
    r"[\u00E1-\u00EC\u00EE\u00EF][\u0080-\u00BF]{2}",
    r"\u00ED[\u0080-\u009F][\u0080-\u00BF]",
    r"\u00F0[\u0090-\u00BF][\u0080-\u00BF]{2}",
    r"[\u00F1-\u00F3][\u0080-\u00BF]{3}",
    r"\u00F4[\u0080-\u008F][\u0080-\u00BF]{2}",
)
_MISREAD = "(?:" + "|".join(_UTF8_FORMS) + ")"
# A misread character, a run in which none can start, or a single other character.
_PIECES = rf"(?s){_MISREAD}|[^\u00C2-\u00F4]+|."

# HTML entities with their characters; the ampersand comes last, so that what it uncovers stays.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": "\u00A0", "&amp;": "&"}


def restore_encoding(text: Column | str) -> Column:
    """Turns neighbouring characters that are the bytes of one UTF-8 character into that character."""
    t = F.col(text) if isinstance(text, str) else text
    pieces = F.regexp_extract_all(t, F.lit(_PIECES), F.lit(0))
    read = F.transform(
        pieces,
        lambda piece: F.when(piece.rlike(f"^{_MISREAD}$"), F.decode(F.encode(piece, "ISO-8859-1"), "UTF-8")).otherwise(piece),
    )
    return F.when(t.rlike(_MISREAD), F.array_join(read, "")).otherwise(t)


def repair_text(text: Column | str) -> Column:
    """A text with its encoding restored and without stray `Â`, `<br>` tags and common HTML entities.

    Each step runs once, so `&amp;lt;` becomes `&lt;`. Null stays null.
    """
    repaired = F.regexp_replace(restore_encoding(text), r"\u00C2(?!\p{L})", "")
    repaired = F.regexp_replace(repaired, r"(?i)<br(?: ?/)?>", " ")
    for entity, character in ENTITIES.items():
        repaired = F.replace(repaired, F.lit(entity), F.lit(character))
    return repaired
