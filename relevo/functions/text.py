"""Column expressions for the text side of relevance scoring.

Every function maps Columns to a Column, so it runs inside the JVM on whole
tables (no Python worker) and composes with any DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that count as "missing" in the source files: the default missing-value
# list of the pandas CSV reader, matched exactly (case-sensitive, no trimming).
MISSING_VALUE_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Marker texts that stand in for missing product text; they become real
# tokens and can match search words.
MISSING_TEXT = "nan"
NO_BRAND = "empty"

# Spark ML's default English stop-word list (StopWordsRemover, "english"), 181 words.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she",
    "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from",
    "up", "down", "in", "out", "on", "off", "over", "under", "again",
    "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some",
    "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's",
    "we're", "they're", "i've", "we've", "you've", "they've", "isn't",
    "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't",
    "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't",
    "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's",
    "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

# A word for the query-length feature is a maximal run of characters that are
# neither Unicode white space nor the ASCII separators U+001C..U+001F, which is
# how Python's str.split() without arguments cuts a phrase.
_WORD_RUN = r"(?U)[^\s\x1c-\x1f]+"

# Java's \s without the Unicode flag: space, tab, LF, VT, FF, CR.
_ASCII_SPACE = r"\s"
_TRAILING_ASCII_SPACE = r"\s+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_tokens() -> Column:
    return F.array().cast("array<string>")


def is_missing_text(text: Column | str) -> Column:
    """True when the text is null or one of the missing-value texts."""
    t = _col(text)
    return t.isNull() | t.isin(list(MISSING_VALUE_TEXTS))


def fill_missing_text(text: Column | str, marker: str = MISSING_TEXT) -> Column:
    """Replaces a null or missing-value text by the marker; other text passes unchanged."""
    t = _col(text)
    return F.when(is_missing_text(t), F.lit(marker)).otherwise(t)


def query_length(text: Column | str) -> Column:
    """Number of words in a phrase; runs of white space collapse, null gives 0."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(_WORD_RUN)), F.lit(0)).cast("int")


def tokenize(text: Column | str, drop_empty: bool = False) -> Column:
    """Lower-cases and splits at every single ASCII white-space character.

    Leading and interior empty tokens stay, trailing ones go, exactly like
    Spark ML's Tokenizer. Null or white-space-only text gives [], while the
    empty string gives ['']. An empty token matches every other token;
    `drop_empty` leaves such tokens out.
    """
    t = _col(text)
    stripped = F.regexp_replace(F.lower(t), _TRAILING_ASCII_SPACE, "")
    tokens = (
        F.when(t.isNull(), empty_tokens())
        .when((stripped == "") & (t != ""), empty_tokens())
        .otherwise(F.split(stripped, _ASCII_SPACE))
    )
    return F.filter(tokens, lambda token: token != "") if drop_empty else tokens


def remove_stop_words(tokens: Column | str, words: tuple[str, ...] | list[str] | None = None) -> Column:
    """Drops tokens equal to a stop word, ignoring case; order and repeats of the rest stay."""
    stop = [w.lower() for w in (ENGLISH_STOP_WORDS if words is None else words)]
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(stop))


def token_match_score(a: Column | str, b: Column | str, ignore_case: bool = True) -> Column:
    """Sums over every (a, b) token pair: 2 if equal, 1 if one contains the other.

    An empty token is contained in every token. Repeats count every time and
    an empty or null array scores 0. Tokens made by `tokenize` are already
    lower case, so callers passing them can skip the extra lower-casing.

    Pass token columns computed in an earlier projection: each side is also
    referenced by the empty-array guard, so Catalyst keeps the tokens as a
    column instead of inlining the tokenizer into the inner loop.
    """
    left, right = _col(a), _col(b)
    if ignore_case:
        left = F.transform(left, F.lower)
        right = F.transform(right, F.lower)

    def pair_score(x: Column, y: Column) -> Column:
        return F.when(x == y, 2).when(y.contains(x) | x.contains(y), 1).otherwise(0)

    score = F.aggregate(
        left,
        F.lit(0),
        lambda acc, x: acc + F.aggregate(right, F.lit(0), lambda inner, y: inner + pair_score(x, y)),
    )
    guarded = F.when((F.size(left) == 0) | (F.size(right) == 0), F.lit(0)).otherwise(score)
    return F.coalesce(guarded, F.lit(0)).cast("int")


def normalize_phrase(text: Column | str) -> Column:
    """A phrase as its non-empty tokens joined by one space."""
    return F.array_join(tokenize(text, drop_empty=True), " ")
