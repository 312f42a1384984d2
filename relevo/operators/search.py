"""Search over catalogue texts: which titles hold all words of a phrase, and which word a misspelt one stands for.

Both use an index of single words, so phrases meet only products with a word in
common, and words only those that an edit of one letter turns into them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relevo.functions.text import is_missing_text, token_match_score, tokenize
from relevo.operators.skew import SALT, hot_key_splits, salted_left_join
from relevo.session import materialize


def index_titles(titles: DataFrame) -> DataFrame:
    """(token, product_uid, title_tokens): a row for each distinct word of each title.

    `titles` has one row (product_uid, product_title) per product. The index is written once and read back.
    """
    tokens = titles.select("product_uid", tokenize("product_title").alias("title_tokens"))
    words = F.array_distinct(F.filter("title_tokens", lambda t: t != ""))
    return materialize(tokens.select(F.explode(words).alias("token"), "product_uid", "title_tokens"), "title_index")


def rarest_tokens(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """(phrase, phrase_tokens, token): the word of each phrase that the fewest titles hold.

    Phrases with a word that no title holds are left out, since nothing matches them.
    """
    frequencies = index.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    words = phrases.select("phrase", F.explode(F.array_distinct(tokenize("phrase"))).alias("token"))
    found = words.join(frequencies, "token").groupBy("phrase").agg(
        F.count(F.lit(1)).alias("known"), F.min(F.struct("n", "token")).alias("rarest")
    )
    known = found.withColumn("phrase_tokens", tokenize("phrase")).where(F.col("known") == F.size(F.array_distinct("phrase_tokens")))
    return known.select("phrase", "phrase_tokens", F.col("rarest.token").alias("token"))


def matching_titles(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """(phrase, product_uid, title_match) for every title that holds all words of a phrase.

    `phrases` has distinct normalized phrases. Each is looked up by its rarest
    word and its other words are checked on the titles found. Words of very many
    titles are spread over several tasks.
    """
    starts = rarest_tokens(phrases, index)
    splits = hot_key_splits(index, "token")
    met = salted_left_join(index, starts, "token", splits, ("product_uid",)).drop(SALT).where(F.col("phrase").isNotNull())
    holds_all = F.forall("phrase_tokens", lambda t: F.array_contains("title_tokens", t))
    score = token_match_score("phrase_tokens", "title_tokens", ignore_case=False)
    return met.where(holds_all).select("phrase", "product_uid", score.alias("title_match"))


def search_titles(phrases: DataFrame, titles: DataFrame, top: int = 10) -> DataFrame:
    """The `top` best-matching products of every phrase, with the number of all that match.

    Columns: phrase, rank (from 1; higher title_match first, then smaller
    product_uid), product_uid, title_match, matches. Phrases without a match have no row.
    """
    found = materialize(matching_titles(phrases, index_titles(titles)), "title_matches")
    order = Window.partitionBy("phrase").orderBy(F.desc("title_match"), "product_uid")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    matches = found.groupBy("phrase").agg(F.count(F.lit(1)).alias("matches"))
    return best.join(matches, "phrase").select("phrase", "rank", "product_uid", "title_match", "matches")


def letter_words(text: Column | str) -> Column:
    """The distinct tokens of a text that consist of letters only; a missing text has none."""
    words = F.array_distinct(F.filter(tokenize(text), lambda t: t.rlike(r"^\p{L}+$")))
    return F.when(~is_missing_text(text), words)


def word_products(texts: DataFrame) -> DataFrame:
    """(word, products): in how many products' texts each word occurs. `texts` has (product_uid, text)."""
    words = texts.where(F.col("product_uid").isNotNull()).select("product_uid", F.explode(letter_words("text")).alias("word"))
    return words.distinct().groupBy("word").agg(F.count(F.lit(1)).alias("products"))


def _at_each_letter(edit, last: Column) -> Column:
    """The results of an edit at positions 1 to `last`."""
    positions = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(positions, edit)


def _edits(word: str, given: bool) -> Column:
    """Keys by which words one edit apart meet: the text left, and where it is not a whole word, what was taken out.

    A `given` word looks for whole catalogue words by dropping a letter and by
    swapping two neighbours, and for catalogue words that drop a letter by itself.
    A replaced letter shows as the same text after dropping the same position.
    """
    w = F.col(word)

    def key(place: Column, text: Column) -> Column:
        return F.struct(place.cast("int").alias("place"), text.alias("text"))

    def without(at: Column) -> Column:
        return F.concat(F.substring(w, F.lit(1), at - 1), F.substring(w, at + 1, F.length(w)))

    def swapped(at: Column) -> Column:
        pair = F.concat(F.substring(w, at + 1, F.lit(1)), F.substring(w, at, F.lit(1)))
        return F.concat(F.substring(w, F.lit(1), at - 1), pair, F.substring(w, at + 2, F.length(w)))

    whole, shortened = F.lit(0), F.lit(-1)
    replaced = _at_each_letter(lambda at: key(at, without(at)), F.length(w))
    dropped = _at_each_letter(lambda at: key(whole if given else shortened, without(at)), F.length(w))
    if not given:
        return F.array_distinct(F.concat(F.array(key(whole, w)), dropped, replaced))
    exchanged = _at_each_letter(lambda at: key(whole, swapped(at)), F.length(w) - 1)
    return F.array_distinct(F.concat(F.array(key(shortened, w)), dropped, exchanged, replaced))


def suggest_words(words: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Adds `suggestion` and `suggestion_products` to every `word`: the catalogue word one edit away with most products.

    An edit adds, drops or replaces a letter or swaps two neighbours. Ties go to
    the smaller word; without such a word both columns are null. `catalogue` has
    distinct words with their number of `products`; words that it holds must not be asked for.
    """
    asked = words.select("word").distinct().select("word", F.explode(_edits("word", True)).alias("edit"))
    known = catalogue.select(F.col("word").alias("meant"), "products", F.explode(_edits("word", False)).alias("edit"))
    best = asked.join(known, "edit").groupBy("word").agg(F.min(F.struct((-F.col("products")).alias("n"), "meant")).alias("best"))
    named = best.select("word", F.col("best.meant").alias("suggestion"), (-F.col("best.n")).alias("suggestion_products"))
    return words.join(named, "word", "left")
