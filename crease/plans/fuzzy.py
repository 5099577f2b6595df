"""Names that a question most likely means when it mentions none exactly.

Text and name are compared as sets of words, so case, punctuation and word
order do not matter: the words both share come first, then the others of each
side, and the score tells how much of the two word lists is a common
subsequence.  Only pairs that can reach the least score are compared: those
that share a word, and short texts about as long as a name that share enough
pairs of neighbouring letters with it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.plans.text import find_mentions, known_names
from crease.session import materialize
from crease.sources.raw import Tables

LEAST_SCORE = 83
# Likely names kept per question and kind.
LIKELY_LIMITS = {"team": 2, "player": 2, "venue": 1}
# A similarity of 82.5 % leaves this share of the letters of both sides unmatched at most.
UNMATCHED = 0.175


def common_length(a: str, b: str) -> int:
    """Length of the longest common subsequence; each bit of ``row`` stands for a letter of ``a``."""
    places: dict[str, int] = {}
    for at, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << at
    full = (1 << len(a)) - 1
    row = full
    for letter in b:
        hit = row & places.get(letter, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _common_lengths(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([common_length(x, y) for x, y in zip(a, b)], dtype="int32")


def words(text: Column) -> Column:
    """The distinct runs of letters and digits in lower case, in code point order."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 100) to rows with the word lists ``text_words`` and ``name_words``."""
    lcs = F.pandas_udf(_common_lengths, "int")
    join = lambda array: F.array_join(array, " ")
    parts = pairs.withColumns({
        "_s": join(F.array_intersect("text_words", "name_words")),
        "_a": join(F.array_except("text_words", "name_words")), "_b": join(F.array_except("name_words", "text_words")),
    }).withColumn("_common", lcs("_a", "_b"))
    shared = F.length("_s")
    blank = lambda rest: ((shared > 0) & (F.length(rest) > 0)).cast("int")
    a, b = (shared + blank(rest) + F.length(rest) for rest in ("_a", "_b"))
    # both lists begin with the shared words, so only the rest needs a search
    common = shared + F.least(blank("_a"), blank("_b")) + F.col("_common")
    alike = lambda length, total: F.coalesce(F.try_divide(200 * length, total), F.lit(0.0))
    best = F.greatest(alike(common, a + b), alike(shared, shared + a), alike(shared, shared + b))
    return parts.withColumn("score", F.bround(best).cast("int")).drop("_s", "_a", "_b", "_common")


def _letter_pairs(text: Column) -> Column:
    """Every pair of neighbouring letters; the second "an" of a text is another pair than the first."""
    pairs = F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda at: F.substring(text, at, F.lit(2)))
    return F.transform(pairs, lambda pair, at: F.concat(pair, F.size(F.filter(
        F.slice(pairs, 1, at + 1), lambda other: other == pair)).cast("string")))


def _rare_pairs(texts: DataFrame, frequency: DataFrame | None, key: str) -> DataFrame:
    """(key, length, pair): the rarest letter pairs of each text, enough to meet every text that is alike.

    Alike texts of n letters together share more than (1 - 3 * UNMATCHED) / 2 * n - 1
    pairs, so when both leave out one less of their most frequent pairs, one shared pair is left.
    """
    length = F.length("joined")
    fewest = length * (1 + (1 - UNMATCHED) / (1 + UNMATCHED))  # letters of this text and the shortest one like it
    shared = F.greatest(F.floor((1 - 3 * UNMATCHED) / 2 * fewest - 1 + 1e-9) + 1, F.lit(1))
    rows = texts.where(length > 1).select(key, length.alias("length"), (length - shared).alias("kept"),
                                          F.explode(_letter_pairs(F.col("joined"))).alias("pair"))
    rows = rows.join(F.broadcast(frequency), "pair", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    order = Window.partitionBy(key).orderBy("n", "pair")  # as small as one text
    return rows.withColumn("at", F.row_number().over(order)).where(F.col("at") <= F.col("kept")).select(
        key, "length", "pair")


def candidates(texts: DataFrame, names: DataFrame) -> DataFrame:
    """(text_words, name_words) of all pairs that can reach the least score.

    The names are few, so their words and letter pairs are sent to all tasks and no text is shuffled to meet them.
    """
    by_word = texts.select("text_words", F.explode("text_words").alias("word")).join(F.broadcast(
        names.select("name_words", F.explode("name_words").alias("word"))), "word").select("text_words", "name_words")
    joined = lambda df, key: df.select(key, F.array_join(key, " ").alias("joined"))
    long_names, ratio = joined(names, "name_words"), (1 + UNMATCHED) / (1 - UNMATCHED)
    longest = long_names.agg(F.max(F.length("joined"))).first()[0] or 0
    short_texts = joined(texts, "text_words").where(F.length("joined") <= ratio * longest)
    frequency = long_names.where(F.length("joined") > 1).select(
        F.explode(_letter_pairs(F.col("joined"))).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    left = _rare_pairs(short_texts, frequency, "text_words")
    right = _rare_pairs(long_names, frequency, "name_words").withColumnRenamed("length", "name_length")
    by_letters = left.join(F.broadcast(right), "pair").where(
        (F.col("length") <= ratio * F.col("name_length")) & (F.col("name_length") <= ratio * F.col("length")))
    return by_word.unionByName(by_letters.select("text_words", "name_words")).distinct()


def likely_names(questions: DataFrame, names: DataFrame) -> DataFrame:
    """(question_id, kind, name, score) of the best names per question and kind.

    A kind of which the text holds a name as it stands gives no rows, nor
    does a null text.  Equal questions are compared once.
    """
    asked = questions.where(F.col("text").isNotNull()).select("question_id", "text", words(F.col("text")).alias("text_words"))
    named = names.select("kind", "name", words(F.col("name")).alias("name_words"))
    pairs = candidates(asked.select("text_words").distinct(), named.select("name_words").distinct())
    scored = score_pairs(pairs).where(F.col("score") >= LEAST_SCORE)
    exact = find_mentions(asked.select(F.col("question_id").alias("msg_id"), "text"), names).select(
        F.col("msg_id").alias("question_id"), "kind").distinct()
    found = asked.join(scored, "text_words").join(F.broadcast(named), "name_words").join(exact, ["question_id", "kind"], "left_anti")
    found = found.groupBy("question_id", "kind", "name").agg(F.max("score").alias("score"))
    best = Window.partitionBy("question_id", "kind").orderBy(F.desc("score"), "name")
    limit = F.create_map(*[x for kind, n in LIKELY_LIMITS.items() for x in (F.lit(kind), F.lit(n))])
    return found.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= limit[F.col("kind")]).drop("_r").select(
        "question_id", "kind", "name", "score")


def fuzzy_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The teams (2), players (2) and venues (1) each question most likely means where it mentions none exactly."""
    t = Tables(spark, folder)
    return likely_names(t.questions, materialize(known_names(t)))
