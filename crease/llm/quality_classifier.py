"""A quality classifier trained from weak labels.

Several rough labellers vote on every document: good, bad, or nothing.  No
vote is trusted as such.  Expectation-maximisation over the counts of all
vote patterns estimates how often each labeller casts each vote on good and
on bad documents, and from that how likely each pattern is a bad document.
These posteriors train a linear scorer on hashed words and signs, which then
judges every whole text on its own words, also where no labeller voted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.common import per_text, staged
from crease.llm.quality_rules import features, flagged_starts, labelled_texts, with_counts

GOOD, BAD, NONE = 0, 1, 2
BUCKET_BITS = 18
# Expected shares of good, bad and no votes on good and on bad documents, before any vote is seen.
EXPECTED = np.array([[0.100, 0.002, 0.898], [0.002, 0.250, 0.748]])
_NOT_LETTER = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def labellers(review: Column) -> dict[str, Column]:
    """The votes, from the counts of a document; ``review`` is a person's verdict where there is one.

    The other labellers only object: a text without many signs is not good for that.
    """
    x = features()
    objects = lambda bad: F.when(bad, BAD).otherwise(NONE)
    return {
        "signs": objects(x["symbol_share"] > 0.03),
        "capitals": objects(x["upper_share"] > 0.4),
        "repetition": objects(x["repeat_share"] > 0.4),
        "length": objects(F.col("n_words") < 10),
        "abuse": objects(F.col("n_flagged") >= 2),
        "review": F.coalesce(review, F.lit(NONE)),
    }


def estimate(patterns: np.ndarray, counts: np.ndarray, belief: float = 0.1, rounds: int = 100) -> np.ndarray:
    """The probability that each vote pattern is a bad document.

    ``patterns`` has a row per pattern and a column per labeller; ``counts``
    says how many documents show each.  ``EXPECTED`` counts like votes on a
    share ``belief`` of the documents, so that a labeller whom no other
    overlaps is still believed.  It starts from any bad vote making a
    document likely bad, and ends when the posteriors settle.
    """
    posterior = np.where((patterns == BAD).any(1), 0.8, 0.1)
    for _ in range(rounds):
        odds = np.zeros((2, len(patterns)))
        for kind, weight in enumerate((counts * (1 - posterior), counts * posterior)):
            odds[kind] = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for votes in patterns.T:
                cast = np.bincount(votes, weight, 3) + 0.5 + belief * counts.sum() * EXPECTED[kind]
                odds[kind] += np.log(cast / cast.sum())[votes]
        latest = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -30, 30)))
        if np.abs(latest - posterior).max() < 1e-6:
            return latest
        posterior = latest
    return posterior


def hashed_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their values.

    One bucket per distinct word and start of a longer word and, for the form of the text, per share of words in
    capitals, of words ending in two signs, and of words already seen.
    """
    words = text.split()
    distinct = set(words)
    letters = set(text.lower().translate(_NOT_LETTER).split())
    letters |= {b"^" + word[:7] for word in letters if len(word) > 7}
    n = max(len(distinct), 1)
    signs = sum(len(word) > 2 and not word[-2:].isalnum() and word[-1] < 128 and word[-2] < 128 for word in distinct)
    shares = {b" capitals": sum(map(bytes.isupper, distinct)) / n, b" signs": signs / n,
              b" repeats": 1 - n / max(len(words), 1), b" short": float(len(words) < 10), b" any": 1.0}
    digest, mask = xxhash.xxh32_intdigest, (1 << BUCKET_BITS) - 1
    ids = np.fromiter((digest(word) & mask for word in [*sorted(letters), *shares]), np.int64, len(letters) + len(shares))
    values = np.full(len(ids), 1 / np.sqrt(max(len(letters), 1)))
    values[len(letters):] = list(shares.values())
    return ids, values


def train_scorer(rows: list[tuple[np.ndarray, np.ndarray]], bad: np.ndarray, epochs: int = 8,
                 rate: float = 0.5) -> np.ndarray:
    """Logistic regression on hashed features with soft labels, by stochastic gradient descent with a step per weight."""
    weights, seen = np.zeros(1 << BUCKET_BITS), np.full(1 << BUCKET_BITS, 1e-3)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            ids, values = rows[i]
            slope = (1 / (1 + np.exp(-np.clip(values @ weights[ids], -30, 30))) - bad[i]) * values
            seen[ids] += slope * slope
            weights[ids] -= rate * slope / np.sqrt(seen[ids])
    return weights


@dataclass(frozen=True)
class Scorer:
    weights: np.ndarray

    def score(self, text: bytes) -> float:
        """The probability that the text is good; a text without words is not."""
        if not text.split():
            return 0.0
        ids, values = hashed_features(text)
        return float(1 / (1 + np.exp(np.clip(values @ self.weights[ids], -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 5000) -> Scorer:
    """Estimate the labellers over all documents, then train on at most ``sample`` of them, picked by a hash.

    Whole texts are used: tasks hash them, and only the features of the picked documents are collected.
    ``labels`` (doc_id, quality, toxic) is one labeller among the others and
    may be empty.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).groupBy(
        F.col("doc_id").alias("_id")).agg(F.max(((F.col("quality") == 0) | (F.coalesce("toxic", F.lit(0)) == 1))
                                                .cast("int")).alias("_review"))
    flagged = flagged_starts(staged(labelled_texts(docs, labels, 2 * sample), "reviewed"))
    counted = with_counts(docs.select("doc_id", "text"), flagged).drop("text")
    votes = labellers(F.col("_review"))
    voted = staged(counted.join(known, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", *[vote.cast("int").alias(name) for name, vote in votes.items()]), "votes")
    table = voted.groupBy(*votes).count().toPandas()  # at most 3 ** 6 rows
    if table.empty:
        return Scorer(np.zeros(1 << BUCKET_BITS))
    posterior = estimate(table[list(votes)].to_numpy(np.int64), table["count"].to_numpy(float))
    chance = {tuple(map(int, row)): float(p) for row, p in zip(table[list(votes)].to_numpy(), posterior)}
    picked = voted.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample).withColumnRenamed("doc_id", "_id")
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id"))
    hashed = per_text(hashed_features, "ids array<long>, values array<double>")("text")
    examples = rows.select("doc_id", *votes, hashed.alias("_f")).select("doc_id", *votes, "_f.*").limit(
        2 * sample).toPandas().sort_values("doc_id")
    bad = np.array([chance[tuple(map(int, row))] for row in examples[list(votes)].to_numpy()])
    features_of = [(np.asarray(ids, np.int64), np.asarray(values, float))
                   for ids, values in zip(examples["ids"], examples["values"])]
    return Scorer(train_scorer(features_of, bad))


def classify(docs: DataFrame, scorer: Scorer, threshold: float = 0.5) -> DataFrame:
    """Add ``score``, the probability that a whole text is good, and ``kept``: it reaches the threshold.

    A null, empty or blank text scores 0.  Rows are judged one by one;
    columns named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    score = per_text(lambda text: (shared.value.score(text),), "score double")("text")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("score", "kept")]
    return docs.withColumn("_s", score).select(*kept, "_s.score").withColumn("kept", F.col("score") >= threshold)
