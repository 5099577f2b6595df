"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams; a linear
softmax on top tells the language.  Both are trained together by stochastic
gradient descent on a bounded sample of labelled texts.  Since everything
after the lookup is linear, the trained model folds into one table with a row
of language scores per n-gram bucket, which is all a worker needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.common import per_text

SIZES = (2, 3, 4)  # bytes per n-gram
BUCKET_BITS = 15
CHUNK = 1 << 20  # bytes looked up at a time
PIECE = 60  # bytes of the short pieces that make short texts familiar


def buckets(text: bytes) -> np.ndarray:
    """The bucket of every n-gram of a lower-cased text."""
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    found = []
    for size in SIZES:
        if len(codes) < size:
            break
        gram = codes[:len(codes) - size + 1].copy()
        for at in range(1, size):
            gram |= codes[at:len(codes) - size + 1 + at] << np.uint32(8 * at)
        found.append((gram + np.uint32(size)) * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def bucket_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that occur in a whole text, in order, and how often."""
    text, total = text.lower(), np.zeros(1 << BUCKET_BITS, np.int64)
    for first in range(0, len(text), CHUNK):
        total += np.bincount(buckets(text[first:first + CHUNK + max(SIZES) - 1]), minlength=len(total))
    ids = np.flatnonzero(total)
    return ids, total[ids]


def example(text: bytes) -> tuple[np.ndarray, ...]:
    """What training needs of a text: the bucket counts of all of it and of one short piece, picked by its content."""
    begin = crc32(text) % max(len(text) - PIECE, 1)
    return *bucket_counts(text), *bucket_counts(text[begin:begin + PIECE])


@dataclass(frozen=True)
class LanguageModel:
    """Scores per bucket and language, and what turns them into calibrated probabilities."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    threshold: float = 0.0

    def logits(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return counts @ self.scores[ids] / max(counts.sum(), 1) + self.bias

    def predict(self, text: bytes) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        odds = self.sharpness * self.logits(*bucket_counts(text))
        odds = np.exp(odds - odds.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def train(texts: list[tuple[np.ndarray, ...]], languages: list[str], width: int = 16, epochs: int = 4, rate: float = 1.0,
          precision: float = 0.99, seed: int = 0) -> LanguageModel:
    """Train on four fifths of the texts, given as ``example`` describes them, and calibrate on the rest.

    Each text is used whole and as one short piece, so that short texts are
    familiar.  Calibration picks the sharpness of the softmax with the best
    likelihood, and the lowest score from which on at least ``precision`` of
    the predictions are right: the threshold below which a prediction is not
    accepted.
    """
    names = tuple(sorted(set(languages)))
    rng = np.random.default_rng(seed)
    examples, answers = [], []

    order = rng.permutation(len(texts))
    held = order[:len(texts) // 5]
    for i in order[len(texts) // 5:]:
        for ids, counts in (texts[i][:2], texts[i][2:]):
            if len(ids):
                examples.append((ids, (counts / counts.sum()).astype(np.float32)))
                answers.append(names.index(languages[i]))
    embedding = rng.uniform(-1 / width, 1 / width, (1 << BUCKET_BITS, width)).astype(np.float32)
    weights, bias = np.zeros((width, len(names)), np.float32), np.zeros(len(names), np.float32)
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            ids, share = examples[i]
            hidden = share @ embedding[ids]
            odds = np.exp((z := hidden @ weights + bias) - z.max())
            error = odds / odds.sum()
            error[answers[i]] -= 1
            step = rate * (1 - done / steps)
            back = weights @ error
            weights -= step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            embedding[ids] -= step * len(ids) * share[:, None] * back / np.sqrt(len(ids))
            done += 1
    model = LanguageModel(names, (embedding @ weights).astype(np.float64), bias)
    if not len(held):
        return model
    logits = np.array([model.logits(*part) for i in held for part in (texts[i][:2], texts[i][2:])])
    truth = np.array([names.index(languages[i]) for i in held for _ in range(2)])

    def loss(sharpness: float) -> float:
        z = sharpness * logits
        z = z - z.max(1, keepdims=True)
        return float((np.log(np.exp(z).sum(1)) - z[np.arange(len(z)), truth]).mean())

    sharpness = min(np.geomspace(0.05, 20, 60), key=loss)
    odds = np.exp(sharpness * (logits - logits.max(1, keepdims=True)))
    top = (odds / odds.sum(1, keepdims=True)).max(1)
    falling = np.argsort(-top, kind="stable")
    right = (logits.argmax(1) == truth)[falling]
    good = np.flatnonzero(np.cumsum(right) >= precision * np.arange(1, len(right) + 1))
    threshold = float(top[falling][good[-1]]) if len(good) else 1.0
    return LanguageModel(names, model.scores, bias, float(sharpness), threshold)


def fit(docs: DataFrame, sample: int = 3000) -> LanguageModel | None:
    """Train on at most ``sample`` documents (doc_id, text, lang), picked by a hash of the id; None without any.

    Whole texts are counted in the tasks, and only their bucket counts, of a fixed greatest size, are collected.
    """
    usable = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    picked = usable.select(F.col("doc_id").alias("_id")).distinct().orderBy(F.xxhash64("_id"), "_id").limit(sample)
    measured = per_text(lambda text: (crc32(text), *example(text)), "digest long," + ",".join(
        f"{part} array<int>" for part in ("ids", "counts", "piece_ids", "piece_counts")))
    rows = usable.join(F.broadcast(picked), F.col("doc_id") == F.col("_id"), "left_semi").limit(2 * sample).select(
        "doc_id", "lang", measured("text").alias("m")).select("doc_id", "lang", "m.*").toArrow().to_pandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["doc_id", "digest", "lang"])
    parts = rows[["ids", "counts", "piece_ids", "piece_counts"]].itertuples(index=False, name=None)
    return train(list(parts), rows["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel | None, text: str | Column = "text") -> DataFrame:
    """Add ``lang_pred``, its calibrated ``score`` from 0 to 1, and ``accepted``: the score reaches the threshold.

    The whole text is used.  A null text, one without a letter, or any text
    without a model is ``und`` with score 0 and is not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(raw: bytes) -> tuple[str, float]:
        if shared.value is None or not any(map(str.isalpha, raw.decode("utf-8", "replace"))):
            return "und", 0.0
        return shared.value.predict(raw)

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "accepted")]
    limit = model.threshold if model else 1.0
    return docs.withColumn("_p", per_text(predict, "lang_pred string,score double")(text)).select(
        *kept, "_p.lang_pred", "_p.score", ((F.col("_p.lang_pred") != "und") & (F.col("_p.score") >= limit)).alias("accepted"))
