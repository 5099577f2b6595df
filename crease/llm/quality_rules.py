"""Quality rules: fixed base limits and a decision list learned from labelled documents.

Each document is described by a few counts over its whole text.  Fixed base
limits reject very short and very repetitive texts.  For the rest, sequential
covering learns an ordered list of readable threshold rules from labelled
documents: each rule is grown condition by condition on two thirds of the
rows, pruned on the remaining third, and kept only while it is precise.  The
list is emitted as one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.common import per_text, staged

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first one

_NO_LETTER = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_upper long, n_flagged long")


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that occurs at least twice in the text."""
    n = len(words)
    if n < 4:
        return 0
    codes = {word: code for code, word in enumerate(set(words))}
    size = len(codes)
    ids = np.fromiter(map(codes.__getitem__, words), np.int64, n)
    pairs = ids[:-1] * size + ids[1:]
    if size >= 1 << 21:  # three codes would no longer fit one integer
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * size + ids[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    hit = np.isin(windows, twice)
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= hit
    return int(covered.sum())


def word_starts(text: bytes) -> set[bytes]:
    """The first twelve bytes of every word of letters, lower-cased: a rough stem in any language."""
    return {word[:12] for word in set(text.lower().translate(_NO_LETTER).split())}


def count_text(text: bytes, flagged: frozenset[bytes] = frozenset()) -> tuple[int, ...]:
    """The counts of one text, in the order of ``COUNTS``."""
    words = text.split()  # bytes split at space and \t\n\v\f\r, and nowhere else
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).translate(None, CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
            len(text) - len(text.translate(None, UPPER)), len(word_starts(text) & flagged) if flagged else 0)


def with_counts(docs: DataFrame, flagged: frozenset[bytes] = frozenset(), text: str = "text") -> DataFrame:
    """Add the counts of each whole text; a null text has no words."""
    names = [part.split()[0] for part in COUNTS.split(", ")]
    counts = per_text(partial(count_text, flagged=flagged), COUNTS)(text)
    return docs.withColumn("_counts", counts).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in names], *[F.col(f"_counts.{n}").alias(n) for n in names])


def features() -> dict[str, Column]:
    """What the learned rules may test, from the counts."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / chars,
        "upper_share": F.col("n_upper") / chars,
        "word_length": F.col("word_chars") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_lines_per_100_words": 100 * F.col("n_dup_lines") / words,
        "flagged_starts": F.col("n_flagged").cast("double"),
    }


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    limit: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.feature] > self.limit if self.above else rows[self.feature] <= self.limit

    def column(self, values: dict[str, Column]) -> Column:
        return values[self.feature] > self.limit if self.above else values[self.feature] <= self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for condition in rule:
        out &= condition.holds(rows)
    return out


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, limits: dict[str, np.ndarray], depth: int) -> Rule:
    """Add the condition with the best information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < depth and (inside & ~bad).any():
        p, n = (inside & bad).sum(), inside.sum()
        best, best_gain = None, 1e-9
        for feature, cuts in limits.items():
            for limit in cuts:
                for above in (True, False):
                    condition = Condition(feature, above, float(limit))
                    now = inside & condition.holds(rows)
                    q = (now & bad).sum()
                    if q and (gain := q * (np.log2(q / now.sum()) - np.log2(p / n))) > best_gain:
                        best, best_gain = condition, gain
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(rows)
    return rule


def _prune(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Drop trailing conditions as long as the rule gets no worse on rows it was not grown on."""
    def worth(candidate: Rule) -> float:
        inside = _covered(candidate, rows, len(bad))
        return (2 * (inside & bad).sum() - inside.sum()) / max(inside.sum(), 1)

    kept = rule
    while len(kept) > 1 and worth(kept[:-1]) >= worth(kept):
        kept = kept[:-1]
    return kept


def _limits(values: np.ndarray, bad: np.ndarray, cuts: int) -> np.ndarray:
    """Candidate limits: half-way between neighbouring quantiles of the values, and of those of the bad rows."""
    steps = np.linspace(0, 1, cuts + 1)
    ends = np.union1d(np.quantile(values, steps), np.quantile(np.unique(values[bad]), steps))
    return (ends[1:] + ends[:-1]) / 2


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, part: np.ndarray, max_rules: int = 12, max_conditions: int = 3,
                min_precision: float = 0.95, cuts: int = 24) -> list[Rule]:
    """Learn an ordered list of rules that pick out the bad rows; ``part`` marks the rows kept for pruning.

    A rule is accepted when at least ``min_precision`` of the rows it covers,
    in the growing and in the pruning part alike, are bad.  No bad rows, no
    rows at all or no precise rule: the list ends there, possibly empty.
    """
    rules: list[Rule] = []
    while len(rules) < max_rules and (bad & ~part).any():
        limits = {f: _limits(v, bad, cuts) for f, v in rows.items()}
        grow = {f: v[~part] for f, v in rows.items()}
        prune = {f: v[part] for f, v in rows.items()}
        rule = _grow(grow, bad[~part], limits, max_conditions)
        if not rule:
            break
        rule = _prune(rule, prune, bad[part])
        inside = _covered(rule, rows, len(bad))
        checked = inside & part
        precise = [(now & bad).sum() >= min_precision * now.sum() for now in (inside, checked)]
        if not all(precise) or (inside & bad).sum() < 3:
            break
        rules.append(rule)
        rows = {f: v[~inside] for f, v in rows.items()}
        bad, part = bad[~inside], part[~inside]
    return rules


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules, and the word starts that one of the counts looks for."""

    rules: tuple[Rule, ...] = ()
    flagged: frozenset[bytes] = frozenset()


def labelled_texts(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """(key, bad, pruning part, text) of at most ``sample`` labelled documents, picked by a hash of their key.

    The picked keys are bounded by ``sample``, so they are broadcast.  A
    label is bad when its quality is 0 or it is toxic; rows without a key or
    a quality are not used.
    """
    picked = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.max((F.col("quality") == 0) | (F.coalesce(F.col("toxic"), F.lit(0)) == 1)).alias("bad"))
        .orderBy(F.xxhash64("key"), "key").limit(sample)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("key")).select(
        "key", "bad", (F.pmod(F.xxhash64("key"), F.lit(3)) == 2).alias("part"), "text")


def flagged_starts(texts: DataFrame, min_docs: int = 5, min_share: float = 0.9, most: int = 2000) -> frozenset[bytes]:
    """Word starts found almost only in bad documents of the growing part; at most ``most`` of them."""
    starts = per_text(lambda text: (sorted(word_starts(text)),), "starts array<binary>")
    found = (
        texts.where(~F.col("part")).withColumn("_s", starts("text")).select("bad", F.explode("_s.starts").alias("start"))
        .groupBy("start").agg(F.sum(F.col("bad").cast("long")).alias("n_bad"), F.count("*").alias("n"))
        .where((F.col("n_bad") >= min_docs) & (F.col("n_bad") >= min_share * F.col("n")))
        .orderBy(F.desc("n_bad"), "start").limit(most)
    )
    return frozenset(bytes(row.start) for row in found.collect())


def fit_rules(docs: DataFrame, labels: DataFrame, sample: int = 8000, **options) -> DecisionList:
    """Learn the decision list from at most ``sample`` labelled documents that pass the base limits."""
    texts = staged(labelled_texts(docs, labels, sample), "labelled")
    flagged = flagged_starts(texts)
    values = features()
    table = (
        with_counts(texts, flagged).where(~base_failed())
        .select("key", "bad", "part", *[column.alias(name) for name, column in values.items()]).toPandas()
        .sort_values(["key", *values], ignore_index=True)
    )
    rows = {name: table[name].to_numpy(float) for name in values}
    rules = learn_rules(rows, table["bad"].to_numpy(bool), table["part"].to_numpy(bool), **options)
    return DecisionList(tuple(rules), flagged)


def judge(docs: DataFrame, decisions: DecisionList) -> DataFrame:
    """Add the counts, ``base_failed``, ``kept`` and the text of the ``rule`` that rejected a document.

    Documents that fail the base limits are rejected; for the others the
    first rule that covers them rejects them, and a document that no rule
    covers is kept.  A null or empty text has no words and fails the base
    limits.  Rows are judged one by one, so repeated rows get equal results;
    a column of the input named like one of the results is replaced.
    """
    values = features()
    fired = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in decisions.rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column(values)
        fired = fired.when(test, F.lit(" and ".join(map(str, rule))))
    counted = with_counts(docs.drop("base_failed", "kept", "rule"), decisions.flagged).withColumn("base_failed", base_failed())
    return counted.withColumn("rule", F.when(~F.col("base_failed"), fired)).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())
