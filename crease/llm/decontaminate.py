"""Benchmark decontamination by Wu-Manber search over words.

Every window of consecutive words of a benchmark item is a pattern.  The
search slides over a document by whole words: the pair of words at the end of
the current position looks up how far it may skip, and only where the skip is
zero does the same pair select the few patterns that could end there, which
are then compared word by word.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.common import per_text
from crease.session import materialize

# Letters and digits keep their (lower-cased) byte, characters beyond ASCII keep all theirs; the rest separates words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class WindowSearch:
    """Shift and bucket tables for patterns of at least ``shortest`` words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], list[str]]):
        self.shortest = min(map(len, patterns))
        self.block = min(2, self.shortest)
        self.skip = self.shortest - self.block + 1
        self.shifts: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[tuple[list[bytes], list[str]]]] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, self.shortest + 1):
                key = b" ".join(pattern[end - self.block:end])
                self.shifts[key] = min(self.shifts.get(key, self.skip), self.shortest - end)
            self.buckets[key].append((list(pattern), items))

    def find(self, words: list[bytes]) -> list[tuple[int, int, list[str]]]:
        """(first word, end, items) of every occurrence of every pattern."""
        out, at, n, shift, skip, pair = [], self.shortest, len(words), self.shifts.get, self.skip, self.block == 2
        while at <= n:
            key = words[at - 2] + b" " + words[at - 1] if pair else words[at - 1]
            step = shift(key, skip)
            if not step:
                start = at - self.shortest
                for pattern, items in self.buckets[key]:
                    if words[start:start + len(pattern)] == pattern:
                        out.append((start, start + len(pattern), items))
                step = 1
            at += step
        return out


def build_search(items: list[tuple[str, bytes]], window: int) -> list[WindowSearch]:
    """Tables for the windows of (id, text) items: one for full windows, one for items shorter than a window."""
    full, short = defaultdict(set), defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window, 0) + 1) if words else ():
            (full if len(words) >= window else short)[tuple(words[start:start + window])].add(item)
    return [WindowSearch({p: sorted(ids) for p, ids in group.items()}) for group in (full, short) if group]


def scan(text: bytes, tables: list[WindowSearch]) -> tuple[int, list[int], list[str]]:
    """The number of words, the positions of hit words as flat [start, end) bounds, and the items found."""
    words = words_of(text)
    found = sorted((hit for table in tables for hit in table.find(words)), key=lambda hit: hit[:2])
    bounds: list[int] = []
    for start, end, _ in found:
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += [start, end]
    return len(words), bounds, sorted({item for hit in found for item in hit[2]})


def _merged(earlier: list[int], later: list[int]) -> list[int]:
    bounds: list[int] = []
    for start, end in sorted([*zip(earlier[::2], earlier[1::2]), *zip(later[::2], later[1::2])]):
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += [start, end]
    return bounds


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20,
                      block_chars: int = 20_000_000) -> DataFrame:
    """Add what each document shares with the benchmark items (item_id, text).

    ``n_words``; ``n_hit``, its words inside any occurrence of a benchmark
    window; ``hit_spans``, these words as [start, end) bounds; ``items``, the
    ids with occurring windows; and ``contaminated``, true when at least
    one in ``one_in`` of the words is hit.  An item of fewer than ``window``
    words is one window.

    The benchmark is read in blocks of about ``block_chars`` characters: one
    block's tables are sent to the workers at a time, and the marked
    documents are checkpointed between blocks.  Null texts have no words, and
    items without an id are ignored; repeated rows get equal results.
    """
    results = ("n_words", "n_hit", "hit_spans", "items", "contaminated")
    docs = docs.drop(*results).withColumn("_spans", F.lit(None).cast("array<int>")).withColumn(
        "_items", F.lit(None).cast("array<string>"))
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    context = docs.sparkSession.sparkContext
    merge = F.udf(lambda earlier, later: _merged(earlier, later), "array<int>")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        tables = context.broadcast(build_search([(row.item, bytes(row.text)) for row in rows], window))
        found = per_text(lambda text, tables=tables: scan(text, tables.value),
                         "n_words long,spans array<int>,items array<string>")
        docs = docs.withColumn("_found", found("text")).withColumn("n_words", F.col("_found.n_words"))
        if block:
            docs = docs.withColumn("_spans", merge("_spans", "_found.spans")).withColumn(
                "_items", F.array_union("_items", "_found.items"))
        else:
            docs = docs.withColumn("_spans", F.col("_found.spans")).withColumn("_items", F.col("_found.items"))
        docs = docs.drop("_found")
        if block < blocks - 1:
            docs = materialize(docs)
    hit = F.aggregate(F.transform("_spans", lambda at, i: F.when(i % 2 == 1, at).otherwise(-at)), F.lit(0),
                      lambda total, at: total + at).cast("long")
    return (
        docs.withColumn("n_hit", hit).withColumn("contaminated", (F.col("n_hit") > 0)
                                                 & (one_in * F.col("n_hit") >= F.col("n_words")))
        .withColumn("items", F.array_sort("_items")).withColumnRenamed("_spans", "hit_spans").drop("_items")
    )
