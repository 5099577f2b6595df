"""Near-duplicate groups by word-shingle similarity: fast similarity sketches, banding and exact checks.

A sketch has ``SIZE`` coordinates.  In each round every shingle is thrown into
one bin with a random value, and a bin keeps the least value of the first round
that reached it; from round ``SIZE`` on, one bin is filled per round, so none
stays empty.  Two sketches agree in a coordinate with a chance equal to the
similarity of the sets, with the concentration of as many independent samples.
Documents that agree in all coordinates of a band meet in a bucket, where their
full sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.common import complete_groups, in_small_batches, per_text, staged
from crease.llm.components import connected_components

SIZE, ROWS = 128, 4  # coordinates of a sketch, and how many of them form a band
BANDS = SIZE // ROWS
FIRST_BANDS = 2  # bands that join most copies before the others are looked at
BLOCK = 400_000  # shingles of one bucket that a task holds at a time
REMEMBERED = 300_000  # word hashes that a worker remembers

_words: dict[bytes, int] = {}


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hash(word: bytes) -> int:
    if len(_words) >= REMEMBERED:
        _words.clear()
    value = _words[word] = xxhash.xxh64_intdigest(word)
    return value


def shingle_set(text: bytes, shingle: int = 4) -> np.ndarray:
    """The distinct word shingles of a text as sorted 64-bit hashes.

    A-Z are lower-cased and words end at ASCII white space; fewer words than a
    shingle form one shingle, and no words an empty set.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    known = _words.get
    hashes = np.fromiter((known(word) or _word_hash(word) for word in words), np.uint64, len(words))
    width = min(shingle, len(words))
    count = len(words) - width + 1
    total = hashes[:count].copy()
    for at in range(1, width):
        total = _mixed(total) + hashes[at:at + count]
    return np.unique(_mixed(total))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The bands of a non-empty set: ``BANDS`` numbers that each hold ``ROWS`` coordinates of 16 bits."""
    least = np.full(SIZE, np.iinfo(np.uint64).max)
    together = max(1, 2 * SIZE // len(shingles))  # rounds thrown at once; later ones never change a filled bin
    for first in range(0, 2 * SIZE, together):
        rounds = np.arange(first, min(first + together, 2 * SIZE), dtype=np.uint64)[:, None]
        thrown = _mixed(shingles + (rounds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        bins = ((thrown >> np.uint64(32)) * np.uint64(SIZE)) >> np.uint64(32)
        bins = np.where(rounds < SIZE, bins, rounds - np.uint64(SIZE) if first + together > SIZE else bins)
        values = rounds << np.uint64(32) | thrown & np.uint64(0xFFFFFFFF)
        np.minimum.at(least, bins.ravel().astype(np.intp), values.ravel())
        if least.max() < np.iinfo(np.uint64).max:
            break
    return (_mixed(least) >> np.uint64(48)).astype(np.uint16).view(np.int64)


def similar(shared, left, right, percent: int):
    """Whether sets of sizes ``left`` and ``right`` with ``shared`` common shingles are at least ``percent`` % alike."""
    return 100 * shared >= percent * (left + right - shared)


def spanning_links(sets: list[np.ndarray], nodes: np.ndarray, parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that join all ``parts`` (known groups) which any pair of similar sets joins.

    An index from shingles to sets gives the overlaps of one set with all others at once.
    Sets already in one part are never compared, so a dense group of copies costs a pass over
    few of its members.
    """
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return [(int(nodes[0]), int(nodes[1]))] if parts[0] != parts[1] and similar(shared, *sizes, percent) else []
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(ids, kind="stable")
    holders, starts = owners[order], np.concatenate([[0], np.cumsum(np.bincount(ids))])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    label, out = np.unique(parts, return_inverse=True)[1], []
    done = np.zeros(len(sets), bool)
    queue: list[int] = []
    while not done.all() and (label != label[0]).any():
        at = queue.pop() if queue else int(np.argmin(done))
        if done[at]:
            continue
        done[at] = True
        mine = ids[bounds[at]:bounds[at + 1]]
        begin, length = starts[mine], starts[mine + 1] - starts[mine]
        places = np.repeat(begin - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
        shared = np.bincount(holders[places], minlength=len(sets))
        near = np.flatnonzero(similar(shared, sizes[at], sizes, percent) & (label != label[at]))
        for other in near.tolist():
            if label[other] != label[at]:
                out.append((int(nodes[at]), int(nodes[other])))
                label[label == label[other]] = label[at]
                queue.append(other)
    return out


def _measure(shingle: int):
    def run(text: bytes) -> tuple[int, bytes, list[int]]:
        found = shingle_set(text, shingle)
        return len(found), xxhash.xxh3_128_digest(found.tobytes()), sketch(found).tolist() if len(found) else []
    return run


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """(band, key, node, n_shingles) of every bucket that holds more than one node."""
    pairs = F.explode(F.arrays_zip(F.sequence(F.lit(0), F.lit(BANDS - 1)).alias("band"), F.col("sketch").alias("key")))
    rows = nodes.select("node", "n_shingles", pairs.alias("b")).select(
        "node", "n_shingles", "b.band", "b.key").repartition("band", "key")
    several = rows.groupBy("band", "key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where(
        F.col("low") < F.col("high")).select("band", "key")
    return rows.join(several, ["band", "key"])


def _verified_links(rows: DataFrame, texts: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Links (u, v) that join all parts with similar documents in one bucket.

    ``rows`` has band, key, node, n_shingles and ``part``, the group already known for the node.
    """
    keys = ["band", "key", "a", "b"]
    mixed = rows.groupBy("band", "key").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.sum("n_shingles").alias("volume")).where(
        F.col("low") < F.col("high")).select("band", "key", F.ceil(F.col("volume") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = rows.join(mixed, ["band", "key"]).select(
        "band", "key", "node", "part", own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "band", "key", "node", "part", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[int, int]] = []
        for group in complete_groups(batches, keys):
            if len(group["node"]) > 1:
                sets = [shingle_set(text, shingle) for text in group["text"]]
                found += spanning_links(sets, group["node"], group["part"], percent)
        yield pd.DataFrame(found, columns=["u", "v"], dtype="int64")

    return (dealt.join(texts, "node").select(*keys, "node", "part", "text")
            .repartition(*keys).sortWithinPartitions(*keys).mapInPandas(link, "u long, v long"))


@in_small_batches
def near_duplicate_groups(docs: DataFrame, percent: int = 80, shingle: int = 4) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row: the set size and the smallest doc_id reachable over links.

    Documents are linked when their sets of ``shingle``-word shingles are at
    least ``percent`` % alike (common shingles against all of both).  Equal sets
    are collapsed first.  Two bands settle most groups; the other bands then only
    compare documents of different groups, and a crowded bucket is cut into
    blocks of which every two meet in a task of their own.  Two documents of
    exactly 80 % share no band with a chance of 1 in 20 million.

    A text that is null or has no words has an empty set and is linked with
    nothing.  Different texts under one doc_id count as one document.  A row
    without a doc_id gets the group of its equals but links no others.
    """
    measured = per_text(_measure(shingle), "n_shingles long, digest binary, sketch array<long>")("text")
    marked = staged(docs.select("doc_id", measured.alias("m")).select("doc_id", "m.*"), "shingle-sketches")
    nodes = staged(marked.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy("digest").agg(
        F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("s")).select(
        "digest", F.col("s.doc_id").alias("node"), "s.n_shingles", "s.sketch"), "distinct-sets")
    rows = staged(_shared_buckets(nodes), "shared-buckets")
    texts = staged(docs.select(F.col("doc_id").alias("node"), F.col("text").cast("binary").alias("text")).where(
        F.col("text").isNotNull()).join(rows.select("node").distinct(), "node", "left_semi"), "compared-texts")

    links = staged(_verified_links(rows.where(F.col("band") < FIRST_BANDS).withColumn("part", F.col("node")),
                                   texts, percent, shingle), "similar")
    parts = connected_components(links).select("node", F.col("component").alias("part"))
    rest = rows.where(F.col("band") >= FIRST_BANDS).join(parts, "node", "left").withColumn(
        "part", F.coalesce("part", "node"))
    components = connected_components(links.unionByName(_verified_links(rest, texts, percent, shingle)))
    named = nodes.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
