"""Near-duplicate groups by SimHash fingerprints of word shingles.

Fingerprints that differ in at most ``max_bits`` bits are linked, and linked
documents form groups.  The links are found by the general pigeonhole
principle: the 64 bits are split into m parts, part i gets a threshold t_i,
and when the thresholds sum to ``max_bits - m + 1`` every pair within
``max_bits`` bits is within t_i bits in at least one part (a threshold of -1
leaves a part out).  Bits that tend to flip together are put in one part, and
dynamic programming picks the thresholds, and so the number of parts, with
the smallest estimated work over all fingerprints.  The choice changes the
work, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.common import complete_groups, per_text
from crease.llm.components import connected_components
from crease.session import materialize

BITS = 64
CHUNK = 1 << 18  # shingles hashed at a time
BLOCK = 4096  # most fingerprints of one bucket that a task compares with as many others


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The SimHash of a text: per bit the majority over the XXH64 values of its word shingles.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    width = min(shingle, len(words))
    digest, total = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    count = len(words) - width + 1
    for first in range(0, count, CHUNK):
        last = min(first + CHUNK, count)
        hashes = np.fromiter((digest(joined[a:b - 1], 42) for a, b in
                              zip(starts[first:last], ends[first + width - 1:last + width - 1])), np.uint64, last - first)
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > count, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle: int = 4, text: str = "text") -> DataFrame:
    """Add the 64-bit ``fingerprint`` of each whole text as a signed number; a null text has no words."""
    return docs.withColumn("fingerprint", per_text(lambda raw: (fingerprint(raw, shingle),), "fp long")(text)["fp"])


def _flip_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each pair of bits is set together in the fingerprints of one task."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        raw = batch["fingerprint"].to_numpy(np.int64)
        bits = np.unpackbits(raw.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        total += bits.T @ bits
    yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": total.ravel().astype(np.int64)})


def bit_statistics(fingerprints: DataFrame) -> np.ndarray:
    """The 64 x 64 matrix of joint bit counts over all fingerprints."""
    cells = fingerprints.select("fingerprint").mapInPandas(_flip_counts, "cell long, n long").groupBy("cell").agg(
        F.sum("n").alias("n")).toPandas()
    out = np.zeros(BITS * BITS)
    out[cells["cell"]] = cells["n"]
    return out.reshape(BITS, BITS)


def group_bits(joint: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the bits into parts of near-equal size, each bit next to those it correlates with most."""
    share = np.diag(joint) / max(n, 1)
    spread = np.sqrt(np.clip(share * (1 - share), 1e-9, None))
    related = np.abs((joint / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    free, groups = set(range(BITS)), []
    for part in range(parts):
        size = (BITS + part) // parts
        group = [max(sorted(free), key=lambda b: related[b, sorted(free)].sum())]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: related[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _part_work(joint: np.ndarray, n: int, bits: list[int], threshold: int) -> float:
    """Estimated seconds for one part: rows to shuffle plus fingerprint pairs to compare."""
    if threshold < 0:
        return 0.0
    share = np.diag(joint)[bits] / max(n, 1)
    differ = 2 * share * (1 - share)
    chance = np.zeros(len(bits) + 1)
    chance[0] = 1
    for p in differ:  # distribution of the distance of two fingerprints in this part
        chance[1:] = chance[1:] * (1 - p) + chance[:-1] * p
        chance[0] *= 1 - p
    radius = (threshold + 1) // 2
    rows = n * sum(comb(len(bits), i) for i in range(radius + 1))
    return 4e-6 * rows + 4e-9 * n * n / 2 * chance[:2 * radius + 1].sum() * (2 * radius + 1)


def choose_parts(joint: np.ndarray, n: int, max_bits: int) -> list[tuple[list[int], int]]:
    """The parts and thresholds with the least estimated work; the thresholds sum to max_bits - parts + 1."""
    best, best_work = [], float("inf")
    for parts in range(1, max_bits + 3):
        groups = group_bits(joint, n, parts)
        plans = {0: (0.0, [])}  # sum of threshold + 1 so far -> least work and its thresholds
        for group in groups:
            work = [_part_work(joint, n, group, t) for t in range(-1, max_bits + 1)]
            following: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in plans.items():
                for step in range(max_bits + 2 - used):
                    option = (cost + work[step], [*chosen, step - 1])
                    if option < following.get(used + step, (float("inf"), [])):
                        following[used + step] = option
            plans = following
        cost, thresholds = plans[max_bits + 1]
        if cost < best_work:
            best, best_work = list(zip(groups, thresholds)), cost
    return [(bits, t) for bits, t in best if t >= 0]


def _keys(parts: list[tuple[list[int], int]]):
    """A task function that emits each fingerprint once per part and pattern within half the part's threshold.

    Two fingerprints within t bits in a part share a pattern within (t + 1) // 2 bits of both.
    """
    masks = []
    for number, (bits, threshold) in enumerate(parts):
        whole = sum(1 << b for b in bits)
        flips = [sum(1 << b for b in chosen) for r in range((threshold + 1) // 2 + 1) for chosen in combinations(bits, r)]
        masks.append((number, np.uint64(whole), np.array(flips, np.uint64)))

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw, node = batch["fingerprint"].to_numpy(np.int64).view(np.uint64), batch["node"].to_numpy()
            for number, whole, flips in masks:
                for first in range(0, len(flips), 64):
                    few = flips[first:first + 64]
                    yield pd.DataFrame({
                        "part": number, "key": ((raw & whole)[:, None] ^ few).ravel().view(np.int64),
                        "fingerprint": np.repeat(raw.view(np.int64), len(few)), "node": np.repeat(node, len(few))})
    return emit


def spanning_links(values: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``max_bits`` bits, fewer than there are values.

    Breadth-first: each reached value is compared with those not reached yet, so a dense
    group of copies shrinks at once instead of yielding all its pairs.
    """
    out, rest = [], np.arange(len(values))
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(values[rest] ^ values[at]) <= max_bits
            if near.any():
                found = rest[near]
                out += [(int(nodes[at]), int(node)) for node in nodes[found]]
                queue += found.tolist()
                rest = rest[~near]
    return out


def links_within(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (u, v) between nodes whose distinct fingerprints differ in at most ``max_bits`` bits.

    Not all such pairs are listed, but every one of them is connected by
    listed links.  A bucket of more than ``BLOCK`` fingerprints is cut into
    blocks and every two blocks meet in a task of their own.
    """
    n = fingerprints.count()
    parts = choose_parts(bit_statistics(fingerprints), n, max_bits)
    rows = fingerprints.select("fingerprint", "node").mapInPandas(
        _keys(parts), "part int, key long, fingerprint long, node long")
    blocks = rows.groupBy("part", "key").count().where(F.col("count") > BLOCK).select(
        "part", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        rows.join(blocks, ["part", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .select("part", "key", "fingerprint", "node", own.alias("own"), other.alias("other"))
        .select("part", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                "fingerprint", "node")
    )
    keys = ["part", "key", "a", "b"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[int, int]] = []
        for group in complete_groups(batches, keys):
            if len(group["node"]) > 1:
                found += spanning_links(group["fingerprint"].view(np.uint64), group["node"], max_bits)
            if len(found) > 50_000:
                yield pd.DataFrame(found, columns=["u", "v"])
                found = []
        yield pd.DataFrame(found, columns=["u", "v"], dtype="int64")

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(link, "u long, v long")


def with_component(marked: DataFrame, node: str = "doc_id", max_bits: int = 4) -> DataFrame:
    """Add ``component_id`` to rows with a ``fingerprint``: the smallest ``node``, a number, reachable over links.

    ``marked`` is read twice and should be materialized.
    """
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min(node).alias("node")))
    components = connected_components(links_within(distinct.where(F.col("node").isNotNull()), max_bits))
    named = distinct.join(components, "node", "left").select(
        F.col("fingerprint").alias("_fp"), F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, F.col("fingerprint") == F.col("_fp")).drop("_fp")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row: the smallest doc_id reachable over links.

    Equal fingerprints are collapsed to their smallest doc_id first, so
    exact copies cost one row per task.  A null text counts as one without
    words; rows without a doc_id get their group's id but never name it,
    and a group of only such rows has a null component.
    """
    marked = materialize(with_fingerprint(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"))
    return with_component(marked, max_bits=max_bits)


def fingerprint_text(column: str = "fingerprint"):
    """The fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near copies: of each group the document with the smallest id stays.

    Exact repeats of that row are dropped too.  Rows without a doc_id cannot be compared by id and stay.
    """
    groups = near_duplicate_groups(docs.where(F.col("doc_id").isNotNull()), shingle, max_bits)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_keep")).distinct()
    kept = docs.join(first, F.col("doc_id") == F.col("_keep"), "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))
