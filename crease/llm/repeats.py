"""Removal of long passages that an earlier document already holds, byte by byte.

A passage counts as repeated where a string of ``window`` bytes also starts in
a document with a smaller id.  Texts are cut into runs of neighbouring
windows that share the smallest hash of their inner 24-byte strings: equal
windows have equal hashes, so all their occurrences meet under one key, and
keys seen in a single document drop out before any text moves.  Under each key
the distinct runs form an enhanced suffix array; a stack scan over its common
prefixes walks the tree of prefix intervals, and those whose occurrences are
preceded by different bytes are the maximal repeats, listed with all their
occurrences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEED = 24  # bytes hashed together
LONGEST_RUN = 64  # windows
SPAN = 1 << 16  # more than the length of any run
FILTER_BITS = 44  # of a key, kept while looking for documents that share it
_POWERS = [np.uint64(pow(0x9E3779B97F4A7C15, 1 << step, 1 << 64)) for step in range(4)]
_BYTE_HASHES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64)


def window_keys(text: bytes, window: int) -> np.ndarray:
    """For every window of a text the smallest hash among its inner strings of ``SEED`` bytes."""
    if len(text) < window:
        return np.empty(0, np.uint64)
    hashes = [_BYTE_HASHES[np.frombuffer(text, np.uint8)]]
    for step, power in enumerate(_POWERS):  # hashes of 2, 4, 8 and 16 bytes
        hashes.append(hashes[-1][:-1 << step] * power + hashes[-1][1 << step:])
    grams = hashes[4][:-8] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[3][16:]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    width, covered = window - SEED + 1, 1
    while 2 * covered <= width:
        grams, covered = np.minimum(grams[:-covered], grams[covered:]), 2 * covered
    rest = width - covered
    return np.minimum(grams[:-rest], grams[rest:]) if rest else grams


def runs(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, first window, end) of the runs of windows with one key, at most ``LONGEST_RUN`` windows long."""
    keys = window_keys(text, window)
    if not len(keys):
        return keys, np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    lengths = np.diff(np.append(starts, len(keys)))
    if lengths.max() > LONGEST_RUN:
        pieces = -(-lengths // LONGEST_RUN)
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + within * LONGEST_RUN
    return keys[starts], starts, np.append(starts[1:], len(keys))


def maximal_repeats(texts: list[bytes], shortest: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(length, [(text, offset), ...]) of every maximal repeat of at least ``shortest`` bytes.

    A repeat is maximal when its occurrences neither all go on with the same
    byte nor all follow the same byte; the start and end of a text count as
    different from any byte and from each other.
    """
    suffixes = sorted((text[at:], number, at) for number, text in enumerate(texts) for at in range(len(text) - shortest + 1))
    stack: list[list] = []  # open intervals: [common prefix, first suffix]
    before = b""
    for place in range(len(suffixes) + 1):
        shared = 0
        if 0 < place < len(suffixes):
            here = suffixes[place][0]
            limit = min(len(before), len(here))
            if before[:limit] == here[:limit]:
                shared = limit
            elif before[:shortest] == here[:shortest]:
                low, high = shortest, limit
                while high - low > 1:
                    middle = (low + high) // 2
                    low, high = (middle, high) if before[:middle] == here[:middle] else (low, middle)
                shared = low
        first = place - 1
        while stack and stack[-1][0] > shared:
            length, first = stack.pop()
            members = [(number, at) for _, number, at in suffixes[first:place]]
            preceding = {texts[number][at - 1] if at else -1 - number for number, at in members}
            if len(preceding) > 1:
                yield length, members
        if shared >= shortest and (not stack or stack[-1][0] < shared):
            stack.append([shared, first])
        if place < len(suffixes):
            before = suffixes[place][0]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def earlier_spans(rows: Iterable[tuple[bytes, int, int, int]], window: int) -> Iterator[tuple[int, int, int, int]]:
    """(doc, text id, start, end) of what smaller documents hold too; ``rows`` of one key, by ascending document.

    Rows are read once and in passing.  A run that a smaller document has in
    full is settled at once, so copies take no memory however many there are;
    only distinct runs enter the suffix array.
    """
    first, places = {}, {}
    for text, doc, text_id, start in rows:
        if first.setdefault(text, doc) < doc:
            yield doc, text_id, start, start + len(text)
        else:
            places.setdefault(text, []).append((text_id, start))
    texts = list(first)
    if len(texts) > 1:
        docs = list(first.values())
        held: dict[int, list[tuple[int, int]]] = {}
        for length, members in maximal_repeats(texts, window):
            earliest = min(docs[number] for number, _ in members)
            for number, at in members:
                if docs[number] > earliest:
                    held.setdefault(number, []).append((at, at + length))
        for number, spans in held.items():
            for begin, end in merged(spans):
                for text_id, start in places[texts[number]]:
                    yield docs[number], text_id, start + begin, start + end


def _parts(batch: pd.DataFrame, most: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """The rows of a batch in parts of about ``most`` bytes of text."""
    sizes = batch["text"].map(len).to_numpy()
    for _, part in batch.groupby((np.cumsum(sizes) - sizes) // most):
        yield part


def _text_id(text: bytes) -> int:
    return xxhash.xxh32_intdigest(text)


def whole_copies(texts: DataFrame, window: int) -> DataFrame:
    """(copy, digests): documents whose whole text, of at least ``window`` bytes, a smaller document has too."""
    hashed = texts.where(F.length("text") >= window).select("doc_id", F.md5("text").alias("digest"))
    first = hashed.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return (hashed.join(first, "digest").where(F.col("doc_id") > F.col("first")).groupBy(F.col("doc_id").alias("copy"))
            .agg(F.collect_set("digest").alias("digests")))


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """(doc, text_ids, places): per document the stretches of bytes that smaller documents hold.

    A place is start * SPAN + length; the text ids tell texts with one doc_id apart.
    """
    def document_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _parts(batch):
                keys = [np.unique(window_keys(text, window) >> np.uint64(64 - FILTER_BITS)) for text in part["text"]]
                yield pd.DataFrame({"key": np.concatenate(keys).astype(np.int64),
                                    "doc": np.repeat(part["doc_id"].to_numpy(), list(map(len, keys)))})

    def shared_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _parts(batch):
                found, cuts = [], []
                for text, shared in zip(part["text"], part["keys"]):
                    keys, starts, ends = runs(text, window)
                    wanted = np.isin((keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64), shared)
                    found.append((keys[wanted], starts[wanted]))
                    cuts += [text[a:b + window - 1] for a, b in zip(starts[wanted].tolist(), ends[wanted].tolist())]
                counts = [len(keys) for keys, _ in found]
                yield pd.DataFrame({
                    "key": np.concatenate([keys for keys, _ in found]).view(np.int64),
                    "doc": np.repeat(part["doc_id"].to_numpy(), counts),
                    "text_id": np.repeat(np.fromiter(map(_text_id, part["text"]), np.int64, len(part)), counts),
                    "start": np.concatenate([starts for _, starts in found]), "run": cuts})

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, out = ["doc", "text_id", "place"], []
        rows = (row for batch in batches for row in zip(batch["key"].tolist(), batch["run"], *(
            batch[c].tolist() for c in ("doc", "text_id", "start"))))
        for _, group in groupby(rows, itemgetter(0)):
            for doc, text_id, start, end in earlier_spans((row[1:] for row in group), window):
                out.append((doc, text_id, start * SPAN + end - start))
                if len(out) == 50_000:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
        yield pd.DataFrame(out, columns=columns, dtype="int64")

    same_key = Window.partitionBy("key")
    shared = (
        texts.mapInPandas(document_keys, "key long, doc long")
        .withColumn("shared", F.min("doc").over(same_key) < F.max("doc").over(same_key)).where("shared")
        .groupBy("doc").agg(F.collect_set("key").alias("keys"))
    )
    found = texts.join(shared.hint("shuffle_hash"), F.col("doc_id") == F.col("doc")).select("doc_id", "text", "keys").mapInPandas(
        shared_runs, "key long, doc long, text_id long, start long, run binary")
    return (
        found.repartition("key").sortWithinPartitions("key", "doc")
        .mapInPandas(settle, "doc long, text_id long, place long")
        .repartition("doc").groupBy("doc").agg(F.collect_list("text_id").alias("text_ids"), F.collect_list("place").alias("places"))
    )


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, ``n_bytes``, the ``remaining`` bytes and the removed ``spans`` of each document, one row per input row.

    Every byte inside a string of ``window`` (32 to 60,000) bytes that also
    starts in a document with a smaller doc_id is removed; strings are judged
    on the input, never across documents.  A null text is empty.  Rows with
    the same id are no repeats of each other, and a row without an id takes
    no part and keeps its text.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, copied, text_ids, places in zip(*(batch[c] for c in ("id", "text", "copied", "text_ids", "places"))):
                spans = [(0, len(text))] if copied else []
                if places is not None and not copied:
                    own = places[text_ids == _text_id(text)]
                    spans = merged(list(zip((own // SPAN).tolist(), (own // SPAN + own % SPAN).tolist())))
                bounds = [0, *(at for span in spans for at in span), len(text)]
                rest = b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
                rows.append((doc, len(text), rest, [{"start": a, "end": b} for a, b in spans]))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "remaining", "spans"])

    # All joins are on doc_id and hash the narrow side, so the texts are dealt out once and no join sorts them.
    everything = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    texts = everything.where(F.col("doc_id").isNotNull())
    flagged = texts.join(whole_copies(texts, window).hint("shuffle_hash"), F.col("doc_id") == F.col("copy"), "left").select(
        "doc_id", "text", F.coalesce(F.array_contains("digests", F.md5("text")), F.lit(False)).alias("copied"))
    spans = repeated_spans(flagged.where(~F.col("copied")).select("doc_id", "text"), window)
    joined = flagged.join(spans.hint("shuffle_hash"), F.col("doc_id") == F.col("doc"), "left").select(
        F.col("doc_id").cast("string").alias("id"), "text", "copied", "text_ids", "places")
    nothing = F.lit(None).cast("array<long>")
    nameless = everything.where(F.col("doc_id").isNull()).select(
        F.lit(None).cast("string"), "text", F.lit(False), nothing, nothing)
    return joined.union(nameless).mapInPandas(
        cut, "doc_id string, n_bytes long, remaining binary, spans array<struct<start: long, end: long>>"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))
