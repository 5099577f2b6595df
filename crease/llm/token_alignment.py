"""Alignment of two tokenizers over the same bytes, and how firmly their tokens go together.

Both tokenizers cut a text into tokens whose bytes add up to the text.  Where
a token of each ends at the same byte, a group ends.  Mostly one token of one
side meets one of the other, so the lists of token ends agree over long
stretches at a fixed shift between their positions; these are jumped over by
comparing slices of doubling length.  Only the groups between are walked token
by token, and each sets the shift for the next stretch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm.common import in_small_batches, per_text, staged

LONGEST = 64  # characters of a chunk worth remembering
REMEMBERED = 200_000  # chunks that a worker remembers
BLANK = "▁"  # how pieces write a blank

# A chunk ends where a blank follows a visible character: no token of either tokenizer crosses such a place.
# A blank at the very end stays with its chunk.
CHUNK_END = re.compile(r"(?<=\S) (?!\Z)")


def groups(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int, bool]]:
    """Cut two ascending lists of ends, equal in their last, at their common ends.

    Yields (i, i2, j, j2, single): a[i:i2] goes with b[j:j2], as one group or, if ``single``, as a
    stretch of groups with one token on each side.
    """
    i = j = 0
    n = len(a)
    while i < n:
        width, begin, shift = 1, i, j - i
        while width and i < n:  # double while the slices agree, then halve down to the first difference
            if a[i:i + width] == b[i + shift:i + shift + width]:
                i = min(i + width, n)
                width *= 2
            else:
                while width > 1:
                    width //= 2
                    if a[i:i + width] == b[i + shift:i + shift + width]:
                        i += width
                width = 0
        j = i + shift
        if i > begin:
            yield begin, i, begin + shift, j, True
        if i < n:
            i2, j2 = i + 1, j + 1
            while a[i2 - 1] != b[j2 - 1]:
                if a[i2 - 1] < b[j2 - 1]:
                    i2 += 1
                else:
                    j2 += 1
            yield i, i2, j, j2, False
            i, j = i2, j2


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others follow in order from code point 256.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenizerPair:
    """Both tokenizers in one worker; what they make of common chunks is remembered."""

    def __init__(self, bytes_file: str, pieces_file: str):
        self.a = Tokenizer.from_file(bytes_file)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        byte_of = _byte_of()
        self.a_bytes = {i: bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
                        for token, i in self.a.get_vocab(with_added_tokens=True).items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(BLANK, " ").encode()
                        for i, piece in enumerate(pieces)]
        self.chunked = not any(BLANK in piece.lstrip(BLANK) for piece in pieces)
        self.known: dict[str, tuple[int, int, str, bytes]] = {}

    def encode(self, text: str) -> tuple[list[int], list[int], list[int], list[int]] | None:
        """Ids and token ends of a blank and ``text`` in both, or None where their bytes are not those of the text."""
        a, b = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        whole = b" " + text.encode()
        if b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            return None
        return a, b, list(accumulate(map(len, a_parts))), list(accumulate(map(len, b_parts)))

    def aligned(self, chunks: list[str]) -> dict[str, tuple[int, int, str, bytes]] | None:
        """Align the chunks as one text; per chunk the tokens of both sides, the groups, and the linked pairs of ids.

        A pair is a 64-bit number with the first id in its upper half.
        """
        found = self.encode(" ".join(chunks))
        if found is None:
            return None
        a, b, a_ends, b_ends = found
        a_names, b_names = list(map(str, a)), list(map(str, b))
        names: list[str] = []  # per group its ids as text, the byte at which it ends, and its number of links
        ends: list[int] = []
        sizes: list[int] = []
        left: list[int] = []
        right: list[int] = []
        for i, i2, j, j2, single in groups(a_ends, b_ends):
            if single:
                names += map("|".join, zip(a_names[i:i2], b_names[j:j2]))
                ends += a_ends[i:i2]
                sizes += [1] * (i2 - i)
                left += a[i:i2]
                right += b[j:j2]
            else:
                names.append(",".join(a_names[i:i2]) + "|" + ",".join(b_names[j:j2]))
                ends.append(a_ends[i2 - 1])
                sizes.append((i2 - i) * (j2 - j))
                for x in a[i:i2]:
                    left += [x] * (j2 - j)
                    right += b[j:j2]
        pairs = (np.array(left, np.int64) << 32 | np.array(right, np.int64)).tobytes()
        # a chunk ends with a group, so its share of each list follows from where its last byte lies
        last = np.cumsum([1 + len(chunk.encode()) for chunk in chunks])
        cuts = [np.concatenate([[0], np.searchsorted(side, last) + 1]) for side in (a_ends, b_ends, ends)]
        n_a, n_b = (np.diff(cut).tolist() for cut in cuts[:2])
        group = cuts[2].tolist()
        link = (8 * np.concatenate([[0], np.cumsum(sizes)])[cuts[2]]).tolist()
        return {chunk: (n_a[k], n_b[k], ";".join(names[group[k]:group[k + 1]]), pairs[link[k]:link[k + 1]])
                for k, chunk in enumerate(chunks)}

    def __call__(self, text: str) -> list[tuple[int, int, str, bytes]] | None:
        """What ``aligned`` says of each chunk of the text in turn; only chunks not met lately are aligned."""
        chunks, known = CHUNK_END.split(text) if self.chunked else [text], self.known
        fresh = [chunk for chunk in dict.fromkeys(chunks) if chunk not in known]
        if fresh:
            found = self.aligned(fresh)
            if found is None:
                return None
            known.update(found)
        out = [known[chunk] for chunk in chunks]
        for chunk in fresh:
            if len(chunk) > LONGEST:
                del known[chunk]
        if len(known) > REMEMBERED:
            known.clear()
        return out


@lru_cache(maxsize=2)
def _pair(bytes_file: str, pieces_file: str) -> TokenizerPair:
    return TokenizerPair(bytes_file, pieces_file)


def align(text: str, tokenize: TokenizerPair) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
    """Tokens of both sides, groups, links, the groups' digest, and the linked pairs of ids with their numbers."""
    found = tokenize(text) if text else None
    if found is None:
        return 0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
    n_a, n_b, names, links = zip(*found)
    whole, links = ";".join(names), np.frombuffer(b"".join(links), np.int64)
    pairs, times = np.unique(links, return_counts=True)
    return sum(n_a), sum(n_b), whole.count("|"), len(links), sha256(whole.encode()).hexdigest(), pairs, times


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): how many rows hold each pair linked, and whether no pair with the same first id has more."""
    counts = staged(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    first = lambda: F.shiftright("pair", 32)
    most = counts.groupBy(first().alias("a")).agg(F.max("n").alias("most"))
    return counts.join(most, first() == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _sums(common: np.ndarray):
    """Sum the counts of each row's links over the common pairs; the others are handed back."""
    def run(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        sizes = pairs.map(len).to_numpy()
        owner = np.repeat(np.arange(len(pairs)), sizes)
        keys = np.concatenate([np.empty(0, np.int64), *pairs])
        often = np.concatenate([np.empty(0, np.int64), *times])
        table, n, best = common.value
        at = np.searchsorted(table, keys)
        known = table[at] == keys
        n_best, total = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        np.add.at(n_best, owner[known], (often * best[at])[known])
        np.add.at(total, owner[known], (often * n[at])[known])
        rare = ~known
        cuts = np.cumsum(np.bincount(owner[rare], minlength=len(pairs)))[:-1] if len(pairs) else []
        return pd.DataFrame({"n_best": n_best, "count_sum": total, "pairs": np.split(keys[rare], cuts),
                             "times": np.split(often[rare], cuts)})
    return F.pandas_udf(run, "n_best long, count_sum long, pairs array<long>, times array<long>")


@in_small_batches
def align_documents(docs: DataFrame, folder: str | None = None, bytes_file: str = "byte_bpe_50k.json",
                    pieces_file: str = "piece_bpe_32k.model", table_size: int = 200_000) -> DataFrame:
    """Add to each row how the tokens of two tokenizers for its whole text go together.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups between common ends and ``n_links`` the pairs of
    tokens that share a group.  A pair of ids counts as often as rows hold it linked: ``n_best`` is the number of links
    whose count no other pair with the same first id exceeds, ``count_sum`` the sum of counts over all links, and
    ``groups_sha256`` digests the groups.  The files lie in ``folder``, by default ``TOKENIZER_DIR``, which all workers see.

    The ``table_size`` most frequent pairs are looked up in a broadcast table, the others by a join, which no
    common pair can crowd.  A text that is null or empty, or whose bytes a tokenizer does not keep, has no tokens:
    all numbers are 0 and the digest is ''.  Repeated rows count each; columns named like a result are replaced.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, bytes_file), os.path.join(folder, pieces_file)
    results = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in results]
    measure = per_text(lambda raw: align(raw.decode("utf-8", "replace"), _pair(*files)),
                       "n_a long,n_b long,n_groups long,n_links long,groups_sha256 string,"
                       "pairs array<long>,times array<long>")
    aligned = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("in"),
                                 measure("text").alias("m")).select("row", "in", "m.*"), "aligned-texts")
    counts = staged(pair_counts(aligned), "linked-pairs")
    top = counts.orderBy(F.desc("n"), "pair").limit(table_size).toPandas().sort_values("pair")
    common = docs.sparkSession.sparkContext.broadcast((  # closed by a number above all pairs, so that every search ends inside
        np.append(top["pair"].to_numpy(np.int64), np.iinfo(np.int64).max), np.append(top["n"].to_numpy(np.int64), 0),
        np.append(top["best"].to_numpy(bool), False)))
    summed = staged(aligned.withColumn("s", _sums(common)("pairs", "times")).drop("pairs", "times").select("*", "s.*").drop("s"),
                    "common-links")
    rare = summed.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", "p.*")
    rest = rare.join(counts, F.col("pairs") == F.col("pair")).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"),
        F.sum(F.col("times") * F.col("n")).alias("rare_sum"))
    return summed.join(rest, "row", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("rare_best", F.lit(0)),
        "count_sum": F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))}).select("in.*", *results)
