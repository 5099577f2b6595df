import itertools
import random

import numpy as np
import pytest

from crease.llm import minhash

DOCS = "doc_id long, text string, extra string"


def plain_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def plain_groups(rows):
    """Smallest reachable id per document, by comparing every two sets."""
    sets = {doc_id: plain_set(text) for doc_id, text, *_ in rows}
    label = {doc_id: doc_id for doc_id in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {doc_id: (len(sets[doc_id]), label[doc_id]) for doc_id in sets}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("block", [minhash.BLOCK, 500])
def test_groups_match_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)  # small blocks: crowded buckets are cut
    rng = random.Random(5)
    rows, doc_id = [], itertools.count(1)
    for length in (6, 20, 60, 150, 150, 400):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        for _ in range(25):
            rows.append((next(doc_id), " ".join(edited(rng, base, rng.randrange(1 + length // 15))), "x"))
            base = edited(rng, base, 1) if rng.random() < 0.3 else base  # chains that drift away from their start
    rng.shuffle(rows)
    found = minhash.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(rows)
    assert len({group for _, group in plain_groups(rows).values()}) > 10


def test_every_coordinate_fills_and_estimates_similarity():
    rng = np.random.default_rng(2)
    errors = []
    for size in (1, 2, 7, 50, 5000):
        for _ in range(40):
            both = rng.integers(0, 1 << 63, size, np.uint64)
            left, right = (np.concatenate([both, rng.integers(0, 1 << 63, size // 4, np.uint64)]) for _ in range(2))
            a, b = (minhash.sketch(np.unique(s)).view(np.uint16) for s in (left, right))
            assert len(a) == minhash.SIZE
            errors.append((a == b).mean() - size / (size + 2 * (size // 4)))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.05


def test_odd_rows(spark):
    """Made-up rows: no text, no words, copies in other case and spacing, a repeated row, no id, a very long text."""
    long_text = " ".join(f"word{i}" for i in range(30_000))
    rows = [(8, "One two  three", "a"), (3, "one TWO three", "b"), (4, None, "a"), (5, " \n", "a"), (6, "", None),
            (9, long_text, "a"), (9, long_text, "a"), (10, long_text + " end", "a"), (None, long_text, "a"), (12, "one", "a")]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("extra", "component_id")
    found = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in minhash.near_duplicate_groups(docs).collect()), key=str)
    assert found == sorted([(8, 1, 3), (3, 1, 3), (4, 0, 4), (5, 0, 5), (6, 0, 6), (9, 29_997, 9), (9, 29_997, 9),
                            (10, 29_998, 9), (None, 29_997, 9), (12, 1, 12)], key=str)
    assert minhash.near_duplicate_groups(docs.limit(0)).collect() == []
