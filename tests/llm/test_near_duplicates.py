import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import simhash
from crease.llm.components import connected_components

DOCS = "doc_id long, text string, source string"


def plain_groups(pairs, nodes):
    """Smallest reachable node of each node, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_match_plain_relabelling(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(i, i + 1) for i in range(300, 360)]
    found = connected_components(spark.createDataFrame(pairs, "u long, v long")).collect()
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    assert {(r.node, r.component) for r in found} == set(plain_groups(pairs, linked).items())
    assert len(found) == len(linked)


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "u long, v long")).collect() == []


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    """Spark's own xxhash64 is XXH64 with seed 42, so it can check the shingle hashes."""
    text = "The quick  Brown\tfox jumps\nover the lazy dog again and again and again É É"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)]
    hashes = [r.h % (1 << 64) for r in spark.createDataFrame([(s,) for s in shingles], "s string")
              .select(F.xxhash64("s").alias("h")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) % (1 << 64) == expected
    assert simhash.fingerprint(b" \n ") == 0


@pytest.mark.parametrize("max_bits", [0, 2, 4])
def test_links_connect_exactly_what_lies_within_the_distance(spark, max_bits, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 40)  # so that crowded buckets are cut into blocks
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(150)}
    for base in list(values)[:12]:
        for _ in range(15):
            values.add(base ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 7))}))
    values = sorted(values)
    signed = [(int(np.uint64(v).astype(np.int64)), i) for i, v in enumerate(values)]
    links = simhash.links_within(spark.createDataFrame(signed, "fingerprint long, node long"), max_bits).collect()
    close = [(i, j) for i, j in itertools.combinations(range(len(values)), 2)
             if (values[i] ^ values[j]).bit_count() <= max_bits]
    nodes = range(len(values))
    assert all((values[r.u] ^ values[r.v]).bit_count() <= max_bits for r in links)
    assert plain_groups([(r.u, r.v) for r in links], nodes) == plain_groups(close, nodes)


def test_thresholds_cover_the_distance():
    """Whatever split is chosen, its thresholds must sum so that no pair can slip through."""
    joint = np.full((64, 64), 250.0) + np.diag(np.full(64, 250.0))
    for n in (1000, 10**6, 10**9):
        parts = simhash.choose_parts(joint, n, 4)
        assert sum(t + 1 for _, t in parts) == 5
        used = [b for bits, _ in parts for b in bits]
        assert len(used) == len(set(used))


def test_groups_of_odd_rows(spark):
    """Made-up rows: copies, an empty and a null text, a repeated row and a row without an id."""
    long_text = " ".join(f"word{i}" for i in range(30_000))
    rows = [(5, "one two three four five", "a"), (2, "One  two three\tfour five", "b"), (7, "", "a"), (9, None, None),
            (11, long_text, "a"), (11, long_text, "a"), (None, long_text, "a")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("fingerprint", F.lit("clash"))
    found = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()), key=str)
    assert found == sorted([(5, 2), (2, 2), (7, 7), (9, 7), (11, 11), (11, 11), (None, 11)], key=str)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([2, 7, 11, None], key=str)
    assert simhash.near_duplicate_groups(docs.limit(0)).collect() == []
