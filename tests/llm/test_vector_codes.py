import math
import random

import numpy as np

from crease.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """The same codes with Python's own integers, one vector at a time."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])),
                  key=lambda r: r[0])
    whole = [[math.floor(4096 * float(np.float32(x))) for x in r[1]] for r in rows]
    size = len(whole[0]) // parts
    cut = [[v[p * size:(p + 1) * size] for v in whole] for p in range(parts)]
    books = [part[:entries] for part in cut]

    def near(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for x in cut[p]:
                groups.setdefault(near(x, book)[1], []).append(x)
            books[p] = [[sum(c) // len(c) for c in zip(*groups[i])] if i in groups else entry for i, entry in enumerate(book)]
    out = {}
    for i, r in enumerate(rows):
        found = [near(cut[p][i], books[p]) for p in range(parts)]
        out[r[0]] = ("".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found))
    return out, books


def test_codes_match_plain_integers(spark):
    rng = random.Random(4)
    rows = [(i * 3 % 997, [rng.gauss(0, 1) for _ in range(16)], i % 3) for i in range(300)]
    rows += [(2000 + i, rows[0][1], None) for i in range(3)]  # repeated vectors
    rows += [(5000, None, 1), (5001, [0.5] * 15 + [None], 1), (5002, [float("nan")] * 16, 1), (5003, [float("-inf")] * 16, 1)]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, VECTORS).repartition(5))
    expected, plain_books = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    assert books.entries.tolist() == plain_books


def test_products_are_exact_for_large_integers():
    rng = np.random.default_rng(1)
    for bits in (3, 20, 28):
        left, right = rng.integers(-2**bits, 2**bits, (40, 8)), rng.integers(-2**bits, 2**bits, (5, 8))
        assert (vector_codes.exact_product(left, right).astype(object) == left.astype(object) @ right.T.astype(object)).all()
    edge = np.array([[2**28, -2**28, 2**25, -2**25]])
    assert vector_codes.exact_product(edge, edge)[0, 0] == 2 * 2**56 + 2 * 2**50


def test_odd_rows(spark):
    """Fewer vectors than entries, one of another length, one too large, no id, clashing columns, an empty table."""
    rows = [(2, [1.0] * 8, 1), (1, [0.0] * 8, None), (3, [1.0] * 4, 1), (4, [3e30] * 8, 1), (None, [0.25] * 8, 2)]
    docs = spark.createDataFrame(rows, VECTORS).selectExpr("*", "'x' AS code", "'y' AS components")
    coded, books = vector_codes.compress(docs, rounds=0)
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == {
        1: ("00" * 8, 0), 2: ("01" * 8, 0), 3: (None, None), 4: (None, None), None: ("00" * 8, 8 * 1024**2)}
    assert books.entries.shape == (8, 2, 1)
    coded, _ = vector_codes.compress(docs.limit(0))
    assert coded.columns == ["vec_id", "label", "code", "error"] and coded.collect() == []
