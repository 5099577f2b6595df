"""The ordered operators agree with a direct computation, including a key that holds most rows."""

import random

import pytest
from pyspark.sql import functions as F

from crease.operators import sequence


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # key "hot" holds about two thirds of all rows; one row has a null key
        key = "hot" if rnd.random() < 0.66 else f"k{rnd.randint(0, 20)}"
        if i == 17:
            key = None
        rows.append((key, rnd.randint(0, 300), i, rnd.choice([0, 1, None])))
    return rows


def _expected(rows):
    out = {}
    by_key = {}
    for key, day, idx, v in rows:
        by_key.setdefault(key, []).append((day, idx, v))
    for key, items in by_key.items():
        items.sort()
        acc = 0
        for p, (day, idx, v) in enumerate(items):
            out[idx] = (p, acc)
            acc += v or 0
    return out


@pytest.mark.parametrize("bounded", [False, True])
def test_running_totals_match_direct_computation(spark, bounded):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, day int, idx int, v int")
    got = sequence.running_totals(df, ["key"], ["day", "idx"], ["v"], bounded=bounded).select("idx", "pos", "v_before").collect()
    want = _expected(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r["pos"], r["v_before"]) == want[r["idx"]]


def test_trailing_join_sees_only_previous_rows(spark):
    rows = [("a", p, p % 2) for p in range(12)] + [("b", 0, 1)]
    df = spark.createDataFrame(rows, "key string, pos long, win int")
    got = sequence.trailing_join(df, df, ["key"], "pos", 3, [F.sum("win").alias("s"), F.count(F.lit(1)).alias("c")])
    res = {(r["key"], r["pos"]): (r["s"], r["c"]) for r in got.collect()}
    assert res[("a", 0)] == (None, None)
    assert res[("a", 1)] == (0, 1)
    assert res[("a", 5)] == (0 + 1 + 0, 3)
    assert res[("b", 0)] == (None, None)


def test_before_date_totals_exclude_same_day(spark):
    rows = [("v", 1, 1), ("v", 1, 0), ("v", 2, 1), ("w", 2, 1), ("v", 5, 1)]
    df = spark.createDataFrame(rows, "k string, d int, x int")
    got = {(r["k"], r["d"]): (r["n_before"], r["x_before"]) for r in
           sequence.before_date_totals(df, ["k"], "d", ["x"]).collect()}
    assert got == {("v", 1): (0, 0), ("v", 2): (2, 1), ("v", 5): (3, 2), ("w", 2): (0, 0)}


def test_asof_totals_probe_between_days(spark):
    ev = spark.createDataFrame([("v", 1, 1), ("v", 3, 1), ("v", 3, 0)], "k string, d int, x int")
    probes = spark.createDataFrame([("v", 3), ("v", 4), ("u", 9)], "k string, d int")
    got = {(r["k"], r["d"]): (r["n_before"], r["x_before"]) for r in
           sequence.asof_totals(ev, probes, ["k"], "d", ["x"]).collect()}
    assert got == {("v", 3): (1, 1.0), ("v", 4): (3, 2.0), ("u", 9): (0, 0.0)}


def test_first_n_keeps_latest_rows(spark):
    rows = [("t", d, f"m{d}") for d in range(30)] + [("s", 1, "x")]
    df = spark.createDataFrame(rows, "team string, d int, m string")
    got = sequence.first_n(df, ["team"], [F.col("d").desc()], 3).collect()
    assert sorted((r["team"], r["rank"], r["d"]) for r in got) == [
        ("s", 1, 1), ("t", 1, 29), ("t", 2, 28), ("t", 3, 27)]
