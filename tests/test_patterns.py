from itertools import combinations

import numpy as np
import pytest

from crease.plans import patterns
from crease.sources.raw import Tables


def test_rules_equal_a_count_of_all_combinations(spark, sf001, tmp_path):
    baskets = patterns.winning_baskets(Tables(spark, sf001)).toPandas()
    sets = [frozenset(items) for items in baskets["items"]]
    assert all(len({i.split("=")[0] for i in s}) == len(s) and {"toss=won", "toss=lost"} & s for s in sets)
    counts = {}
    for s in sets:
        for size in range(1, len(s) + 1):
            for part in combinations(sorted(s), size):
                counts[part] = counts.get(part, 0) + 1
    want = {}
    for whole, n in counts.items():
        for item in whole if len(whole) > 1 and 20 * n >= len(sets) else ():
            rest = tuple(i for i in whole if i != item)
            if 5 * n >= 3 * counts[rest]:
                want[rest, item] = (n, n / counts[rest], n / counts[rest] / (counts[item,] / len(sets)))
    rows = patterns.winning_patterns(spark, sf001).collect()
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["matches"], r["confidence"], r["lift"]) for r in rows}
    assert want and len(rows) == len(want) and got.keys() == want.keys()
    assert all(got[rule] == pytest.approx(want[rule]) for rule in want)


def test_players_lie_in_the_nearest_group(spark, sf001):
    df = patterns.player_clusters(spark, sf001).toPandas()
    assert df.player.is_unique and set(df.cluster) == set(range(4)) and not df.isna().any().any()
    x = df[patterns.FIGURES].astype(float).to_numpy()
    z = (x - x.mean(0)) / x.std(0)
    centres = np.array([z[df.cluster == c].mean(0) for c in range(4)])
    gaps = np.sqrt(((z[:, None] - centres) ** 2).sum(2))
    own = gaps[np.arange(len(df)), df.cluster]
    assert np.allclose(own, df.distance) and (own <= gaps.min(1) + 1e-9).mean() >= 0.99


def test_few_different_figures(spark):
    # figures made up for the test
    rows = spark.createDataFrame([("a", 1, 5.0), ("b", 1, 5.0), ("c", 2, 5.0), ("d", 9, 5.0), ("e", 20, 5.0)],
                                 "player string, runs long, rate double")
    got = {r["player"]: r["cluster"] for r in patterns.group_by_figures(rows, ["runs", "rate"], 4).collect()}
    assert got["a"] == got["b"] and len(set(got.values())) == 4
    assert patterns.group_by_figures(rows.limit(0), ["runs", "rate"], 4).count() == 0
