import random

import numpy as np
import pytest

from crease.plans import impact, scope
from tests.oracle import assert_matches_sql, duck


def plain_ratings(pairs, penalty):
    """One dense least-squares solve over all players."""
    batters, bowlers = (sorted({p[i] for p in pairs}) for i in (0, 1))
    mean = sum(p[3] for p in pairs) / sum(p[2] for p in pairs)
    size = len(batters) + len(bowlers)
    left, right = penalty * np.eye(size), np.zeros(size)
    for batter, bowler, balls, runs in pairs:
        i, j = batters.index(batter), len(batters) + bowlers.index(bowler)
        left[np.ix_([i, j], [i, j])] += balls
        right[[i, j]] += runs - mean * balls
    found = mean + np.linalg.solve(left, right)
    return {("batter", b): found[i] for i, b in enumerate(batters)} | {
        ("bowler", b): found[len(batters) + i] for i, b in enumerate(bowlers)}


def made_up_pairs(seed, batters, bowlers, most_balls):
    rng = random.Random(seed)
    return [(f"p{i}", f"p{j + batters // 2}", n, rng.randint(0, 3 * n)) for i in range(batters) for j in range(bowlers)
            if rng.random() < 0.5 for n in [rng.randint(1, most_balls)]]


@pytest.mark.parametrize("most_balls", [6, 5000])
def test_ratings_equal_a_dense_solve(spark, most_balls):
    pairs = made_up_pairs(3, 14, 11, most_balls)
    rows = impact.opponent_adjusted(spark.createDataFrame(pairs, "batter string, bowler string, balls long, runs long"))
    got = {(r.role, r.player): r.rating for r in rows.collect()}
    want = plain_ratings(pairs, impact.PENALTY)
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-7


def test_no_balls_give_no_ratings(spark):
    empty = spark.createDataFrame([], "batter string, bowler string, balls long, runs long")
    assert impact.opponent_adjusted(empty).count() == 0


def test_ratings_of_tables_with_repeated_rows(spark, odd):
    pairs = duck(odd).execute(scope.SCOPED_TABLES_SQL + """
        SELECT batter, bowler, count(*), sum(runs_batter)::BIGINT FROM balls WHERE is_legal = 1 GROUP BY ALL""").fetchall()
    got = impact.player_ratings(spark, odd).toPandas()
    want = plain_ratings(pairs, impact.PENALTY)
    assert len(got) == len(want)
    assert max(abs(r.rating - want[r.role, r.player]) for r in got.itertuples()) < 1e-7
    assert got.balls.sum() == 2 * sum(p[2] for p in pairs)


def test_impact_matches_sql(spark, odd):
    assert_matches_sql(impact.player_impact(spark, odd), scope.SCOPED_TABLES_SQL + impact.PLAYER_IMPACT_SQL, odd)
