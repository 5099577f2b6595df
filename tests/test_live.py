import math

import pytest

from crease.plans import approx, features, layers, live, scope
from tests.oracle import assert_matches_sql, duck

STATE = scope.SCOPED_TABLES_SQL + layers.BALL_STATE_SQL


@pytest.mark.parametrize("query,sql", [
    (live.ball_state_training_set, STATE + live.BALL_STATE_TRAINING_SET_SQL),
    (live.live_win_prob, STATE + live.LIVE_WIN_PROB_SQL),
    (live.collapse_label, STATE + live.COLLAPSE_LABEL_SQL),
    (live.dot_ball_streaks, scope.SCOPED_TABLES_SQL + live.DOT_BALL_STREAKS_SQL),
    (features.phase_rolling_features, scope.SCOPED_TABLES_SQL + features.PHASE_ROLLING_FEATURES_SQL),
], ids=["ball_state_training_set", "live_win_prob", "collapse_label", "dot_ball_streaks", "phase_rolling_features"])
def test_ball_state_queries_match_sql(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = dict(((s, (b, w)) for s, b, w in duck(sf001).execute(scope.SCOPED_TABLES_SQL + """
        SELECT k.season, count(DISTINCT b.batter), count(DISTINCT b.bowler) FROM balls b JOIN kept k USING (match_id)
        GROUP BY k.season""").fetchall()))
    got = approx.approx_distinct_players(spark, sf001).collect()
    assert {r["season"] for r in got} == set(exact)
    for r in got:
        eb, ew = exact[r["season"]]
        assert abs(r["batters"] - eb) <= 0.05 * eb and abs(r["bowlers"] - ew) <= 0.05 * ew


def test_approx_quartiles_within_rank_bound(spark, sf001):
    totals = duck(sf001).execute(scope.SCOPED_TABLES_SQL + """
        SELECT k.venue, sum(b.runs_total) AS t FROM balls b JOIN kept k USING (match_id)
        WHERE b.innings_number = 1 GROUP BY k.venue, b.match_id""").df()
    for r in approx.approx_score_quantiles(spark, sf001).collect():
        vals = sorted(totals.loc[totals.venue == r["venue"], "t"].tolist())
        n = len(vals)
        assert r["n"] == n
        slack = max(1, int(0.01 * n))
        for p, q in [(0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
