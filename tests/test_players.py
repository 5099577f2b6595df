import pytest

from crease.plans import players, scope
from tests.oracle import assert_matches_sql

CASES = [
    (players.player_batting, players.PLAYER_BATTING_SQL),
    (players.player_bowling, players.PLAYER_BOWLING_SQL),
    (players.matchup, players.MATCHUP_SQL),
    (players.top_batters, players.TOP_BATTERS_SQL),
    (players.top_bowlers, players.TOP_BOWLERS_SQL),
    (players.best_innings, players.BEST_INNINGS_SQL),
    (players.best_spells, players.BEST_SPELLS_SQL),
    (players.batting_leaderboard, players.BATTING_LEADERBOARD_SQL),
    (players.bowling_leaderboard, players.BOWLING_LEADERBOARD_SQL),
    (players.player_trend, players.PLAYER_TREND_SQL),
    (players.batter_venue, players.BATTER_VENUE_SQL),
    (players.consistency_index, players.CONSISTENCY_INDEX_SQL),
    (players.tournament_batting, players.TOURNAMENT_BATTING_SQL),
    (players.tournament_bowling, players.TOURNAMENT_BOWLING_SQL),
    (players.scorecard, players.SCORECARD_SQL),
    (players.stat_awards, players.STAT_AWARDS_SQL),
    (players.player_match_fact, players.PLAYER_MATCH_FACT_SQL),
    (players.season_normalised, players.SEASON_NORMALISED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_player_query_matches_sql(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), scope.SCOPED_TABLES_SQL + sql, odd)
