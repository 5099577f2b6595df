import pytest

from crease.plans import scope, teams
from tests.oracle import assert_matches_sql

CASES = [
    (teams.global_kpis, teams.GLOBAL_KPIS_SQL),
    (teams.team_record, teams.TEAM_RECORD_SQL),
    (teams.team_venue_record, teams.TEAM_VENUE_RECORD_SQL),
    (teams.toss_impact, teams.TOSS_IMPACT_SQL),
    (teams.toss_best, teams.TOSS_BEST_SQL),
    (teams.annual_win_rate, teams.ANNUAL_WIN_RATE_SQL),
    (teams.h2h_summary, teams.H2H_SUMMARY_SQL),
    (teams.h2h_last_meetings, teams.H2H_LAST_MEETINGS_SQL),
    (teams.last_n_results, teams.LAST_N_RESULTS_SQL),
    (teams.bat_first_vs_chase, teams.BAT_FIRST_VS_CHASE_SQL),
    (teams.bat_vs_bowl_strength, teams.BAT_VS_BOWL_STRENGTH_SQL),
    (teams.toss_by_team, teams.TOSS_BY_TEAM_SQL),
    (teams.team_venue_pivot, teams.TEAM_VENUE_PIVOT_SQL),
    (teams.filtered_matches, teams.FILTERED_MATCHES_SQL),
    (teams.major_teams, teams.MAJOR_TEAMS_SQL),
    (teams.dataset_summary, teams.DATASET_SUMMARY_SQL),
    (teams.points_table, teams.POINTS_TABLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_team_query_matches_sql(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), scope.SCOPED_TABLES_SQL + sql, odd)


def test_filtered_matches_with_filters(spark, sf001):
    sql = scope.SCOPED_TABLES_SQL + """
    SELECT match_id, match_date, venue, winner FROM kept k
    WHERE year(match_date) BETWEEN 2010 AND 2020
      AND match_id IN (SELECT match_id FROM mteams WHERE team = (SELECT min(team) FROM mteams))"""
    first_team = teams.major_teams(spark, sf001, min_matches=1).agg({"team": "min"}).collect()[0][0]
    got = teams.filtered_matches(spark, sf001, team=first_team, year_from=2010, year_to=2020)
    assert_matches_sql(got, sql, sf001)
