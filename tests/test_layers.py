import pytest

from crease.plans import layers, scope
from crease.sources.raw import Tables
from tests.oracle import assert_matches_sql

CASES = [
    (layers.fact_ball, layers.FACT_BALL_SQL),
    (layers.mart_batting, layers.MART_BATTING_SQL),
    (layers.mart_bowling, layers.MART_BOWLING_SQL),
    (layers.team_form, layers.TEAM_FORM_SQL),
    (layers.canonicalize_names, layers.CANONICALIZE_NAMES_SQL),
    (layers.innings_pair, layers.INNINGS_PAIR_SQL),
    (layers.run_race, layers.RUN_RACE_SQL),
    (layers.innings_state, layers.INNINGS_STATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_layer_query_matches_sql(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), layers.layer_sql(sql), odd)


def test_build_silver_and_gold_write_tables(spark, odd, tmp_path):
    silver = layers.build_silver_to(spark, odd, str(tmp_path / "silver"))
    assert_matches_sql(silver, layers.layer_sql(layers.SILVER_MATCHES_SQL), odd)
    gold = layers.build_gold_to(spark, odd, str(tmp_path / "gold"))
    assert_matches_sql(gold, layers.layer_sql(layers.GOLD_MATCHES_SQL), odd)
    for name in ["fact_deliveries", "mart_batting_stats", "mart_bowling_stats", "mart_team_form"]:
        assert spark.read.parquet(str(tmp_path / "gold" / name)).count() > 0


def test_gold_deals_out_the_balls_once_and_its_marts_match_sql(spark, odd, tmp_path, monkeypatch):
    dealt, balls = [], scope.balls
    monkeypatch.setattr(scope, "balls", lambda *args: dealt.append(1) or balls(*args))
    layers.write_gold(Tables(spark, odd), str(tmp_path))
    assert len(dealt) == 1
    for name, sql in [("mart_batting_stats", layers.MART_BATTING_SQL), ("mart_bowling_stats", layers.MART_BOWLING_SQL)]:
        assert_matches_sql(spark.read.parquet(str(tmp_path / name)), layers.layer_sql(sql), odd)
