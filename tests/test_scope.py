"""The shared ball steps: copies removed task by task, dismissals joined match by match."""

from __future__ import annotations

from crease.plans import scope
from crease.schemas import BALL_POSITION, schema
from crease.sources.raw import Tables


def ball_tables(spark, matches: int) -> Tables:
    """Made-up matches of three balls each, every ball landed twice."""
    fields = schema("deliveries").names
    balls = [{"match_id": str(m), "innings_number": 1, "over": 0, "ball_in_over": b, "batter": "A", "bowler": "B",
              "batting_team": "Reds"} for m in range(matches) for b in (1, 2, 3)]
    rows = [tuple(ball.get(f) for f in fields) for ball in balls * 2]
    return Tables(spark, "", {"deliveries": spark.createDataFrame(rows, schema("deliveries"))})


def test_balls_are_dealt_to_more_tasks_as_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(scope, "BALLS_PER_TASK", 10)
    for matches, tasks in ((50, 31), (100, 61)):
        t = ball_tables(spark, matches)
        kept = spark.createDataFrame([(str(m),) for m in range(matches)] * 2, "match_id string")
        balls = scope.balls(t, kept, ["match_id", "batter"])
        assert balls.rdd.getNumPartitions() == tasks
        assert balls.count() == 3 * matches


def test_a_position_with_a_null_has_no_dismissal(spark):
    columns = "match_id string, innings_number int, over int, ball_in_over int"
    balls = spark.createDataFrame([("1", 1, 0, 1), ("1", 1, 0, 2), ("1", None, 0, 1), (None, 1, 0, 1), ("2", 1, 0, 1)], columns)
    at = spark.createDataFrame([("1", 1, 0, 1, 7), ("1", None, 0, 1, 8), (None, 1, 0, 1, 9)], columns + ", n int")
    found = {tuple(r)[:4]: r.n for r in scope.join_at_position(balls, at).collect()}
    plain = {tuple(r[c] for c in BALL_POSITION): r.n for r in balls.join(at, BALL_POSITION, "left").collect()}
    assert found == plain and found["1", 1, 0, 1] == 7 and len(found) == 5
