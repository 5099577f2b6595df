"""Ball-by-ball state jobs: labelled ball states, chase win probability,
collapse labels and dot-ball streaks.

Running state per innings comes from ``running_totals`` in ball order
(over, ball_in_over, then batter and bowler to break ties).  Look-ahead
labels use ``trailing_join``: only balls with a dismissal are emitted, each to
the twelve positions before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.cricket import chase_probability
from crease.functions.names import is_decided
from crease.operators.sequence import running_totals, trailing_join
from crease.plans import scope
from crease.plans.features import first_innings_totals
from crease.plans.layers import BALL_ORDER, INNINGS_KEY, ball_states
from crease.sources.raw import Tables

BALLS_IN_INNINGS = 120
COLLAPSE_WINDOW = 12


def ball_state_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Every ball state of decided matches labelled with whether the batting side won."""
    t = Tables(spark, folder)
    kept = scope.kept_matches(t)
    decided = kept.filter(is_decided(F.col("winner"), F.col("result_type")))
    s = ball_states(t, decided).join(decided.select("match_id", "winner"), "match_id").join(
        first_innings_totals(t), "match_id", "left")
    return s.select(
        "match_id", "innings_number", "over", "ball_in_over", "batter", "bowler", "batting_team", "runs_so_far",
        F.col("wicket_balls_so_far").alias("wickets_so_far"), "legal_balls_so_far",
        F.when(F.col("innings_number") == 2, F.col("first_total") + 1).cast("int").alias("target"),
        F.when(F.col("winner") == F.col("batting_team"), 1).otherwise(0).alias("batting_team_won"))


def live_win_prob(spark: SparkSession, folder: str) -> DataFrame:
    """Chasing side's resource-based win probability after every second-innings ball."""
    t = Tables(spark, folder)
    kept = scope.kept_matches(t)
    second = ball_states(t, kept).filter(F.col("innings_number") == 2)
    s = second.join(first_innings_totals(t).filter(F.col("first_total").isNotNull()), "match_id")
    target = (F.col("first_total") + 1).cast("int")
    prob = chase_probability(F.col("runs_so_far"), F.col("wicket_balls_so_far"), F.col("legal_balls_so_far"), target,
                             BALLS_IN_INNINGS)
    return s.select(
        "match_id", "over", "ball_in_over", "batter", "bowler", target.alias("target"),
        (target - F.col("runs_so_far")).cast("long").alias("runs_needed"),
        (F.lit(BALLS_IN_INNINGS) - F.col("legal_balls_so_far")).cast("long").alias("balls_remaining"),
        prob.alias("chase_prob"), (1 - prob).alias("defend_prob"))


def collapse_label(spark: SparkSession, folder: str) -> DataFrame:
    """For every ball, the balls with a dismissal among the next twelve of its innings."""
    t = Tables(spark, folder)
    s = ball_states(t, scope.kept_matches(t)).select(*INNINGS_KEY, "over", "ball_in_over", "batter", "bowler",
                                                     "ball_index", "is_wicket")
    falls = s.filter(F.col("is_wicket") == 1).select(*INNINGS_KEY, "ball_index")
    ahead = trailing_join(s, falls, INNINGS_KEY, "ball_index", COLLAPSE_WINDOW,
                          [F.count(F.lit(1)).alias("_falls")], following=True)
    return ahead.select(*INNINGS_KEY, "over", "ball_in_over", "batter", "bowler",
                        F.coalesce("_falls", F.lit(0)).cast("long").alias("wickets_next_12"))


def dot_ball_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive dot balls (no run scored) in every innings."""
    t = Tables(spark, folder)
    b = scope.balls(t, scope.kept_matches(t), [*INNINGS_KEY, "over", "ball_in_over", "batter", "bowler",
                                               "runs_total"])
    b = b.withColumn("dot", F.when(F.col("runs_total") == 0, 1).otherwise(0))
    ran = running_totals(b, INNINGS_KEY, BALL_ORDER, ["dot"], pos="_pos", bounded=True)
    # consecutive dot balls share pos - dots_before (gaps and islands)
    runs = ran.filter(F.col("dot") == 1).groupBy(*INNINGS_KEY, (F.col("_pos") - F.col("dot_before")).alias("_g")).agg(
        F.count(F.lit(1)).alias("_len"))
    longest = runs.groupBy(*INNINGS_KEY).agg(F.max("_len").alias("longest_dot_streak"))
    innings = b.select(*INNINGS_KEY).distinct()
    return innings.join(longest, INNINGS_KEY, "left").select(
        *INNINGS_KEY, F.coalesce("longest_dot_streak", F.lit(0)).cast("long").alias("longest_dot_streak"))


# Reference SQL (DuckDB), appended to scope.SCOPED_TABLES_SQL + layers.BALL_STATE_SQL.
FIRST_TOTALS_SQL = """
, fi AS (SELECT match_id, max(total_runs) AS first_total FROM innings WHERE innings_number = 1 GROUP BY match_id)
"""
BALL_STATE_TRAINING_SET_SQL = FIRST_TOTALS_SQL + """
SELECT s.match_id, s.innings_number, s."over", s.ball_in_over, s.batter, s.bowler, s.batting_team,
  CAST(s.runs_so_far AS BIGINT) AS runs_so_far, CAST(s.wicket_balls_so_far AS BIGINT) AS wickets_so_far,
  CAST(s.legal_balls_so_far AS BIGINT) AS legal_balls_so_far,
  CAST(CASE WHEN s.innings_number = 2 THEN fi.first_total + 1 END AS INTEGER) AS target,
  CASE WHEN d.winner = s.batting_team THEN 1 ELSE 0 END AS batting_team_won
FROM st s JOIN decided d USING (match_id) LEFT JOIN fi USING (match_id)
"""
LIVE_WIN_PROB_SQL = FIRST_TOTALS_SQL + """
, x AS (
  SELECT s.*, fi.first_total + 1 AS target, fi.first_total + 1 - s.runs_so_far AS need, 120 - s.legal_balls_so_far AS left_
  FROM st s JOIN fi USING (match_id) WHERE s.innings_number = 2 AND fi.first_total IS NOT NULL
), p AS (
  SELECT *, CASE WHEN need <= 0 THEN 1.0 ELSE least(greatest(
    ((10 - wicket_balls_so_far) / 10.0) * (left_ / 120.0) * (6.0 * runs_so_far / greatest(legal_balls_so_far, 1))
    / greatest(6.0 * need / greatest(left_, 1), 0.1), 0), 1) END AS chase_prob FROM x
)
SELECT match_id, "over", ball_in_over, batter, bowler, CAST(target AS INTEGER) AS target, CAST(need AS BIGINT) AS runs_needed,
  CAST(left_ AS BIGINT) AS balls_remaining, chase_prob, 1 - chase_prob AS defend_prob
FROM p
"""
COLLAPSE_LABEL_SQL = """
, ord AS (
  SELECT *, row_number() OVER (PARTITION BY match_id, innings_number ORDER BY "over", ball_in_over, batter, bowler) AS rn
  FROM st
)
SELECT match_id, innings_number, "over", ball_in_over, batter, bowler,
  CAST(coalesce(sum(wicket_ball) OVER (PARTITION BY match_id, innings_number ORDER BY rn
       ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING), 0) AS BIGINT) AS wickets_next_12
FROM ord
"""
DOT_BALL_STREAKS_SQL = """
, ord AS (
  SELECT match_id, innings_number, runs_total = 0 AS dot,
    row_number() OVER (PARTITION BY match_id, innings_number ORDER BY "over", ball_in_over, batter, bowler) AS rn
  FROM balls
), grp AS (
  SELECT *, rn - sum(CASE WHEN dot THEN 1 ELSE 0 END) OVER (PARTITION BY match_id, innings_number ORDER BY rn) AS g
  FROM ord
), streaks AS (
  SELECT match_id, innings_number, g, count(*) FILTER (WHERE dot) AS len FROM grp GROUP BY ALL
)
SELECT match_id, innings_number, CAST(max(len) AS BIGINT) AS longest_dot_streak FROM streaks GROUP BY ALL
"""
