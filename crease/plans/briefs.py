"""Briefs for analysts: what was known about both sides of a fixture on its day.

Every figure uses only decided matches of earlier days.  Fixtures of one team
on one day share their answer, and each looks at ten matches at most, so the
work grows with the fixtures and with one pass over the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.sequence import asof_totals
from crease.plans import scope
from crease.plans.features import DEFAULT_RATE, team_positions
from crease.sources.raw import Tables

FORM_MATCHES = 5
PLAYER_MATCHES = 10


def _sides(rows: DataFrame, *keep: str) -> DataFrame:
    """Two rows per row with ``team_1`` and ``team_2``: each team with its ``opponent``; one row if they are equal."""
    pair = F.array_distinct(F.array(
        F.struct(F.col("team_1").alias("team"), F.col("team_2").alias("opponent")),
        F.struct(F.col("team_2").alias("team"), F.col("team_1").alias("opponent"))))
    return rows.select(*keep, F.inline(pair))


def player_figures(t: Tables, kept: DataFrame) -> DataFrame:
    """Per match, batting side and player: runs as 'batter', balls with a dismissal as 'bowler' (if any)."""
    balls = scope.balls_with_dismissal(t, kept, ["match_id", "innings_number", "over", "ball_in_over", "batting_team",
                                                 "batter", "bowler", "runs_batter"])
    roles = F.array(
        F.struct(F.lit("batter").alias("role"), F.col("batter").alias("player"), F.col("runs_batter").alias("figure")),
        F.struct(F.lit("bowler").alias("role"), F.col("bowler").alias("player"), F.col("is_wicket").alias("figure")))
    return balls.select("match_id", "batting_team", F.inline(roles)).filter(
        (F.col("role") == "batter") | (F.col("figure") == 1)).groupBy("match_id", "batting_team", "role", "player").agg(
        F.sum("figure").cast("long").alias("figure"))


def fixture_briefs(t: Tables, fixtures: DataFrame) -> DataFrame:
    """Per side of each (prediction_id, team_1, team_2, venue, match_date): form, records and key players.

    A team without earlier matches has form 0.5, no wins and no key players.
    Equal figures go to the player whose name comes first.
    """
    kept = scope.kept_matches(t)
    history = _sides(scope.feature_matches(t, kept), "match_id", "match_date", "venue", "winner").withColumn(
        "won", F.when(F.col("winner") == F.col("team"), 1).otherwise(0))
    asked = _sides(fixtures, "prediction_id", "venue", "match_date")

    # matches played, wins against the opponent and wins at the venue, in one as-of pass
    lookups = F.inline(F.array(
        F.struct(F.lit("all").alias("kind"), F.lit("").alias("other")),
        F.struct(F.lit("opponent").alias("kind"), F.col("opponent").alias("other")),
        F.struct(F.lit("venue").alias("kind"), F.col("venue").alias("other"))))
    found = asof_totals(history.select("team", "match_date", "won", lookups).dropna(subset=["other"]),
                        asked.select("team", "match_date", lookups).dropna(subset=["other"]),
                        ["team", "kind", "other"], "match_date", ["won"])

    def wins(kind: str) -> DataFrame:
        return found.filter(F.col("kind") == kind).select(
            "team", "match_date", F.col("other").alias(kind), F.col("won_before").cast("long").alias(f"{kind}_wins"))

    played = found.filter((F.col("kind") == "all") & (F.col("n_before") > 0))
    recent = played.select(
        "team", F.col("match_date").alias("day"), "n_before",
        F.explode(F.sequence(F.greatest(F.col("n_before") - PLAYER_MATCHES, F.lit(0)), F.col("n_before") - 1)).alias("pos")
    ).join(team_positions(history).select("team", "pos", "match_id", "won"), ["team", "pos"])
    form = recent.filter(F.col("pos") >= F.col("n_before") - FORM_MATCHES).groupBy("team", "day").agg(
        F.avg("won").alias("form"))

    own_innings = F.col("batting_team") == F.col("team")
    totals = recent.select("team", "day", "match_id").join(player_figures(t, kept), "match_id").filter(
        own_innings == (F.col("role") == "batter")).groupBy("team", "day", "role", "player").agg(
        F.sum("figure").alias("figure"))
    best = [F.min(F.when(F.col("role") == role, F.struct((-F.col("figure")).alias("less"), "player"))).alias(role)
            for role in ("batter", "bowler")]
    key_players = totals.groupBy("team", "day").agg(*best)

    per_day = form.join(key_players, ["team", "day"], "left").withColumnRenamed("day", "match_date")
    return asked.join(per_day, ["team", "match_date"], "left").join(
        wins("opponent"), ["team", "match_date", "opponent"], "left").join(
        wins("venue"), ["team", "match_date", "venue"], "left").select(
        "prediction_id", "team", F.coalesce("form", F.lit(DEFAULT_RATE)).alias("form_last5"),
        F.coalesce("opponent_wins", F.lit(0)).cast("long").alias("opponent_wins"),
        F.coalesce("venue_wins", F.lit(0)).cast("long").alias("venue_wins"),
        F.col("batter.player").alias("key_batter"), (-F.col("batter.less")).alias("key_batter_runs"),
        F.col("bowler.player").alias("key_bowler"), (-F.col("bowler.less")).alias("key_bowler_wickets"))


def match_brief(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides of every logged fixture as they stood on the day of its prediction."""
    t = Tables(spark, folder)
    return fixture_briefs(t, t.predictions.select(
        "prediction_id", "team_1", "team_2", "venue", F.to_date("predicted_at").alias("match_date")))


# Reference SQL (DuckDB), appended to scope.SCOPED_TABLES_SQL.
MATCH_BRIEF_SQL = """
, hist AS (
  SELECT match_id, match_date, venue, winner, team_1 AS team, team_2 AS opp FROM fm
  UNION ALL SELECT match_id, match_date, venue, winner, team_2, team_1 FROM fm
), sides AS (
  SELECT prediction_id, venue, CAST(predicted_at AS DATE) AS d, team_1 AS team, team_2 AS opp FROM predictions
  UNION SELECT prediction_id, venue, CAST(predicted_at AS DATE), team_2, team_1 FROM predictions
), earlier AS (
  SELECT s.prediction_id, s.team, h.match_id, CASE WHEN h.winner = s.team THEN 1 ELSE 0 END AS won,
    h.opp = s.opp AS same_opp, h.venue = s.venue AS same_venue,
    row_number() OVER (PARTITION BY s.prediction_id, s.team ORDER BY h.match_date DESC, h.match_id DESC) AS rn
  FROM sides s JOIN hist h ON h.team = s.team AND h.match_date < s.d
), records AS (
  SELECT prediction_id, team, avg(won) FILTER (WHERE rn <= 5) AS form,
    sum(won) FILTER (WHERE same_opp) AS ow, sum(won) FILTER (WHERE same_venue) AS vw
  FROM earlier GROUP BY ALL
), bat AS (
  SELECT e.prediction_id, e.team, b.batter AS player, sum(b.runs_batter) AS n
  FROM earlier e JOIN wballs b ON b.match_id = e.match_id AND b.batting_team = e.team WHERE e.rn <= 10 GROUP BY ALL
), bowl AS (
  SELECT e.prediction_id, e.team, b.bowler AS player, count(*) AS n
  FROM earlier e JOIN wballs b ON b.match_id = e.match_id AND b.batting_team <> e.team
  WHERE e.rn <= 10 AND b.is_wicket = 1 GROUP BY ALL
), best_bat AS (
  SELECT * FROM bat QUALIFY row_number() OVER (PARTITION BY prediction_id, team ORDER BY n DESC, player) = 1
), best_bowl AS (
  SELECT * FROM bowl QUALIFY row_number() OVER (PARTITION BY prediction_id, team ORDER BY n DESC, player) = 1
)
SELECT s.prediction_id, s.team, coalesce(r.form, 0.5) AS form_last5, CAST(coalesce(r.ow, 0) AS BIGINT) AS opponent_wins,
  CAST(coalesce(r.vw, 0) AS BIGINT) AS venue_wins, a.player AS key_batter, CAST(a.n AS BIGINT) AS key_batter_runs,
  w.player AS key_bowler, CAST(w.n AS BIGINT) AS key_bowler_wickets
FROM sides s LEFT JOIN records r USING (prediction_id, team) LEFT JOIN best_bat a USING (prediction_id, team)
LEFT JOIN best_bowl w USING (prediction_id, team)
"""
