"""Scoped, cleaned building blocks shared by the match queries.

* kept matches: per ``match_id`` the landed row with the highest revision,
  restricted to men's international T20 matches, with canonical team and
  venue names;
* match teams: the distinct canonical teams of each kept match;
* balls: distinct delivery rows of kept matches with canonical batting team
  and a legal-ball flag;
* dismissals: distinct wicket rows of kept matches, and the set of ball
  positions that carry at least one.

Copies are removed with aggregates, never with a window.  Balls and wickets
are first dealt out by match to a number of tasks that grows with the table:
nearly all of their rows are distinct, so combining them before the shuffle
would only fill the memory of the tasks that read the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import legal_ball
from crease.functions.names import canonicalize, is_decided
from crease.schemas import BALL_KEY, BALL_POSITION
from crease.sources.raw import Tables

SCOPE = {"gender": "male", "match_type": "T20", "team_type": "international"}

MATCH_COLUMNS = [
    "match_id", "match_date", "season", "event_name", "event_match_number", "venue", "city",
    "toss_winner", "toss_decision", "winner", "result_type", "result_margin", "method",
]


def latest_revision(matches: DataFrame) -> DataFrame:
    """One row per ``match_id``: the row with the highest revision."""
    rest = [c for c in matches.columns if c != "match_id"]
    latest = matches.groupBy("match_id").agg(F.max_by(F.struct(*rest), F.col("revision")).alias("_row"))
    return latest.select("match_id", "_row.*")


def kept_matches(t: Tables, scope: dict | None = None) -> DataFrame:
    """Silver matches: latest revision, in scope, canonical names."""
    scope = SCOPE if scope is None else scope
    # only the columns used here enter the per-match struct, so the scan reads no others
    needed = list(dict.fromkeys(["match_id", "revision", *scope, *MATCH_COLUMNS]))
    latest = latest_revision(t.matches.select(*needed))
    cond = F.lit(True)
    for col, value in scope.items():
        cond = cond & (F.col(col) == F.lit(value))
    kept = latest.filter(cond).select(*MATCH_COLUMNS)
    kept = canonicalize(kept, t.team_aliases, "toss_winner", "winner")
    return canonicalize(kept, t.venue_aliases, "venue").select(*MATCH_COLUMNS)


def with_outcome(matches: DataFrame) -> DataFrame:
    """Add ``team_1`` (the toss winner), ``team_1_win`` and ``is_decided``."""
    return (
        matches.withColumn("team_1", F.col("toss_winner"))
        .withColumn("team_1_win", F.when(F.col("toss_winner") == F.col("winner"), 1).otherwise(0))
        .withColumn("is_decided", F.when(is_decided(F.col("winner"), F.col("result_type")), 1).otherwise(0))
    )


def match_teams(t: Tables, kept: DataFrame) -> DataFrame:
    """Distinct canonical ``(match_id, team)`` of kept matches."""
    teams = t.match_teams.select("match_id", "team").join(kept.select("match_id"), "match_id", "left_semi")
    teams = canonicalize(teams, t.team_aliases, "team")
    return teams.filter(F.col("team").isNotNull()).dropDuplicates(["match_id", "team"])


BALL_COLUMNS = [
    "match_id", "innings_number", "over", "ball_in_over", "batting_team", "batter", "bowler",
    "non_striker", "runs_batter", "runs_extras", "runs_total", "extras_byes", "extras_legbyes",
    "extras_noballs", "extras_wides", "extras_penalty",
]


# Balls per task where rows are compared whole.  Up to 200 receiving tasks, Spark writes shuffled rows straight to
# files; for more it sorts them in memory first, which pays only when the tasks would get too large.
BALLS_PER_TASK, MOST_BALLS_PER_TASK, UNSORTED_TASKS = 100_000, 4_000_000, 200


def tasks_for(balls: int) -> int:
    """The number of tasks among which the matches of so many balls are dealt out."""
    return max(min(UNSORTED_TASKS, 1 + balls // BALLS_PER_TASK), balls // MOST_BALLS_PER_TASK)


def rows_by_match(t: Tables, name: str, kept: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of a ball or wicket table that belong to kept matches, the rows of a match in one task.

    All tables are dealt out alike, so steps per match or innings need no further shuffle.
    """
    tasks = tasks_for(t.rows("deliveries"))
    dealt = t.get(name).select(*columns).repartition(tasks, "match_id")
    # the ids are dealt out alike, or the join would deal the rows to fewer tasks again; ids that come twice do no
    # harm, as copies are removed next
    ids = kept.select("match_id").repartition(tasks, "match_id")
    return dealt.join(ids.hint("shuffle_hash"), "match_id")


def join_at_position(balls: DataFrame, at: DataFrame) -> DataFrame:
    """Left join of ``at``, which has one row per ball position, to ``balls``.

    The few rows of a match go to all its balls as one map, so the balls stay in the task that holds their match.
    """
    position, added = F.struct(*BALL_POSITION[1:]), [c for c in at.columns if c not in BALL_POSITION]
    per_match = at.dropna(subset=BALL_POSITION).groupBy("match_id").agg(
        F.map_from_entries(F.collect_list(F.struct(position, F.struct(*added)))).alias("_at"))
    found = balls.join(per_match.hint("shuffle_hash"), "match_id", "left").withColumn("_at", F.try_element_at("_at", position))
    return found.select(*balls.columns, *[F.col("_at")[c].alias(c) for c in added])


def balls(t: Tables, kept: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct delivery rows of kept matches with canonical ``batting_team`` and ``is_legal``.

    Rows equal on the ball key are copies, so distinct rows of any columns beside the key are one per ball.
    """
    cols = columns or BALL_COLUMNS
    needed = list(dict.fromkeys(BALL_KEY + cols + ["extras_wides", "extras_noballs"]))
    d = rows_by_match(t, "deliveries", kept, needed).distinct()
    if "batting_team" in needed:
        d = canonicalize(d, t.team_aliases, "batting_team")
    d = d.withColumn("is_legal", legal_ball(F.col("extras_wides"), F.col("extras_noballs")))
    return d.select(*list(dict.fromkeys(cols + ["is_legal"])))


def dismissals(t: Tables, kept: DataFrame) -> DataFrame:
    """Distinct wicket rows of kept matches (team names left raw)."""
    return rows_by_match(t, "wickets", kept, t.wickets.columns).distinct()


def dismissal_positions(t: Tables, kept: DataFrame) -> DataFrame:
    """Ball positions of kept matches that carry at least one dismissal."""
    return rows_by_match(t, "wickets", kept, BALL_POSITION).distinct().withColumn("has_dismissal", F.lit(1))


def balls_with_dismissal(t: Tables, kept: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``balls`` plus ``is_wicket`` (1 when a dismissal shares the ball's position)."""
    b = balls(t, kept, columns)
    pos = dismissal_positions(t, kept)
    return (
        join_at_position(b, pos)
        .withColumn("is_wicket", F.coalesce(F.col("has_dismissal"), F.lit(0)))
        .drop("has_dismissal")
    )


def feature_matches(t: Tables, kept: DataFrame | None = None) -> DataFrame:
    """Decided kept matches with ``team_1`` (toss winner) and ``team_2`` (the other team).

    Matches without another team are dropped.  Columns: match_id, match_date,
    venue, toss_decision, winner, team_1, team_2, team_1_win.
    """
    kept = kept_matches(t) if kept is None else kept
    m = with_outcome(kept).filter(F.col("is_decided") == 1)
    teams = match_teams(t, kept)
    other = (
        teams.join(m.select("match_id", "team_1"), "match_id")
        .filter(F.col("team") != F.col("team_1"))
        .groupBy("match_id")
        .agg(F.min("team").alias("team_2"))
    )
    return m.join(other, "match_id").select(
        "match_id", "match_date", "venue", "toss_decision", "winner", "team_1", "team_2", "team_1_win"
    )


# Reference SQL (DuckDB dialect) of the shared scoping steps, used as the
# common prefix of the per-query reference SQL that tests compare against.
SCOPED_TABLES_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY revision DESC) AS rn FROM matches)
  WHERE rn = 1
), kept AS (
  SELECT l.match_id, l.match_date, l.season, l.event_name, l.event_match_number,
         coalesce(va.canonical, trim(l.venue)) AS venue, l.city,
         coalesce(ta.canonical, trim(l.toss_winner)) AS toss_winner, l.toss_decision,
         coalesce(wa.canonical, trim(l.winner)) AS winner, l.result_type, l.result_margin, l.method
  FROM latest l
  LEFT JOIN venue_aliases va ON va.alias = trim(l.venue)
  LEFT JOIN team_aliases ta ON ta.alias = trim(l.toss_winner)
  LEFT JOIN team_aliases wa ON wa.alias = trim(l.winner)
  WHERE l.gender = 'male' AND l.match_type = 'T20' AND l.team_type = 'international'
), decided AS (
  SELECT * FROM kept
  WHERE winner IS NOT NULL AND coalesce(result_type NOT IN ('tie', 'no result'), true)
), mteams AS (
  SELECT DISTINCT mt.match_id, coalesce(a.canonical, trim(mt.team)) AS team
  FROM match_teams mt JOIN (SELECT match_id FROM kept) k USING (match_id)
  LEFT JOIN team_aliases a ON a.alias = trim(mt.team)
  WHERE mt.team IS NOT NULL
), balls AS (
  SELECT DISTINCT d.match_id, d.innings_number, d."over", d.ball_in_over,
         coalesce(a.canonical, trim(d.batting_team)) AS batting_team, d.batter, d.bowler, d.non_striker,
         d.runs_batter, d.runs_extras, d.runs_total, d.extras_byes, d.extras_legbyes,
         d.extras_noballs, d.extras_wides, d.extras_penalty,
         CASE WHEN coalesce(d.extras_wides, 0) = 0 AND coalesce(d.extras_noballs, 0) = 0 THEN 1 ELSE 0 END
           AS is_legal
  FROM deliveries d JOIN (SELECT match_id FROM kept) k USING (match_id)
  LEFT JOIN team_aliases a ON a.alias = trim(d.batting_team)
), wk AS (
  SELECT DISTINCT w.* FROM wickets w JOIN (SELECT match_id FROM kept) k USING (match_id)
), wpos AS (
  SELECT DISTINCT match_id, innings_number, "over", ball_in_over FROM wk
), wballs AS (
  SELECT b.*, CASE WHEN p.match_id IS NULL THEN 0 ELSE 1 END AS is_wicket
  FROM balls b LEFT JOIN wpos p USING (match_id, innings_number, "over", ball_in_over)
), fm AS (
  SELECT * FROM (
    SELECT d.match_id, d.match_date, d.venue, d.toss_decision, d.winner, d.toss_winner AS team_1,
           (SELECT min(t.team) FROM mteams t WHERE t.match_id = d.match_id AND t.team <> d.toss_winner)
             AS team_2,
           CASE WHEN d.toss_winner = d.winner THEN 1 ELSE 0 END AS team_1_win
    FROM decided d)
  WHERE team_2 IS NOT NULL
)
"""
