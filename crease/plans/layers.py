"""Silver and gold layers: scoped tables, ball and match facts, player and team marts.

Silver keeps men's international T20 matches with canonical names and limits
every child table to those matches.  Gold adds the toss winner's perspective
on each match, one fact row per ball, and the batting, bowling and team-form
marts whose "before this match" columns come from skew-safe running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.names import canonicalize
from crease.operators.sequence import running_totals, trailing_join
from crease.plans import scope
from crease.schemas import BALL_POSITION
from crease.session import work_dir
from crease.sources.raw import Tables

BALL_ORDER = ["over", "ball_in_over", "batter", "bowler"]
INNINGS_KEY = ["match_id", "innings_number"]

SILVER_MATCH_COLUMNS = [
    "match_id", "match_date", "season", "event_name", "event_match_number", "venue", "city",
    "toss_winner", "toss_decision", "winner", "result_type", "result_margin", "method",
]
GOLD_MATCH_COLUMNS = [
    "match_id", "match_date", "season", "event_name", "venue", "city", "toss_winner", "toss_decision",
    "winner", "result_type", "result_margin", "method", "team_1", "team_1_win", "is_decided",
]


# --------------------------------------------------------------------------- silver
def silver_tables(t: Tables) -> dict[str, DataFrame]:
    kept = scope.kept_matches(t)
    innings = canonicalize(
        t.innings.join(kept.select("match_id"), "match_id", "left_semi").distinct(), t.team_aliases, "team")
    wickets = canonicalize(scope.dismissals(t, kept), t.team_aliases, "batting_team").distinct()
    return {
        "matches": kept.select(*SILVER_MATCH_COLUMNS),
        "match_teams": scope.match_teams(t, kept),
        "innings": innings,
        "deliveries": scope.balls(t, kept),
        "wickets": wickets,
    }


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write each table as ``<out_dir>/<name>`` Parquet; a table that is already there is an error, not replaced."""
    for name, df in tables.items():
        df.write.parquet(f"{out_dir}/{name}")


def build_silver_to(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the five silver tables under ``out_dir`` and return silver matches."""
    write_tables(silver_tables(Tables(spark, folder)), out_dir)
    return spark.read.parquet(f"{out_dir}/matches")


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver layer in a fresh folder under the checkpoint root; returns silver matches."""
    return build_silver_to(spark, folder, work_dir(spark, "silver"))


# --------------------------------------------------------------------------- gold
def gold_matches(kept: DataFrame) -> DataFrame:
    return scope.with_outcome(kept).select(*GOLD_MATCH_COLUMNS).withColumn(
        "team_1_win", F.col("team_1_win").cast("int")).withColumn("is_decided", F.col("is_decided").cast("int"))


def fact_ball_rows(t: Tables, kept: DataFrame) -> DataFrame:
    b = scope.balls(t, kept)
    one = (
        scope.dismissals(t, kept)
        .groupBy(*BALL_POSITION)
        .agg(F.min(F.struct("player_out", "kind")).alias("_w"))
    )
    b = scope.join_at_position(b, one)
    seq = running_totals(b, INNINGS_KEY, BALL_ORDER, pos="_pos", bounded=True)
    return seq.select(
        "match_id", "innings_number",
        F.col("over").alias("over_number"), F.col("ball_in_over").alias("ball_number"),
        (F.col("_pos") + 1).cast("int").alias("innings_ball_sequence"),
        "batting_team", "batter", "bowler", "non_striker", "runs_batter", "runs_extras", "runs_total",
        F.coalesce("extras_wides", F.lit(0)).alias("extras_wides"),
        F.coalesce("extras_noballs", F.lit(0)).alias("extras_noballs"),
        F.col("is_legal").alias("is_legal_ball"),
        F.when(F.col("_w").isNotNull(), 1).otherwise(0).alias("is_wicket"),
        F.col("_w.player_out").alias("wicket_player_out"),
        F.col("_w.kind").alias("dismissal_kind"),
    )


def batting_figures(t: Tables, kept: DataFrame) -> DataFrame:
    """Per match and batter: team, runs, legal balls and whether the batter was out."""
    b = scope.balls(t, kept, ["match_id", "innings_number", "over", "ball_in_over", "batting_team", "batter",
                              "runs_batter"])
    outs = scope.dismissals(t, kept).groupBy(*BALL_POSITION).agg(F.collect_set("player_out").alias("_outs"))
    b = scope.join_at_position(b, outs).withColumn("_out", F.array_contains("_outs", F.col("batter")).cast("int"))
    return b.groupBy("match_id", "batter").agg(
        F.min("batting_team").alias("team"),
        F.sum("runs_batter").cast("long").alias("match_runs"),
        F.sum("is_legal").cast("long").alias("balls_faced"),
        F.coalesce(F.max("_out"), F.lit(0)).alias("was_dismissed"),
    ).join(kept.select("match_id", "match_date"), "match_id")


def batting_careers(per: DataFrame) -> DataFrame:
    """Add to each batter's match figures the career totals before that match."""
    ran = running_totals(per, ["batter"], ["match_date", "match_id"], ["match_runs", "was_dismissed"])
    first = F.col("pos") == 0
    return ran.select(
        "match_id", "match_date", "team", "batter", "match_runs", "balls_faced",
        F.col("was_dismissed").cast("int"),
        F.when(~first, F.col("match_runs_before")).cast("long").alias("career_runs_before_match"),
        F.when(~first, F.col("was_dismissed_before")).cast("long").alias("career_dismissals_before_match"),
    )


def batting_mart(t: Tables, kept: DataFrame) -> DataFrame:
    return batting_careers(batting_figures(t, kept))


def bowling_figures(t: Tables, kept: DataFrame) -> DataFrame:
    """Per match and bowler: runs conceded, legal balls and wickets."""
    b = scope.balls_with_dismissal(t, kept, ["match_id", "innings_number", "over", "ball_in_over", "bowler",
                                             "runs_total"])
    return b.groupBy("match_id", "bowler").agg(
        F.sum("runs_total").cast("long").alias("runs_conceded"),
        F.sum("is_legal").cast("long").alias("legal_deliveries"),
        F.sum("is_wicket").cast("long").alias("match_wickets"),
    ).join(kept.select("match_id", "match_date"), "match_id")


def bowling_careers(per: DataFrame) -> DataFrame:
    """Add to each bowler's match figures the career wickets before that match."""
    ran = running_totals(per, ["bowler"], ["match_date", "match_id"], ["match_wickets"])
    return ran.select(
        "match_id", "match_date", "bowler", "runs_conceded", "legal_deliveries", "match_wickets",
        F.when(F.col("pos") > 0, F.col("match_wickets_before")).cast("long").alias("career_wickets_before_match"),
    )


def bowling_mart(t: Tables, kept: DataFrame) -> DataFrame:
    return bowling_careers(bowling_figures(t, kept))


def team_results(t: Tables, kept: DataFrame) -> DataFrame:
    """Per match and team: its date and result score, 1 won, 0.5 neither, 0 lost."""
    teams = scope.match_teams(t, kept).join(
        kept.select("match_id", "match_date", "winner", "result_type"), "match_id")
    score = (
        F.when(F.col("winner") == F.col("team"), F.lit(1.0))
        .when(F.col("result_type").isin("tie", "no result"), F.lit(0.5))
        .otherwise(F.lit(0.0))
    )
    return teams.select("match_id", "team", "match_date", score.cast("decimal(2,1)").alias("is_win"))


def team_form_from(results: DataFrame) -> DataFrame:
    """Add to each team's results the win rate over its five previous matches."""
    rows = running_totals(results, ["team"], ["match_date", "match_id"])
    stats = trailing_join(rows, rows.select("team", "pos", "is_win"), ["team"], "pos", 5,
                          [F.avg(F.col("is_win").cast("double")).alias("_avg"), F.count(F.lit(1)).alias("_n")])
    return stats.select(
        "match_id", "team", "match_date", "is_win",
        F.col("_avg").alias("form_last_5_win_rate"),
        F.col("_n").cast("long").alias("matches_played_last_5"),
    )


def team_form_mart(t: Tables, kept: DataFrame) -> DataFrame:
    return team_form_from(team_results(t, kept))


def batting_figures_from_facts(facts: DataFrame, t: Tables, kept: DataFrame) -> DataFrame:
    """``batting_figures`` from written ball facts: they are summed where they lie, so no ball is moved again."""
    position = [F.col("innings_number"), F.col("over_number").alias("over"), F.col("ball_number").alias("ball_in_over")]
    struck = facts.filter(F.col("is_wicket") == 1).select("match_id", *position, "batter")
    outs = t.wickets.select(*BALL_POSITION, F.col("player_out").alias("batter"))
    out = struck.join(outs, [*BALL_POSITION, "batter"]).select("match_id", "batter").distinct().withColumn("_out", F.lit(1))
    per = facts.groupBy("match_id", "batter").agg(
        F.min("batting_team").alias("team"),
        F.sum("runs_batter").cast("long").alias("match_runs"),
        F.sum("is_legal_ball").cast("long").alias("balls_faced"))
    return per.join(out, ["match_id", "batter"], "left").withColumn("was_dismissed", F.coalesce("_out", F.lit(0))).drop(
        "_out").join(kept.select("match_id", "match_date"), "match_id")


def bowling_figures_from_facts(facts: DataFrame, kept: DataFrame) -> DataFrame:
    """``bowling_figures`` from written ball facts."""
    return facts.groupBy("match_id", "bowler").agg(
        F.sum("runs_total").cast("long").alias("runs_conceded"),
        F.sum("is_legal_ball").cast("long").alias("legal_deliveries"),
        F.sum("is_wicket").cast("long").alias("match_wickets"),
    ).join(kept.select("match_id", "match_date"), "match_id")


def gold_tables(t: Tables) -> dict[str, DataFrame]:
    kept = scope.kept_matches(t).cache()
    return {
        "fact_matches": gold_matches(kept),
        "fact_deliveries": fact_ball_rows(t, kept),
        "mart_batting_stats": batting_mart(t, kept),
        "mart_bowling_stats": bowling_mart(t, kept),
        "mart_team_form": team_form_mart(t, kept),
    }


GOLD_KEYS = {
    "fact_matches": ["match_id"],
    "fact_deliveries": ["match_id", "innings_number", "over_number", "ball_number", "batter", "bowler"],
    "mart_batting_stats": ["match_id", "batter"],
    "mart_bowling_stats": ["match_id", "bowler"],
    "mart_team_form": ["match_id", "team"],
}


def key_tests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Unique and not-null tests of the gold keys: one row per (table, test) with violating rows."""
    results = None
    for name, key in GOLD_KEYS.items():
        df = spark.read.parquet(f"{out_dir}/{name}")
        nulls = df.agg(F.count_if(F.greatest(*[F.col(k).isNull() for k in key]) if len(key) > 1
                                  else F.col(key[0]).isNull()).alias("violations"))
        dups = df.groupBy(*key).count().filter(F.col("count") > 1).agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("violations"))
        part = nulls.select(F.lit(name).alias("table_name"), F.lit("not_null").alias("test"), "violations").unionByName(
            dups.select(F.lit(name).alias("table_name"), F.lit("unique").alias("test"), "violations"))
        results = part if results is None else results.unionByName(part)
    return results.withColumn("passed", F.col("violations") == 0)


def write_gold(t: Tables, out_dir: str) -> None:
    """Write the gold tables under ``out_dir``; a key that is null or repeated is an error.

    The player marts are summed from the written ball facts, so the balls are dealt out by match only once.
    """
    kept = scope.kept_matches(t).cache()
    write_tables({"fact_matches": gold_matches(kept), "fact_deliveries": fact_ball_rows(t, kept)}, out_dir)
    facts = t.spark.read.parquet(f"{out_dir}/fact_deliveries")
    write_tables({
        "mart_batting_stats": batting_careers(batting_figures_from_facts(facts, t, kept)),
        "mart_bowling_stats": bowling_careers(bowling_figures_from_facts(facts, kept)),
        "mart_team_form": team_form_mart(t, kept),
    }, out_dir)
    failed = key_tests(t.spark, out_dir).filter(~F.col("passed")).count()
    if failed:
        raise ValueError(f"{failed} gold key tests failed under {out_dir}")


def build_gold_to(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the gold facts and marts under ``out_dir``, run key tests, return fact_matches."""
    write_gold(Tables(spark, folder), out_dir)
    return spark.read.parquet(f"{out_dir}/fact_matches")


def build_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold layer in a fresh folder under the checkpoint root; returns fact_matches."""
    return build_gold_to(spark, folder, work_dir(spark, "gold"))


# --------------------------------------------------------------------------- single-table queries
def fact_ball(spark: SparkSession, folder: str) -> DataFrame:
    """One gold fact row per ball of scoped matches."""
    t = Tables(spark, folder)
    return fact_ball_rows(t, scope.kept_matches(t))


def mart_batting(spark: SparkSession, folder: str) -> DataFrame:
    """Per batter per match: runs, legal balls, dismissal, career totals before the match."""
    t = Tables(spark, folder)
    return batting_mart(t, scope.kept_matches(t))


def mart_bowling(spark: SparkSession, folder: str) -> DataFrame:
    """Per bowler per match: runs conceded, legal balls, wickets, career wickets before the match."""
    t = Tables(spark, folder)
    return bowling_mart(t, scope.kept_matches(t))


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Per team per match: result score and the win rate over the team's five previous matches."""
    t = Tables(spark, folder)
    return team_form_mart(t, scope.kept_matches(t))


def canonicalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw team spelling of the match tables with its canonical name."""
    t = Tables(spark, folder)
    raw = (
        t.matches.select(F.col("toss_winner").alias("raw_name"))
        .unionByName(t.matches.select(F.col("winner").alias("raw_name")))
        .unionByName(t.match_teams.select(F.col("team").alias("raw_name")))
        .unionByName(t.deliveries.select(F.col("batting_team").alias("raw_name")))
        .filter(F.col("raw_name").isNotNull())
        .distinct()
    )
    return canonicalize(raw.withColumn("canonical_name", F.col("raw_name")), t.team_aliases, "canonical_name")


def innings_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Both innings totals of each scoped match side by side."""
    t = Tables(spark, folder)
    b = scope.balls(t, scope.kept_matches(t), ["match_id", "innings_number", "batting_team", "runs_total"])
    one, two = F.col("innings_number") == 1, F.col("innings_number") == 2
    agg = b.groupBy("match_id").agg(
        F.count(F.when(one, 1)).alias("_n1"),
        F.max(F.when(one, F.col("batting_team"))).alias("first_team"),
        F.sum(F.when(one, F.col("runs_total"))).cast("long").alias("first_innings_runs"),
        F.max(F.when(two, F.col("batting_team"))).alias("second_team"),
        F.sum(F.when(two, F.col("runs_total"))).cast("long").alias("second_innings_runs"),
    )
    return agg.filter(F.col("_n1") > 0).select(
        "match_id", "first_team", "first_innings_runs", "second_team", "second_innings_runs")


def run_race(spark: SparkSession, folder: str) -> DataFrame:
    """Per innings and over: runs in the over and the running innings total."""
    t = Tables(spark, folder)
    b = scope.balls(t, scope.kept_matches(t), ["match_id", "innings_number", "over", "batting_team", "runs_total"])
    per_over = b.groupBy("match_id", "innings_number", "over").agg(
        F.max("batting_team").alias("batting_team"), F.sum("runs_total").cast("long").alias("over_runs"))
    ran = running_totals(per_over, INNINGS_KEY, ["over"], ["over_runs"], pos="_pos", bounded=True)
    return ran.select("match_id", "innings_number", "over", "batting_team", "over_runs",
                      (F.col("over_runs_before") + F.col("over_runs")).cast("long").alias("cumulative_runs"))


def ball_states(t: Tables, kept: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Running innings state after every ball (inclusive), in ball order."""
    cols = ["match_id", "innings_number", "over", "ball_in_over", "batter", "bowler", "batting_team",
            "runs_total"] + (extra or [])
    b = scope.balls(t, kept, cols)
    wrows = scope.dismissals(t, kept).groupBy(*BALL_POSITION).agg(F.count(F.lit(1)).alias("wicket_rows"))
    b = scope.join_at_position(b, wrows).withColumn("wicket_rows", F.coalesce("wicket_rows", F.lit(0)))
    b = b.withColumn("is_wicket", F.when(F.col("wicket_rows") > 0, 1).otherwise(0))
    ran = running_totals(b, INNINGS_KEY, BALL_ORDER, ["runs_total", "wicket_rows", "is_wicket", "is_legal"], bounded=True,
                         pos="ball_index")
    return ran.select(
        "*",
        (F.col("runs_total_before") + F.coalesce("runs_total", F.lit(0))).cast("long").alias("runs_so_far"),
        (F.col("wicket_rows_before") + F.col("wicket_rows")).cast("long").alias("wicket_rows_so_far"),
        (F.col("is_wicket_before") + F.col("is_wicket")).cast("long").alias("wicket_balls_so_far"),
        (F.col("is_legal_before") + F.col("is_legal")).cast("long").alias("legal_balls_so_far"),
    )


def innings_state(spark: SparkSession, folder: str) -> DataFrame:
    """Running innings state after every ball: runs, wickets and legal balls so far."""
    t = Tables(spark, folder)
    s = ball_states(t, scope.kept_matches(t))
    return s.select("match_id", "innings_number", "over", "ball_in_over", "batter", "bowler", "runs_so_far",
                    F.col("wicket_rows_so_far").alias("wickets_so_far"), "legal_balls_so_far")


# Reference SQL (DuckDB), each appended to scope.SCOPED_TABLES_SQL.
GOLD_MATCHES_SQL = """
SELECT match_id, match_date, season, event_name, venue, city, toss_winner, toss_decision, winner,
       result_type, result_margin, method, toss_winner AS team_1,
       CAST(CASE WHEN toss_winner = winner THEN 1 ELSE 0 END AS INTEGER) AS team_1_win,
       CAST(CASE WHEN winner IS NOT NULL AND coalesce(result_type NOT IN ('tie', 'no result'), true)
            THEN 1 ELSE 0 END AS INTEGER) AS is_decided
FROM kept
"""
SILVER_MATCHES_SQL = """
SELECT match_id, match_date, season, event_name, event_match_number, venue, city, toss_winner,
       toss_decision, winner, result_type, result_margin, method FROM kept
"""
FACT_BALL_SQL = """
, one AS (
  SELECT match_id, innings_number, "over", ball_in_over, min({'p': player_out, 'k': kind}) AS w
  FROM wk GROUP BY ALL
)
SELECT b.match_id, b.innings_number, b."over" AS over_number, b.ball_in_over AS ball_number,
  CAST(row_number() OVER (PARTITION BY b.match_id, b.innings_number
       ORDER BY b."over", b.ball_in_over, b.batter, b.bowler) AS INTEGER) AS innings_ball_sequence,
  b.batting_team, b.batter, b.bowler, b.non_striker, b.runs_batter, b.runs_extras, b.runs_total,
  coalesce(b.extras_wides, 0) AS extras_wides, coalesce(b.extras_noballs, 0) AS extras_noballs,
  b.is_legal AS is_legal_ball, CASE WHEN o.w IS NULL THEN 0 ELSE 1 END AS is_wicket,
  o.w.p AS wicket_player_out, o.w.k AS dismissal_kind
FROM balls b LEFT JOIN one o USING (match_id, innings_number, "over", ball_in_over)
"""
MART_BATTING_SQL = """
, per AS (
  SELECT b.match_id, b.batter, min(b.batting_team) AS team, sum(b.runs_batter) AS match_runs,
         sum(b.is_legal) AS balls_faced,
         CASE WHEN bool_or(EXISTS (SELECT 1 FROM wk w WHERE w.match_id = b.match_id
              AND w.innings_number = b.innings_number AND w."over" = b."over"
              AND w.ball_in_over = b.ball_in_over AND w.player_out = b.batter)) THEN 1 ELSE 0 END AS was_dismissed
  FROM balls b GROUP BY b.match_id, b.batter
)
SELECT p.match_id, k.match_date, p.team, p.batter, CAST(p.match_runs AS BIGINT) AS match_runs,
  CAST(p.balls_faced AS BIGINT) AS balls_faced, CAST(p.was_dismissed AS INTEGER) AS was_dismissed,
  CAST(sum(p.match_runs) OVER w AS BIGINT) AS career_runs_before_match,
  CAST(sum(p.was_dismissed) OVER w AS BIGINT) AS career_dismissals_before_match
FROM per p JOIN kept k USING (match_id)
WINDOW w AS (PARTITION BY p.batter ORDER BY k.match_date, p.match_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
MART_BOWLING_SQL = """
, per AS (
  SELECT match_id, bowler, sum(runs_total) AS runs_conceded, sum(is_legal) AS legal_deliveries,
         sum(is_wicket) AS match_wickets
  FROM wballs GROUP BY match_id, bowler
)
SELECT p.match_id, k.match_date, p.bowler, CAST(p.runs_conceded AS BIGINT) AS runs_conceded,
  CAST(p.legal_deliveries AS BIGINT) AS legal_deliveries, CAST(p.match_wickets AS BIGINT) AS match_wickets,
  CAST(sum(p.match_wickets) OVER (PARTITION BY p.bowler ORDER BY k.match_date, p.match_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT) AS career_wickets_before_match
FROM per p JOIN kept k USING (match_id)
"""
TEAM_FORM_SQL = """
, tf AS (
  SELECT t.match_id, t.team, k.match_date,
    CAST(CASE WHEN k.winner = t.team THEN 1.0 WHEN k.result_type IN ('tie', 'no result') THEN 0.5 ELSE 0.0 END
         AS DECIMAL(2, 1)) AS is_win
  FROM mteams t JOIN kept k USING (match_id)
)
SELECT match_id, team, match_date, is_win,
  avg(CAST(is_win AS DOUBLE)) OVER w AS form_last_5_win_rate,
  CAST(CASE WHEN count(*) OVER w > 0 THEN count(*) OVER w END AS BIGINT) AS matches_played_last_5
FROM tf
WINDOW w AS (PARTITION BY team ORDER BY match_date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""
CANONICALIZE_NAMES_SQL = """
, raw AS (
  SELECT toss_winner AS raw_name FROM matches UNION SELECT winner FROM matches
  UNION SELECT team FROM match_teams UNION SELECT batting_team FROM deliveries
)
SELECT raw_name, coalesce(a.canonical, trim(raw_name)) AS canonical_name
FROM raw LEFT JOIN team_aliases a ON a.alias = trim(raw_name) WHERE raw_name IS NOT NULL
"""
INNINGS_PAIR_SQL = """
SELECT match_id,
  max(CASE WHEN innings_number = 1 THEN batting_team END) AS first_team,
  CAST(sum(CASE WHEN innings_number = 1 THEN runs_total END) AS BIGINT) AS first_innings_runs,
  max(CASE WHEN innings_number = 2 THEN batting_team END) AS second_team,
  CAST(sum(CASE WHEN innings_number = 2 THEN runs_total END) AS BIGINT) AS second_innings_runs
FROM balls GROUP BY match_id HAVING count(CASE WHEN innings_number = 1 THEN 1 END) > 0
"""
RUN_RACE_SQL = """
, po AS (
  SELECT match_id, innings_number, "over", max(batting_team) AS batting_team, sum(runs_total) AS over_runs
  FROM balls GROUP BY ALL
)
SELECT match_id, innings_number, "over", batting_team, CAST(over_runs AS BIGINT) AS over_runs,
  CAST(sum(over_runs) OVER (PARTITION BY match_id, innings_number ORDER BY "over") AS BIGINT) AS cumulative_runs
FROM po
"""
BALL_STATE_SQL = """
, wrows AS (SELECT match_id, innings_number, "over", ball_in_over, count(*) AS n FROM wk GROUP BY ALL),
st AS (
  SELECT b.*, coalesce(w.n, 0) AS wicket_rows, CASE WHEN w.n > 0 THEN 1 ELSE 0 END AS wicket_ball,
    sum(b.runs_total) OVER s AS runs_so_far, sum(coalesce(w.n, 0)) OVER s AS wicket_rows_so_far,
    sum(CASE WHEN w.n > 0 THEN 1 ELSE 0 END) OVER s AS wicket_balls_so_far,
    sum(b.is_legal) OVER s AS legal_balls_so_far
  FROM balls b LEFT JOIN wrows w USING (match_id, innings_number, "over", ball_in_over)
  WINDOW s AS (PARTITION BY b.match_id, b.innings_number ORDER BY b."over", b.ball_in_over, b.batter, b.bowler
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""
INNINGS_STATE_SQL = BALL_STATE_SQL + """
SELECT match_id, innings_number, "over", ball_in_over, batter, bowler,
  CAST(runs_so_far AS BIGINT) AS runs_so_far, CAST(wicket_rows_so_far AS BIGINT) AS wickets_so_far,
  CAST(legal_balls_so_far AS BIGINT) AS legal_balls_so_far
FROM st
"""


def layer_sql(tail: str) -> str:
    """Full reference SQL: the shared scope followed by ``tail``."""
    return scope.SCOPED_TABLES_SQL + tail
