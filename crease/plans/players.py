"""Player queries: careers, match-ups, leaderboards, tournaments and scorecards.

All are aggregates over distinct balls of scoped matches.  Grouped sums
combine map-side, so a prolific player does not weigh on one task; top-k
reports use ``orderBy(...).limit(k)`` with a total order, which Spark runs as a
per-task top-k followed by a small merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.cricket import ratio
from crease.plans import scope
from crease.schemas import BALL_POSITION
from crease.sources.raw import Tables

LAST_DAYS = 730


def _ctx(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    return t, scope.kept_matches(t)


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """Top ``n`` rows in ``order`` with a 1-based ``rank`` column."""
    top = df.orderBy(*order).limit(n)
    # at most n rows remain, so numbering them in one partition is cheap
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def player_batting(spark: SparkSession, folder: str) -> DataFrame:
    """Career batting: innings (matches batted), runs, legal balls, strike rate, best innings."""
    t, kept = _ctx(spark, folder)
    b = scope.balls(t, kept, ["match_id", "innings_number", "batter", "runs_batter"])
    per_inn = b.groupBy("batter", "match_id", "innings_number").agg(
        F.sum("runs_batter").alias("r"), F.sum("is_legal").alias("l"))
    agg = per_inn.groupBy("batter").agg(
        F.countDistinct("match_id").alias("innings"), F.sum("r").cast("long").alias("runs"),
        F.sum("l").cast("long").alias("balls"), F.max("r").cast("long").alias("best"))
    return agg.select("batter", "innings", "runs", "balls", ratio(F.col("runs"), F.col("balls"), 100.0)
                      .alias("strike_rate"), "best")


def player_bowling(spark: SparkSession, folder: str) -> DataFrame:
    """Career bowling: wickets, runs conceded, legal balls, economy, strike rate, innings bowled."""
    t, kept = _ctx(spark, folder)
    b = scope.balls_with_dismissal(t, kept, ["match_id", "innings_number", "over", "ball_in_over", "bowler",
                                             "runs_batter", "runs_extras"])
    agg = b.groupBy("bowler").agg(
        F.sum("is_wicket").cast("long").alias("wickets"),
        F.sum(F.col("runs_batter") + F.col("runs_extras")).cast("long").alias("runs_conceded"),
        F.sum("is_legal").cast("long").alias("legal_balls"),
        F.countDistinct("match_id").alias("innings_bowled"))
    return agg.select("bowler", "wickets", "runs_conceded", "legal_balls",
                      ratio(F.col("runs_conceded"), F.col("legal_balls"), 6.0).alias("economy"),
                      ratio(F.col("legal_balls"), F.col("wickets")).alias("bowling_sr"), "innings_bowled")


def matchup(spark: SparkSession, folder: str) -> DataFrame:
    """Batter against bowler: runs, legal balls, balls with a dismissal, strike rate."""
    t, kept = _ctx(spark, folder)
    b = scope.balls_with_dismissal(t, kept, ["match_id", "innings_number", "over", "ball_in_over", "batter",
                                             "bowler", "runs_batter"])
    agg = b.groupBy("batter", "bowler").agg(
        F.sum("runs_batter").cast("long").alias("runs"), F.sum("is_legal").cast("long").alias("balls"),
        F.sum("is_wicket").cast("long").alias("dismissals"))
    return agg.withColumn("strike_rate", ratio(F.col("runs"), F.col("balls"), 100.0))


def _recent_balls(t: Tables, kept: DataFrame, as_of: dt.date | None, with_wickets: bool) -> DataFrame:
    latest = kept.agg(F.max("match_date").alias("_as_of"))
    if as_of is not None:
        latest = latest.select(F.lit(as_of).cast("date").alias("_as_of"))
    recent = kept.crossJoin(latest).filter(F.col("match_date") >= F.date_sub(F.col("_as_of"), LAST_DAYS))
    cols = ["match_id", "innings_number", "over", "ball_in_over", "batter", "bowler", "runs_batter", "runs_extras"]
    return scope.balls_with_dismissal(t, recent, cols) if with_wickets else scope.balls(t, recent, cols)


def top_batters(spark: SparkSession, folder: str, as_of: dt.date | None = None, n: int = 15,
                min_balls: int = 100) -> DataFrame:
    """Top run scorers of the last 730 days (to ``as_of``, default the latest match) with > ``min_balls`` balls."""
    t, kept = _ctx(spark, folder)
    b = _recent_balls(t, kept, as_of, False)
    agg = b.groupBy("batter").agg(F.sum("runs_batter").cast("long").alias("runs"),
                                  F.sum("is_legal").cast("long").alias("balls")).filter(F.col("balls") > min_balls)
    agg = agg.withColumn("strike_rate", ratio(F.col("runs"), F.col("balls"), 100.0))
    return _ranked(agg, [F.desc("runs"), F.asc("batter")], n).select("rank", "batter", "runs", "balls", "strike_rate")


def top_bowlers(spark: SparkSession, folder: str, as_of: dt.date | None = None, n: int = 15,
                min_balls: int = 100) -> DataFrame:
    """Top wicket takers of the last 730 days with more than ``min_balls`` legal balls."""
    t, kept = _ctx(spark, folder)
    b = _recent_balls(t, kept, as_of, True)
    agg = b.groupBy("bowler").agg(
        F.sum("is_wicket").cast("long").alias("wickets"), F.sum("is_legal").cast("long").alias("balls"),
        F.sum(F.col("runs_batter") + F.col("runs_extras")).alias("_runs")).filter(F.col("balls") > min_balls)
    agg = agg.withColumn("economy", ratio(F.col("_runs"), F.col("balls"), 6.0))
    return _ranked(agg, [F.desc("wickets"), F.asc("economy"), F.asc("bowler")], n).select(
        "rank", "bowler", "wickets", "balls", "economy")


def best_innings(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` highest individual innings scores."""
    t, kept = _ctx(spark, folder)
    b = scope.balls(t, kept, ["match_id", "innings_number", "batter", "runs_batter"])
    inn = b.groupBy("batter", "match_id", "innings_number").agg(F.sum("runs_batter").cast("long").alias("innings_runs"))
    inn = inn.join(kept.select("match_id", "match_date"), "match_id")
    order = [F.desc("innings_runs"), F.asc("match_id"), F.asc("innings_number"), F.asc("batter")]
    return _ranked(inn, order, n).select("rank", "batter", "match_id", "innings_number", "innings_runs", "match_date")


def _spells(t: Tables, kept: DataFrame) -> DataFrame:
    b = scope.balls_with_dismissal(t, kept, ["match_id", "innings_number", "over", "ball_in_over", "bowler",
                                             "runs_batter", "runs_extras"])
    return b.groupBy("bowler", "match_id", "innings_number").agg(
        F.sum("is_wicket").cast("long").alias("wickets"),
        F.sum(F.col("runs_batter") + F.col("runs_extras")).cast("long").alias("runs_conceded"),
        F.sum("is_legal").cast("long").alias("legal"))


def best_spells(spark: SparkSession, folder: str, n: int = 10, min_wickets: int = 3) -> DataFrame:
    """The ``n`` best spells with at least ``min_wickets`` wickets: most wickets, then fewest runs."""
    t, kept = _ctx(spark, folder)
    sp = _spells(t, kept).filter(F.col("wickets") >= min_wickets)
    order = [F.desc("wickets"), F.asc("runs_conceded"), F.asc("match_id"), F.asc("innings_number"), F.asc("bowler")]
    return _ranked(sp, order, n).select("rank", "bowler", "match_id", "innings_number", "wickets", "runs_conceded")


def batting_leaderboard(spark: SparkSession, folder: str, min_balls: int = 200, n: int = 30) -> DataFrame:
    """Top ``n`` batters by runs among those with at least ``min_balls`` legal balls."""
    t, kept = _ctx(spark, folder)
    b = scope.balls(t, kept, ["match_id", "batter", "runs_batter"])
    agg = b.groupBy("batter").agg(
        F.sum("runs_batter").cast("long").alias("total_runs"), F.sum("is_legal").cast("long").alias("balls"),
        F.countDistinct("match_id").alias("matches")).filter(F.col("balls") >= min_balls)
    agg = agg.select("*", ratio(F.col("total_runs"), F.col("balls"), 100.0).alias("strike_rate"),
                     ratio(F.col("total_runs"), F.col("matches")).alias("avg_per_match"))
    return _ranked(agg, [F.desc("total_runs"), F.asc("batter")], n).select(
        "rank", "batter", "total_runs", "balls", "matches", "strike_rate", "avg_per_match")


def bowling_leaderboard(spark: SparkSession, folder: str, min_overs: float = 60, n: int = 25) -> DataFrame:
    """Top ``n`` bowlers by wickets among those with at least ``min_overs`` overs."""
    t, kept = _ctx(spark, folder)
    b = scope.balls_with_dismissal(t, kept, ["match_id", "innings_number", "over", "ball_in_over", "bowler",
                                             "runs_batter", "runs_extras"])
    agg = b.groupBy("bowler").agg(
        F.sum("is_wicket").cast("long").alias("wickets"), F.sum("is_legal").alias("_legal"),
        F.sum(F.col("runs_batter") + F.col("runs_extras")).alias("_runs"),
        F.countDistinct("match_id").alias("matches"))
    agg = agg.select("bowler", "wickets", (F.col("_legal") / 6.0).alias("overs"),
                     ratio(F.col("_runs"), F.col("_legal"), 6.0).alias("economy"),
                     ratio(F.col("_legal"), F.col("wickets")).alias("bowling_sr"), "matches"
                     ).filter(F.col("overs") >= min_overs)
    return _ranked(agg, [F.desc("wickets"), F.asc("bowler")], n).select(
        "rank", "bowler", "wickets", "overs", "economy", "bowling_sr", "matches")


def player_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each batter's runs, matches and runs per match by calendar year."""
    t, kept = _ctx(spark, folder)
    b = scope.balls(t, kept, ["match_id", "batter", "runs_batter"]).join(kept.select("match_id", "match_date"),
                                                                        "match_id")
    agg = b.groupBy("batter", F.year("match_date").cast("int").alias("year")).agg(
        F.sum("runs_batter").cast("long").alias("runs"), F.countDistinct("match_id").alias("matches"))
    return agg.withColumn("avg", ratio(F.col("runs"), F.col("matches")))


def batter_venue(spark: SparkSession, folder: str, min_matches: int = 3) -> DataFrame:
    """Runs per match of each batter at each venue with at least ``min_matches`` matches."""
    t, kept = _ctx(spark, folder)
    b = scope.balls(t, kept, ["match_id", "batter", "runs_batter"]).join(kept.select("match_id", "venue"),
                                                                        "match_id")
    agg = b.groupBy("batter", "venue").agg(F.countDistinct("match_id").alias("matches"),
                                           F.sum("runs_batter").cast("long").alias("runs"))
    return agg.filter(F.col("matches") >= min_matches).withColumn("avg_runs", ratio(F.col("runs"), F.col("matches")))


def consistency_index(spark: SparkSession, folder: str, min_innings: int = 5) -> DataFrame:
    """Sample spread of each batter's innings scores over their mean (at least ``min_innings`` innings)."""
    t, kept = _ctx(spark, folder)
    b = scope.balls(t, kept, ["match_id", "innings_number", "batter", "runs_batter"])
    inn = b.groupBy("batter", "match_id", "innings_number").agg(F.sum("runs_batter").alias("r"))
    agg = inn.groupBy("batter").agg(F.count(F.lit(1)).alias("innings"), F.avg("r").alias("mean_runs"),
                                    F.stddev_samp("r").alias("stddev_runs")).filter(F.col("innings") >= min_innings)
    return agg.withColumn("consistency", ratio(F.col("stddev_runs"), F.col("mean_runs")))


def _tournament_balls(t: Tables, kept: DataFrame, cols: list[str], wickets: bool) -> DataFrame:
    tour = kept.filter(F.col("event_name").isNotNull())
    b = scope.balls_with_dismissal(t, tour, cols) if wickets else scope.balls(t, tour, cols)
    return b.join(tour.select("match_id", "event_name", "season"), "match_id")


def tournament_batting(spark: SparkSession, folder: str) -> DataFrame:
    """Per (event, season, batter): innings, runs, balls, dismissals, average, strike rate, boundaries, milestones."""
    t, kept = _ctx(spark, folder)
    b = _tournament_balls(t, kept, ["match_id", "innings_number", "over", "ball_in_over", "batter", "runs_batter"],
                          False)
    outs = scope.dismissals(t, kept).select("match_id", "innings_number", F.col("player_out").alias("batter"),
                                            "over", "ball_in_over", "kind", "fielders")
    outs_per = outs.groupBy("match_id", "innings_number", "batter").agg(F.count(F.lit(1)).alias("outs"))
    inn = b.groupBy("event_name", "season", "batter", "match_id", "innings_number").agg(
        F.sum("runs_batter").alias("r"), F.sum("is_legal").alias("l"),
        F.count_if(F.col("runs_batter") == 4).alias("fours"), F.count_if(F.col("runs_batter") == 6).alias("sixes"))
    inn = inn.join(outs_per, ["match_id", "innings_number", "batter"], "left")
    agg = inn.groupBy("event_name", "season", "batter").agg(
        F.count(F.lit(1)).alias("innings"), F.sum("r").cast("long").alias("runs"),
        F.sum("l").cast("long").alias("balls"), F.coalesce(F.sum("outs"), F.lit(0)).cast("long").alias("dismissals"),
        F.sum("fours").cast("long").alias("fours"), F.sum("sixes").cast("long").alias("sixes"),
        F.count_if((F.col("r") >= 50) & (F.col("r") < 100)).alias("fifties"),
        F.count_if(F.col("r") >= 100).alias("hundreds"))
    return agg.select("event_name", "season", "batter", "innings", "runs", "balls", "dismissals",
                      ratio(F.col("runs"), F.col("dismissals")).alias("average"),
                      ratio(F.col("runs"), F.col("balls"), 100.0).alias("strike_rate"),
                      "fours", "sixes", "fifties", "hundreds")


def tournament_bowling(spark: SparkSession, folder: str) -> DataFrame:
    """Per (event, season, bowler): overs, runs, wickets, average, economy, hauls and best figures."""
    t, kept = _ctx(spark, folder)
    b = _tournament_balls(t, kept, ["match_id", "innings_number", "over", "ball_in_over", "bowler", "runs_batter",
                                    "runs_extras"], True)
    sp = b.groupBy("event_name", "season", "bowler", "match_id", "innings_number").agg(
        F.sum("is_wicket").alias("w"), F.sum(F.col("runs_batter") + F.col("runs_extras")).alias("r"),
        F.sum("is_legal").alias("l"))
    agg = sp.groupBy("event_name", "season", "bowler").agg(
        F.sum("l").alias("_legal"), F.sum("r").cast("long").alias("runs_conceded"),
        F.sum("w").cast("long").alias("wickets"),
        F.count_if(F.col("w") == 4).alias("four_wicket_hauls"), F.count_if(F.col("w") >= 5).alias("five_wicket_hauls"),
        F.max(F.struct(F.col("w"), (-F.col("r")).alias("neg_r"))).alias("_best"))
    return agg.select(
        "event_name", "season", "bowler", (F.col("_legal") / 6.0).alias("overs"), "runs_conceded", "wickets",
        ratio(F.col("runs_conceded"), F.col("wickets")).alias("average"),
        ratio(F.col("runs_conceded"), F.col("_legal"), 6.0).alias("economy"),
        "four_wicket_hauls", "five_wicket_hauls",
        F.concat_ws("/", F.col("_best.w").cast("string"), (-F.col("_best.neg_r")).cast("string")).alias("best_figures"))


def scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Batting scorecard per innings and batter with the way the batter was out."""
    t, kept = _ctx(spark, folder)
    b = scope.balls(t, kept, ["match_id", "innings_number", "batter", "runs_batter"])
    card = b.groupBy("match_id", "innings_number", "batter").agg(
        F.sum("runs_batter").cast("long").alias("runs"), F.sum("is_legal").cast("long").alias("balls"),
        F.count_if(F.col("runs_batter") == 4).alias("fours"), F.count_if(F.col("runs_batter") == 6).alias("sixes"))
    outs = scope.dismissals(t, kept).groupBy("match_id", "innings_number", F.col("player_out").alias("batter")).agg(
        F.min(F.struct("over", "ball_in_over", "kind")).alias("_first"))
    return card.join(outs, ["match_id", "innings_number", "batter"], "left").select(
        "match_id", "innings_number", "batter", "runs", "balls", "fours", "sixes",
        F.coalesce(F.col("_first.kind"), F.lit("not out")).alias("dismissal"))


def _leader(df: DataFrame, keys: list[str], who: str, value: str) -> DataFrame:
    """Per key: the largest ``value`` and the alphabetically first ``who`` holding it (aggregates only)."""
    best = df.groupBy(*keys).agg(F.max(value).alias("_max"))
    j = df.join(best, keys).filter(F.col(value) == F.col("_max"))
    return j.groupBy(*keys).agg(F.min(who).alias(who), F.max(value).alias(value))


def stat_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Most runs and most wickets of every tournament (event, season)."""
    t, kept = _ctx(spark, folder)
    b = _tournament_balls(t, kept, ["match_id", "innings_number", "over", "ball_in_over", "batter", "bowler",
                                    "runs_batter"], True)
    tkeys = ["event_name", "season"]
    runs = b.groupBy(*tkeys, "batter").agg(F.sum("runs_batter").cast("long").alias("runs"))
    wkts = b.groupBy(*tkeys, "bowler").agg(F.sum("is_wicket").cast("long").alias("wkts")).filter(F.col("wkts") > 0)
    top_runs = _leader(runs, tkeys, "batter", "runs")
    top_wkts = _leader(wkts, tkeys, "bowler", "wkts")
    out = top_runs.join(top_wkts, tkeys, "left")
    return out.select(*tkeys, F.col("batter").alias("most_runs_player"), F.col("runs").alias("most_runs"),
                      F.col("bowler").alias("most_wickets_player"),
                      F.coalesce(F.col("wkts"), F.lit(0)).cast("long").alias("most_wickets"))


def player_match_fact(spark: SparkSession, folder: str) -> DataFrame:
    """One row per player per match combining batting and bowling figures."""
    t, kept = _ctx(spark, folder)
    b = scope.balls_with_dismissal(t, kept, ["match_id", "innings_number", "over", "ball_in_over", "batter",
                                             "bowler", "runs_batter", "runs_extras"])
    bat = b.groupBy("match_id", F.col("batter").alias("player")).agg(
        F.sum("runs_batter").cast("long").alias("runs"), F.sum("is_legal").cast("long").alias("balls_faced"))
    bowl = b.groupBy("match_id", F.col("bowler").alias("player")).agg(
        F.sum(F.col("runs_batter") + F.col("runs_extras")).cast("long").alias("runs_conceded"),
        F.sum("is_legal").cast("long").alias("legal_balls_bowled"), F.sum("is_wicket").cast("long").alias("wickets"))
    j = bat.join(bowl, ["match_id", "player"], "full")
    zero = F.lit(0).cast("long")
    return j.select("match_id", "player", *[F.coalesce(c, zero).alias(c) for c in
                                              ["runs", "balls_faced", "runs_conceded", "legal_balls_bowled",
                                               "wickets"]])


def season_normalised(spark: SparkSession, folder: str) -> DataFrame:
    """Each batter's season runs over the mean season runs of all batters that season."""
    t, kept = _ctx(spark, folder)
    b = scope.balls(t, kept, ["match_id", "batter", "runs_batter"]).join(kept.select("match_id", "season"),
                                                                        "match_id")
    per = b.groupBy("season", "batter").agg(F.sum("runs_batter").cast("long").alias("runs"))
    means = per.groupBy(F.col("season").alias("_s")).agg(F.avg("runs").alias("season_mean"))
    j = per.join(means, F.col("season").eqNullSafe(F.col("_s"))).drop("_s")
    return j.select("season", "batter", "runs", "season_mean",
                    ratio(F.col("runs"), F.col("season_mean")).alias("normalised"))


# Reference SQL (DuckDB), each appended to scope.SCOPED_TABLES_SQL.
PLAYER_BATTING_SQL = """
, inn AS (SELECT batter, match_id, innings_number, sum(runs_batter) AS r, sum(is_legal) AS l FROM balls GROUP BY ALL)
SELECT batter, count(DISTINCT match_id) AS innings, CAST(sum(r) AS BIGINT) AS runs, CAST(sum(l) AS BIGINT) AS balls,
  100.0 * sum(r) / nullif(sum(l), 0) AS strike_rate, CAST(max(r) AS BIGINT) AS best
FROM inn GROUP BY batter
"""
PLAYER_BOWLING_SQL = """
SELECT bowler, CAST(sum(is_wicket) AS BIGINT) AS wickets, CAST(sum(runs_batter + runs_extras) AS BIGINT) AS runs_conceded,
  CAST(sum(is_legal) AS BIGINT) AS legal_balls, 6.0 * sum(runs_batter + runs_extras) / nullif(sum(is_legal), 0) AS economy,
  sum(is_legal) * 1.0 / nullif(sum(is_wicket), 0) AS bowling_sr, count(DISTINCT match_id) AS innings_bowled
FROM wballs GROUP BY bowler
"""
MATCHUP_SQL = """
SELECT batter, bowler, CAST(sum(runs_batter) AS BIGINT) AS runs, CAST(sum(is_legal) AS BIGINT) AS balls,
  CAST(sum(is_wicket) AS BIGINT) AS dismissals, 100.0 * sum(runs_batter) / nullif(sum(is_legal), 0) AS strike_rate
FROM wballs GROUP BY batter, bowler
"""
RECENT_SQL = """
, recent AS (
  SELECT w.* FROM wballs w JOIN kept k USING (match_id)
  WHERE k.match_date >= (SELECT max(match_date) FROM kept) - INTERVAL 730 DAY
)
"""
TOP_BATTERS_SQL = RECENT_SQL + """
SELECT CAST(row_number() OVER (ORDER BY runs DESC, batter) AS INTEGER) AS rank, * FROM (
  SELECT batter, CAST(sum(runs_batter) AS BIGINT) AS runs, CAST(sum(is_legal) AS BIGINT) AS balls,
    100.0 * sum(runs_batter) / nullif(sum(is_legal), 0) AS strike_rate
  FROM recent GROUP BY batter HAVING sum(is_legal) > 100)
ORDER BY runs DESC, batter LIMIT 15
"""
TOP_BOWLERS_SQL = RECENT_SQL + """
SELECT CAST(row_number() OVER (ORDER BY wickets DESC, economy, bowler) AS INTEGER) AS rank, * FROM (
  SELECT bowler, CAST(sum(is_wicket) AS BIGINT) AS wickets, CAST(sum(is_legal) AS BIGINT) AS balls,
    6.0 * sum(runs_batter + runs_extras) / nullif(sum(is_legal), 0) AS economy
  FROM recent GROUP BY bowler HAVING sum(is_legal) > 100)
ORDER BY wickets DESC, economy, bowler LIMIT 15
"""
BEST_INNINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY innings_runs DESC, match_id, innings_number, batter) AS INTEGER) AS rank, * FROM (
  SELECT b.batter, b.match_id, b.innings_number, CAST(sum(b.runs_batter) AS BIGINT) AS innings_runs, k.match_date
  FROM balls b JOIN kept k USING (match_id) GROUP BY ALL)
ORDER BY innings_runs DESC, match_id, innings_number, batter LIMIT 10
"""
SPELLS_SQL = """
, spells AS (
  SELECT bowler, match_id, innings_number, CAST(sum(is_wicket) AS BIGINT) AS wickets,
    CAST(sum(runs_batter + runs_extras) AS BIGINT) AS runs_conceded, sum(is_legal) AS legal
  FROM wballs GROUP BY ALL
)
"""
BEST_SPELLS_SQL = SPELLS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY wickets DESC, runs_conceded, match_id, innings_number, bowler) AS INTEGER)
  AS rank, bowler, match_id, innings_number, wickets, runs_conceded
FROM spells WHERE wickets >= 3
ORDER BY wickets DESC, runs_conceded, match_id, innings_number, bowler LIMIT 10
"""
BATTING_LEADERBOARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_runs DESC, batter) AS INTEGER) AS rank, * FROM (
  SELECT batter, CAST(sum(runs_batter) AS BIGINT) AS total_runs, CAST(sum(is_legal) AS BIGINT) AS balls,
    count(DISTINCT match_id) AS matches, 100.0 * sum(runs_batter) / nullif(sum(is_legal), 0) AS strike_rate,
    sum(runs_batter) * 1.0 / count(DISTINCT match_id) AS avg_per_match
  FROM balls GROUP BY batter HAVING sum(is_legal) >= 200)
ORDER BY total_runs DESC, batter LIMIT 30
"""
BOWLING_LEADERBOARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY wickets DESC, bowler) AS INTEGER) AS rank, * FROM (
  SELECT bowler, CAST(sum(is_wicket) AS BIGINT) AS wickets, sum(is_legal) / 6.0 AS overs,
    6.0 * sum(runs_batter + runs_extras) / nullif(sum(is_legal), 0) AS economy,
    sum(is_legal) * 1.0 / nullif(sum(is_wicket), 0) AS bowling_sr, count(DISTINCT match_id) AS matches
  FROM wballs GROUP BY bowler HAVING sum(is_legal) / 6.0 >= 60)
ORDER BY wickets DESC, bowler LIMIT 25
"""
PLAYER_TREND_SQL = """
SELECT b.batter, CAST(year(k.match_date) AS INTEGER) AS year, CAST(sum(b.runs_batter) AS BIGINT) AS runs,
  count(DISTINCT b.match_id) AS matches, sum(b.runs_batter) * 1.0 / count(DISTINCT b.match_id) AS avg
FROM balls b JOIN kept k USING (match_id) GROUP BY ALL
"""
BATTER_VENUE_SQL = """
SELECT b.batter, k.venue, count(DISTINCT b.match_id) AS matches, CAST(sum(b.runs_batter) AS BIGINT) AS runs,
  sum(b.runs_batter) * 1.0 / count(DISTINCT b.match_id) AS avg_runs
FROM balls b JOIN kept k USING (match_id) GROUP BY ALL HAVING count(DISTINCT b.match_id) >= 3
"""
CONSISTENCY_INDEX_SQL = """
, inn AS (SELECT batter, match_id, innings_number, sum(runs_batter) AS r FROM balls GROUP BY ALL)
SELECT batter, count(*) AS innings, avg(r) AS mean_runs, stddev_samp(r) AS stddev_runs,
  stddev_samp(r) / nullif(avg(r), 0) AS consistency
FROM inn GROUP BY batter HAVING count(*) >= 5
"""
TOUR_SQL = """
, tour AS (SELECT match_id, event_name, season FROM kept WHERE event_name IS NOT NULL)
"""
TOURNAMENT_BATTING_SQL = TOUR_SQL + """
, inn AS (
  SELECT t.event_name, t.season, b.batter, b.match_id, b.innings_number, sum(b.runs_batter) AS r,
    sum(b.is_legal) AS l, count(*) FILTER (WHERE b.runs_batter = 4) AS fours,
    count(*) FILTER (WHERE b.runs_batter = 6) AS sixes,
    (SELECT count(*) FROM wk w WHERE w.match_id = b.match_id AND w.innings_number = b.innings_number
       AND w.player_out = b.batter) AS outs
  FROM balls b JOIN tour t USING (match_id) GROUP BY ALL
)
SELECT event_name, season, batter, count(*) AS innings, CAST(sum(r) AS BIGINT) AS runs,
  CAST(sum(l) AS BIGINT) AS balls, CAST(sum(outs) AS BIGINT) AS dismissals, sum(r) * 1.0 / nullif(sum(outs), 0) AS average,
  100.0 * sum(r) / nullif(sum(l), 0) AS strike_rate, CAST(sum(fours) AS BIGINT) AS fours,
  CAST(sum(sixes) AS BIGINT) AS sixes, count(*) FILTER (WHERE r >= 50 AND r < 100) AS fifties,
  count(*) FILTER (WHERE r >= 100) AS hundreds
FROM inn GROUP BY ALL
"""
TOURNAMENT_BOWLING_SQL = TOUR_SQL + SPELLS_SQL + """
, ts AS (SELECT t.event_name, t.season, s.* FROM spells s JOIN tour t USING (match_id)),
best AS (
  SELECT event_name, season, bowler, wickets, runs_conceded,
    row_number() OVER (PARTITION BY event_name, season, bowler ORDER BY wickets DESC, runs_conceded) AS rn
  FROM ts
)
SELECT ts.event_name, ts.season, ts.bowler, sum(legal) / 6.0 AS overs, CAST(sum(ts.runs_conceded) AS BIGINT) AS runs_conceded,
  CAST(sum(ts.wickets) AS BIGINT) AS wickets, sum(ts.runs_conceded) * 1.0 / nullif(sum(ts.wickets), 0) AS average,
  6.0 * sum(ts.runs_conceded) / nullif(sum(legal), 0) AS economy,
  count(*) FILTER (WHERE ts.wickets = 4) AS four_wicket_hauls, count(*) FILTER (WHERE ts.wickets >= 5) AS five_wicket_hauls,
  any_value(b.wickets || '/' || b.runs_conceded) AS best_figures
FROM ts JOIN best b ON b.event_name = ts.event_name AND b.season = ts.season AND b.bowler = ts.bowler AND b.rn = 1
GROUP BY ts.event_name, ts.season, ts.bowler
"""
SCORECARD_SQL = """
, card AS (
  SELECT match_id, innings_number, batter, CAST(sum(runs_batter) AS BIGINT) AS runs,
    CAST(sum(is_legal) AS BIGINT) AS balls, count(*) FILTER (WHERE runs_batter = 4) AS fours,
    count(*) FILTER (WHERE runs_batter = 6) AS sixes
  FROM balls GROUP BY ALL
), outs AS (
  SELECT match_id, innings_number, player_out AS batter, arg_min(kind, ("over", ball_in_over, kind)) AS kind
  FROM wk GROUP BY ALL
)
SELECT c.*, coalesce(o.kind, 'not out') AS dismissal FROM card c LEFT JOIN outs o USING (match_id, innings_number, batter)
"""
STAT_AWARDS_SQL = TOUR_SQL + """
, r AS (SELECT t.event_name, t.season, b.batter, sum(b.runs_batter) AS runs FROM balls b JOIN tour t USING (match_id) GROUP BY ALL),
w AS (SELECT t.event_name, t.season, b.bowler, sum(b.is_wicket) AS wk FROM wballs b JOIN tour t USING (match_id) GROUP BY ALL),
rr AS (SELECT *, row_number() OVER (PARTITION BY event_name, season ORDER BY runs DESC, batter) AS rn FROM r),
wr AS (SELECT *, row_number() OVER (PARTITION BY event_name, season ORDER BY wk DESC, bowler) AS rn FROM w WHERE wk > 0)
SELECT rr.event_name, rr.season, rr.batter AS most_runs_player, CAST(rr.runs AS BIGINT) AS most_runs,
  wr.bowler AS most_wickets_player, CAST(coalesce(wr.wk, 0) AS BIGINT) AS most_wickets
FROM rr LEFT JOIN wr ON wr.event_name = rr.event_name AND wr.season = rr.season AND wr.rn = 1
WHERE rr.rn = 1
"""
PLAYER_MATCH_FACT_SQL = """
, bat AS (SELECT match_id, batter AS player, sum(runs_batter) AS runs, sum(is_legal) AS balls_faced FROM wballs GROUP BY ALL),
bowl AS (SELECT match_id, bowler AS player, sum(runs_batter + runs_extras) AS runs_conceded,
  sum(is_legal) AS legal_balls_bowled, sum(is_wicket) AS wickets FROM wballs GROUP BY ALL)
SELECT match_id, player, CAST(coalesce(runs, 0) AS BIGINT) AS runs, CAST(coalesce(balls_faced, 0) AS BIGINT) AS balls_faced,
  CAST(coalesce(runs_conceded, 0) AS BIGINT) AS runs_conceded,
  CAST(coalesce(legal_balls_bowled, 0) AS BIGINT) AS legal_balls_bowled, CAST(coalesce(wickets, 0) AS BIGINT) AS wickets
FROM bat FULL OUTER JOIN bowl USING (match_id, player)
"""
SEASON_NORMALISED_SQL = """
, per AS (SELECT k.season, b.batter, sum(b.runs_batter) AS runs FROM balls b JOIN kept k USING (match_id) GROUP BY ALL)
SELECT season, batter, CAST(runs AS BIGINT) AS runs, avg(runs) OVER (PARTITION BY season) AS season_mean,
  runs / nullif(avg(runs) OVER (PARTITION BY season), 0) AS normalised
FROM per
"""
