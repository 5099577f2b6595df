"""Team and match-level queries over the scoped matches.

Every query returns a DataFrame for all teams (or pairs, venues) at once;
filtering to one team is a ``filter`` on the result.  Percentages are 100
times the share and are not rounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.cricket import ratio
from crease.functions.names import is_decided
from crease.operators.sequence import first_n
from crease.plans import scope
from crease.sources.raw import Tables


def _ctx(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    return t, scope.kept_matches(t)


def _team_matches(t: Tables, kept: DataFrame) -> DataFrame:
    """(match_id, team) of kept matches joined to the match columns."""
    return scope.match_teams(t, kept).join(kept, "match_id")


def _decided(df: DataFrame) -> DataFrame:
    return df.filter(is_decided(F.col("winner"), F.col("result_type")))


def global_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline numbers: kept matches, runs, dismissals and distinct batters."""
    t, kept = _ctx(spark, folder)
    b = scope.balls(t, kept, ["match_id", "batter", "runs_batter", "runs_extras"])
    m = kept.agg(F.count(F.lit(1)).alias("total_matches"))
    r = b.agg(F.coalesce(F.sum(F.col("runs_batter") + F.col("runs_extras")), F.lit(0)).cast("long").alias("total_runs"),
              F.countDistinct("batter").alias("total_players"))
    w = scope.dismissals(t, kept).agg(F.count(F.lit(1)).alias("total_wickets"))
    return m.crossJoin(r).crossJoin(w).select("total_matches", "total_runs", "total_wickets", "total_players")


def team_record(spark: SparkSession, folder: str) -> DataFrame:
    """Per team: matches, wins, win %, toss wins and matches won after winning the toss."""
    t, kept = _ctx(spark, folder)
    tm = _team_matches(t, kept)
    won = F.col("winner") == F.col("team")
    toss = F.col("toss_winner") == F.col("team")
    return tm.groupBy("team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(won).alias("wins"),
        F.count_if(toss).alias("toss_wins"),
        F.count_if(won & toss).alias("toss_and_match_wins"),
    ).select("team", "matches", "wins", ratio(F.col("wins"), F.col("matches"), 100.0).alias("win_pct"),
             "toss_wins", "toss_and_match_wins")


def team_venue_record(spark: SparkSession, folder: str, min_matches: int = 3) -> DataFrame:
    """Each team's record at each venue where it played at least ``min_matches`` matches."""
    t, kept = _ctx(spark, folder)
    tm = _team_matches(t, kept)
    agg = tm.groupBy("team", "venue").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("winner") == F.col("team")).alias("wins"))
    return agg.filter(F.col("matches") >= min_matches).select(
        "team", "venue", "matches", "wins", ratio(F.col("wins"), F.col("matches"), 100.0).alias("win_pct"))


def toss_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How often the toss winner wins the match, per toss decision (decided matches)."""
    _, kept = _ctx(spark, folder)
    agg = _decided(kept).groupBy("toss_decision").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("toss_winner") == F.col("winner")).alias("toss_winner_wins"))
    return agg.select("toss_decision", "matches", "toss_winner_wins",
                      ratio(F.col("toss_winner_wins"), F.col("matches"), 100.0).alias("win_pct"))


def toss_best(spark: SparkSession, folder: str) -> DataFrame:
    """Per venue, the toss decision after which the toss winner wins most often."""
    _, kept = _ctx(spark, folder)
    per = _decided(kept).groupBy("venue", "toss_decision").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("toss_winner") == F.col("winner")).alias("wins"))
    per = per.withColumn("rate", F.col("wins") / F.col("matches"))
    # one row per (venue, decision): tiny groups, an arg-max by aggregate is enough
    best_rate = per.groupBy(F.col("venue").alias("_venue")).agg(F.max("rate").alias("_best"))
    top = per.join(best_rate, F.col("venue").eqNullSafe(F.col("_venue"))).filter(F.col("rate") == F.col("_best"))
    pick = top.groupBy("venue").agg(F.min(F.struct("toss_decision", "matches", "rate")).alias("_p"))
    return pick.select(F.col("venue"), F.col("_p.toss_decision").alias("best_decision"),
                       F.col("_p.matches").alias("matches"), (F.col("_p.rate") * 100.0).alias("win_pct"))


def annual_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's matches, wins and win % per calendar year."""
    t, kept = _ctx(spark, folder)
    tm = _team_matches(t, kept).withColumn("year", F.year("match_date"))
    agg = tm.groupBy("team", "year").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("winner") == F.col("team")).alias("wins"))
    return agg.select("team", F.col("year").cast("int"), "matches", "wins",
                      ratio(F.col("wins"), F.col("matches"), 100.0).alias("win_pct"))


def team_pairs(t: Tables, kept: DataFrame) -> DataFrame:
    """(match_id, team_a, team_b) for every pair of distinct teams of a kept match, team_a < team_b.

    The self join is per match, whose team list is short.
    """
    teams = scope.match_teams(t, kept)
    a = teams.select("match_id", F.col("team").alias("team_a"))
    b = teams.select("match_id", F.col("team").alias("team_b"))
    return a.join(b, "match_id").filter(F.col("team_a") < F.col("team_b"))


def h2h_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of teams that met: matches, wins of each and other results."""
    t, kept = _ctx(spark, folder)
    p = team_pairs(t, kept).join(kept.select("match_id", "winner"), "match_id")
    agg = p.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == F.col("team_a")).alias("wins_a"),
        F.count_if(F.col("winner") == F.col("team_b")).alias("wins_b"))
    return agg.withColumn("other", F.col("matches") - F.col("wins_a") - F.col("wins_b"))


def h2h_last_meetings(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """The ``n`` most recent meetings of every pair of teams."""
    t, kept = _ctx(spark, folder)
    p = team_pairs(t, kept).join(kept.select("match_id", "match_date", "venue", "winner"), "match_id")
    top = first_n(p, ["team_a", "team_b"], [F.col("match_date").desc(), F.col("match_id").desc()], n)
    return top.select("team_a", "team_b", "rank", "match_id", "match_date", "venue", "winner")


def last_n_results(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The last ``n`` results of every team, labelled W, L or NR."""
    t, kept = _ctx(spark, folder)
    teams = scope.match_teams(t, kept)
    others = teams.select("match_id", F.col("team").alias("other"))
    opp = teams.join(others, "match_id").filter(F.col("other") != F.col("team")).groupBy("match_id", "team").agg(
        F.min("other").alias("opponent"))
    rows = teams.join(kept.select("match_id", "match_date", "winner"), "match_id").join(
        opp, ["match_id", "team"], "left")
    top = first_n(rows, ["team"], [F.col("match_date").desc(), F.col("match_id").desc()], n)
    result = (F.when(F.col("winner") == F.col("team"), "W").when(F.col("winner").isNotNull(), "L").otherwise("NR"))
    return top.select("team", "rank", "match_id", "match_date", "opponent", result.alias("result"))


def _innings_teams(t: Tables, kept: DataFrame) -> DataFrame:
    """Per kept match with balls: batting team of innings 1 and of innings 2."""
    b = scope.balls(t, kept, ["match_id", "innings_number", "batting_team"])
    return b.groupBy("match_id").agg(
        F.max(F.when(F.col("innings_number") == 1, F.col("batting_team"))).alias("first_team"),
        F.max(F.when(F.col("innings_number") == 2, F.col("batting_team"))).alias("second_team"))


def bat_first_vs_chase(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's win rate when batting first and when chasing (decided matches)."""
    t, kept = _ctx(spark, folder)
    it = _innings_teams(t, kept).join(_decided(kept).select("match_id", "winner"), "match_id")
    rows = it.select(F.col("first_team").alias("team"), F.lit(1).alias("first"), "winner").unionByName(
        it.select(F.col("second_team").alias("team"), F.lit(0).alias("first"), "winner")).filter(
        F.col("team").isNotNull())
    won = F.col("winner") == F.col("team")
    first = F.col("first") == 1
    agg = rows.groupBy("team").agg(
        F.count_if(first).alias("bat_first_matches"), F.count_if(first & won).alias("bat_first_wins"),
        F.count_if(~first).alias("chase_matches"), F.count_if(~first & won).alias("chase_wins"))
    return agg.select("team", "bat_first_matches", "bat_first_wins", "chase_matches", "chase_wins",
                      ratio(F.col("bat_first_wins"), F.col("bat_first_matches"), 100.0).alias("bat_first_win_pct"),
                      ratio(F.col("chase_wins"), F.col("chase_matches"), 100.0).alias("chase_win_pct"))


def bat_vs_bowl_strength(spark: SparkSession, folder: str, min_innings: int = 8) -> DataFrame:
    """Average innings score made and conceded per team, for teams with ``min_innings`` innings."""
    t, kept = _ctx(spark, folder)
    b = scope.balls(t, kept, ["match_id", "innings_number", "batting_team", "runs_total"])
    inn = b.groupBy("match_id", "innings_number").agg(
        F.max("batting_team").alias("team"), F.sum("runs_total").alias("score"))
    other = inn.filter(F.col("innings_number").isin(1, 2)).select(
        "match_id", (F.lit(3) - F.col("innings_number")).alias("innings_number"), F.col("team").alias("conceding"))
    conceded = inn.join(other, ["match_id", "innings_number"]).groupBy(F.col("conceding").alias("team")).agg(
        F.avg("score").alias("avg_conceded"))
    scored = inn.groupBy("team").agg(F.count(F.lit(1)).alias("innings"), F.avg("score").alias("avg_scored"))
    return scored.filter(F.col("innings") >= min_innings).join(conceded, "team", "left").select(
        "team", "innings", "avg_scored", "avg_conceded")


def toss_by_team(spark: SparkSession, folder: str, min_tosses: int = 5) -> DataFrame:
    """Toss conversion per toss winner and decision, for pairs with ``min_tosses`` kept matches."""
    _, kept = _ctx(spark, folder)
    agg = kept.groupBy("toss_winner", "toss_decision").agg(
        F.count(F.lit(1)).alias("tosses"), F.count_if(F.col("winner") == F.col("toss_winner")).alias("match_wins"))
    return agg.filter(F.col("tosses") >= min_tosses).select(
        "toss_winner", "toss_decision", "tosses", "match_wins",
        ratio(F.col("match_wins"), F.col("tosses"), 100.0).alias("win_pct"))


def team_venue_pivot(spark: SparkSession, folder: str, top_teams: int = 12, top_venues: int = 15,
                     min_matches: int = 5) -> DataFrame:
    """Win % of the busiest teams at the busiest venues, in long form (one row per cell)."""
    t, kept = _ctx(spark, folder)
    tm = _team_matches(t, kept)
    busiest_teams = tm.groupBy("team").count().orderBy(F.desc("count"), F.asc("team")).limit(top_teams)
    busiest_venues = kept.groupBy("venue").count().orderBy(F.desc("count"), F.asc_nulls_last("venue")).limit(
        top_venues)
    cells = tm.join(busiest_teams.select("team"), "team", "left_semi").join(
        busiest_venues.select("venue"), "venue", "left_semi")
    agg = cells.groupBy("team", "venue").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("winner") == F.col("team")).alias("wins"))
    return agg.filter(F.col("matches") >= min_matches).select(
        "team", "venue", "matches", ratio(F.col("wins"), F.col("matches"), 100.0).alias("win_pct"))


def match_filter(team_col: str = "team", team: str | None = None, venue: str | None = None,
                 year_from: int | None = None, year_to: int | None = None):
    """The optional-filter condition as one Column (true when no filter is given)."""
    cond = F.lit(True)
    if team is not None:
        cond = cond & (F.col(team_col) == F.lit(team))
    if venue is not None:
        cond = cond & (F.col("venue") == F.lit(venue))
    if year_from is not None:
        cond = cond & (F.year("match_date") >= F.lit(year_from))
    if year_to is not None:
        cond = cond & (F.year("match_date") <= F.lit(year_to))
    return cond


def filtered_matches(spark: SparkSession, folder: str, team: str | None = None, venue: str | None = None,
                     year_from: int | None = None, year_to: int | None = None) -> DataFrame:
    """Kept matches that satisfy the optional team / venue / year-range filters."""
    t, kept = _ctx(spark, folder)
    out = kept.filter(match_filter(team=None, venue=venue, year_from=year_from, year_to=year_to))
    if team is not None:
        with_team = scope.match_teams(t, kept).filter(F.col("team") == F.lit(team))
        out = out.join(with_team.select("match_id"), "match_id", "left_semi")
    return out.select("match_id", "match_date", "venue", "winner")


def major_teams(spark: SparkSession, folder: str, min_matches: int = 50) -> DataFrame:
    """Teams with at least ``min_matches`` kept matches."""
    t, kept = _ctx(spark, folder)
    return scope.match_teams(t, kept).groupBy("team").agg(F.count(F.lit(1)).alias("matches")).filter(
        F.col("matches") >= min_matches)


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: kept matches, distinct teams and venues, first and last match date."""
    t, kept = _ctx(spark, folder)
    m = kept.agg(F.count(F.lit(1)).alias("matches"), F.countDistinct("venue").alias("venues"),
                 F.min("match_date").alias("first_date"), F.max("match_date").alias("last_date"))
    teams = scope.match_teams(t, kept).agg(F.countDistinct("team").alias("teams"))
    return m.crossJoin(teams).select("matches", "teams", "venues", "first_date", "last_date")


def points_table(spark: SparkSession, folder: str) -> DataFrame:
    """Tournament points table per (event, season, team) with net run rate."""
    t, kept = _ctx(spark, folder)
    tour = kept.filter(F.col("event_name").isNotNull())
    tm = scope.match_teams(t, tour).join(tour.select("match_id", "event_name", "season", "winner"), "match_id")
    rec = tm.groupBy("event_name", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("winner") == F.col("team")).alias("won"),
        F.count_if(F.col("winner").isNotNull() & (F.col("winner") != F.col("team"))).alias("lost"))
    b = scope.balls(t, tour, ["match_id", "batting_team", "runs_total"])
    per_match = b.groupBy("match_id", "batting_team").agg(
        F.sum("runs_total").alias("runs"), F.sum("is_legal").alias("legal"))
    sides = tm.select("match_id", "event_name", "season", "team").join(per_match, "match_id")
    batting = F.col("batting_team") == F.col("team")
    rates = sides.groupBy("event_name", "season", "team").agg(
        F.sum(F.when(batting, F.col("runs"))).alias("rs"), F.sum(F.when(batting, F.col("legal"))).alias("bf"),
        F.sum(F.when(~batting, F.col("runs"))).alias("rc"), F.sum(F.when(~batting, F.col("legal"))).alias("bb"))
    nrr = F.when((F.coalesce("bf", F.lit(0)) > 0) & (F.coalesce("bb", F.lit(0)) > 0),
                 F.col("rs") / (F.col("bf") / 6.0) - F.col("rc") / (F.col("bb") / 6.0))
    out = rec.join(rates, ["event_name", "season", "team"], "left")
    no_result = F.col("played") - F.col("won") - F.col("lost")
    return out.select("event_name", "season", "team", "played", "won", "lost", no_result.alias("no_result"),
                      (F.lit(2) * F.col("won") + no_result).alias("points"), nrr.alias("net_run_rate"))


# Reference SQL (DuckDB), each appended to scope.SCOPED_TABLES_SQL.
GLOBAL_KPIS_SQL = """
SELECT (SELECT count(*) FROM kept) AS total_matches,
  CAST((SELECT coalesce(sum(runs_batter + runs_extras), 0) FROM balls) AS BIGINT) AS total_runs,
  (SELECT count(*) FROM wk) AS total_wickets, (SELECT count(DISTINCT batter) FROM balls) AS total_players
"""
TEAM_RECORD_SQL = """
SELECT t.team, count(*) AS matches, count(*) FILTER (WHERE k.winner = t.team) AS wins,
  100.0 * count(*) FILTER (WHERE k.winner = t.team) / count(*) AS win_pct,
  count(*) FILTER (WHERE k.toss_winner = t.team) AS toss_wins,
  count(*) FILTER (WHERE k.toss_winner = t.team AND k.winner = t.team) AS toss_and_match_wins
FROM mteams t JOIN kept k USING (match_id) GROUP BY t.team
"""
TEAM_VENUE_RECORD_SQL = """
SELECT t.team, k.venue, count(*) AS matches, count(*) FILTER (WHERE k.winner = t.team) AS wins,
  100.0 * count(*) FILTER (WHERE k.winner = t.team) / count(*) AS win_pct
FROM mteams t JOIN kept k USING (match_id) GROUP BY t.team, k.venue HAVING count(*) >= 3
"""
TOSS_IMPACT_SQL = """
SELECT toss_decision, count(*) AS matches, count(*) FILTER (WHERE toss_winner = winner) AS toss_winner_wins,
  100.0 * count(*) FILTER (WHERE toss_winner = winner) / count(*) AS win_pct
FROM decided GROUP BY toss_decision
"""
TOSS_BEST_SQL = """
, per AS (
  SELECT venue, toss_decision, count(*) AS matches,
         count(*) FILTER (WHERE toss_winner = winner) * 1.0 / count(*) AS rate
  FROM decided GROUP BY venue, toss_decision
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY venue ORDER BY rate DESC, toss_decision) AS rn FROM per
)
SELECT venue, toss_decision AS best_decision, matches, 100.0 * rate AS win_pct FROM ranked WHERE rn = 1
"""
ANNUAL_WIN_RATE_SQL = """
SELECT t.team, CAST(year(k.match_date) AS INTEGER) AS year, count(*) AS matches,
  count(*) FILTER (WHERE k.winner = t.team) AS wins,
  100.0 * count(*) FILTER (WHERE k.winner = t.team) / count(*) AS win_pct
FROM mteams t JOIN kept k USING (match_id) GROUP BY ALL
"""
PAIRS_SQL = """
, pairs AS (
  SELECT a.match_id, a.team AS team_a, b.team AS team_b FROM mteams a JOIN mteams b
  ON a.match_id = b.match_id AND a.team < b.team
)
"""
H2H_SUMMARY_SQL = PAIRS_SQL + """
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE k.winner = team_a) AS wins_a,
  count(*) FILTER (WHERE k.winner = team_b) AS wins_b,
  count(*) - count(*) FILTER (WHERE k.winner = team_a) - count(*) FILTER (WHERE k.winner = team_b) AS other
FROM pairs JOIN kept k USING (match_id) GROUP BY team_a, team_b
"""
H2H_LAST_MEETINGS_SQL = PAIRS_SQL + """
SELECT * FROM (
  SELECT team_a, team_b, CAST(row_number() OVER (PARTITION BY team_a, team_b
         ORDER BY k.match_date DESC, k.match_id DESC) AS INTEGER) AS rank, match_id, k.match_date, k.venue, k.winner
  FROM pairs JOIN kept k USING (match_id))
WHERE rank <= 8
"""
LAST_N_RESULTS_SQL = """
SELECT * FROM (
  SELECT t.team, CAST(row_number() OVER (PARTITION BY t.team ORDER BY k.match_date DESC, k.match_id DESC)
         AS INTEGER) AS rank, t.match_id, k.match_date,
    (SELECT min(o.team) FROM mteams o WHERE o.match_id = t.match_id AND o.team <> t.team) AS opponent,
    CASE WHEN k.winner = t.team THEN 'W' WHEN k.winner IS NOT NULL THEN 'L' ELSE 'NR' END AS result
  FROM mteams t JOIN kept k USING (match_id))
WHERE rank <= 10
"""
BAT_FIRST_VS_CHASE_SQL = """
, it AS (
  SELECT match_id, max(CASE WHEN innings_number = 1 THEN batting_team END) AS first_team,
         max(CASE WHEN innings_number = 2 THEN batting_team END) AS second_team
  FROM balls GROUP BY match_id
), r AS (
  SELECT first_team AS team, 1 AS first, d.winner FROM it JOIN decided d USING (match_id)
  UNION ALL SELECT second_team, 0, d.winner FROM it JOIN decided d USING (match_id)
)
SELECT team, count(*) FILTER (WHERE first = 1) AS bat_first_matches,
  count(*) FILTER (WHERE first = 1 AND winner = team) AS bat_first_wins,
  count(*) FILTER (WHERE first = 0) AS chase_matches,
  count(*) FILTER (WHERE first = 0 AND winner = team) AS chase_wins,
  100.0 * count(*) FILTER (WHERE first = 1 AND winner = team) / nullif(count(*) FILTER (WHERE first = 1), 0)
    AS bat_first_win_pct,
  100.0 * count(*) FILTER (WHERE first = 0 AND winner = team) / nullif(count(*) FILTER (WHERE first = 0), 0)
    AS chase_win_pct
FROM r WHERE team IS NOT NULL GROUP BY team
"""
BAT_VS_BOWL_STRENGTH_SQL = """
, inn AS (
  SELECT match_id, innings_number, max(batting_team) AS team, sum(runs_total) AS score FROM balls GROUP BY ALL
), conc AS (
  SELECT o.team AS team, avg(i.score) AS avg_conceded FROM inn i JOIN inn o
  ON o.match_id = i.match_id AND i.innings_number IN (1, 2) AND o.innings_number = 3 - i.innings_number
  GROUP BY o.team
), sc AS (SELECT team, count(*) AS innings, avg(score) AS avg_scored FROM inn GROUP BY team)
SELECT sc.team, sc.innings, sc.avg_scored, conc.avg_conceded FROM sc LEFT JOIN conc USING (team)
WHERE sc.innings >= 8
"""
TOSS_BY_TEAM_SQL = """
SELECT toss_winner, toss_decision, count(*) AS tosses, count(*) FILTER (WHERE winner = toss_winner) AS match_wins,
  100.0 * count(*) FILTER (WHERE winner = toss_winner) / count(*) AS win_pct
FROM kept GROUP BY ALL HAVING count(*) >= 5
"""
TEAM_VENUE_PIVOT_SQL = """
, bt AS (SELECT team FROM mteams GROUP BY team ORDER BY count(*) DESC, team LIMIT 12),
bv AS (SELECT venue FROM kept GROUP BY venue ORDER BY count(*) DESC, venue NULLS LAST LIMIT 15)
SELECT t.team, k.venue, count(*) AS matches, 100.0 * count(*) FILTER (WHERE k.winner = t.team) / count(*) AS win_pct
FROM mteams t JOIN kept k USING (match_id)
WHERE t.team IN (SELECT team FROM bt) AND k.venue IN (SELECT venue FROM bv)
GROUP BY ALL HAVING count(*) >= 5
"""
FILTERED_MATCHES_SQL = "SELECT match_id, match_date, venue, winner FROM kept"
MAJOR_TEAMS_SQL = "SELECT team, count(*) AS matches FROM mteams GROUP BY team HAVING count(*) >= 50"
DATASET_SUMMARY_SQL = """
SELECT count(*) AS matches, (SELECT count(DISTINCT team) FROM mteams) AS teams, count(DISTINCT venue) AS venues,
  min(match_date) AS first_date, max(match_date) AS last_date FROM kept
"""
POINTS_TABLE_SQL = """
, tour AS (SELECT * FROM kept WHERE event_name IS NOT NULL),
tm AS (SELECT t.match_id, t.team, k.event_name, k.season, k.winner FROM mteams t JOIN tour k USING (match_id)),
pm AS (SELECT match_id, batting_team, sum(runs_total) AS runs, sum(is_legal) AS legal FROM balls GROUP BY ALL),
rt AS (
  SELECT tm.event_name, tm.season, tm.team,
    sum(CASE WHEN pm.batting_team = tm.team THEN pm.runs END) AS rs,
    sum(CASE WHEN pm.batting_team = tm.team THEN pm.legal END) AS bf,
    sum(CASE WHEN pm.batting_team <> tm.team THEN pm.runs END) AS rc,
    sum(CASE WHEN pm.batting_team <> tm.team THEN pm.legal END) AS bb
  FROM tm JOIN pm USING (match_id) GROUP BY ALL
), rec AS (
  SELECT event_name, season, team, count(*) AS played, count(*) FILTER (WHERE winner = team) AS won,
    count(*) FILTER (WHERE winner IS NOT NULL AND winner <> team) AS lost
  FROM tm GROUP BY ALL
)
SELECT rec.event_name, rec.season, rec.team, played, won, lost, played - won - lost AS no_result,
  2 * won + (played - won - lost) AS points,
  CASE WHEN coalesce(bf, 0) > 0 AND coalesce(bb, 0) > 0 THEN rs / (bf / 6.0) - rc / (bb / 6.0) END AS net_run_rate
FROM rec LEFT JOIN rt USING (event_name, season, team)
"""
