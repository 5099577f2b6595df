"""Leak-free pre-match features.

Every feature of a match is computed only from matches that come before it:
"previous N matches" features use the team's match order (match_date, then
match_id); "history" features (head to head, venue) use matches on strictly
earlier dates.  Positions come from ``running_totals`` and earlier-date sums
from ``before_date_totals``; both keep a busy team or venue from landing in a
single task.  The same code serves training rows and logged predictions
(``serving_features``), so the two never disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.sequence import asof_totals, before_date_totals, join_on_keys, running_totals, trailing_join
from crease.plans import scope
from crease.session import work_dir
from crease.sources.raw import Tables

MODEL_FEATURES = [
    "toss_bat", "venue_avg_1st_inns_runs", "venue_chase_success_rate", "h2h_advantage",
    "form_last5_diff", "form_last10_diff", "momentum_diff", "venue_win_rate_diff",
]
FEATURE_TABLE_COLUMNS = [
    "match_id", "match_date", "venue", "team_1", "team_2", "toss_bat", *MODEL_FEATURES[1:], "team_1_win",
]
DEFAULT_RATE = 0.5
DEFAULT_VENUE_TOTAL = 150.0


# --------------------------------------------------------------------------- team sequences
def team_rows(fm: DataFrame) -> DataFrame:
    """Two rows per feature match: (match_id, match_date, venue, team, win)."""
    sides = F.explode(F.array(F.col("team_1"), F.col("team_2"))).alias("team")
    rows = fm.select("match_id", "match_date", "venue", "winner", sides)
    return rows.withColumn("win", F.when(F.col("winner") == F.col("team"), 1).otherwise(0)).drop("winner")


def team_positions(rows: DataFrame) -> DataFrame:
    """Position of each team row within the team's (match_date, match_id) order."""
    return running_totals(rows, ["team"], ["match_date", "match_id"])


def rolling_team_stats(fm: DataFrame) -> DataFrame:
    """Per (match_id, team): form over the previous 5 and 10 rows and momentum."""
    rows = team_positions(team_rows(fm))
    d = F.col("_d")
    stats = trailing_join(
        rows, rows.select("team", "pos", "win"), ["team"], "pos", 10,
        [
            F.sum(F.when(d <= 5, F.col("win"))).alias("_w5"),
            F.count(F.when(d <= 5, F.lit(1))).alias("_c5"),
            F.sum("win").alias("_w10"),
            F.count(F.lit(1)).alias("_c10"),
            F.sum(F.when(d <= 5, (F.lit(6) - d) * F.col("win"))).alias("_wm"),
        ],
    )
    return stats.select(
        "match_id", "team", "match_date",
        F.coalesce(F.col("_w5") / F.col("_c5"), F.lit(DEFAULT_RATE)).alias("form_last5"),
        F.coalesce(F.col("_w10") / F.col("_c10"), F.lit(DEFAULT_RATE)).alias("form_last10"),
        F.when(F.col("_c5") == 5, F.col("_wm") / F.lit(15.0)).otherwise(F.lit(DEFAULT_RATE)).alias("momentum"),
    )


# --------------------------------------------------------------------------- history features
def _pair_events(fm: DataFrame) -> DataFrame:
    return fm.select(
        "match_id", "match_date", "team_1", "winner",
        F.least("team_1", "team_2").alias("pair_a"),
        F.greatest("team_1", "team_2").alias("pair_b"),
    ).select(
        "*",
        F.when(F.col("winner") == F.col("pair_a"), 1).otherwise(0).alias("wins_a"),
        F.when(F.col("winner") == F.col("pair_b"), 1).otherwise(0).alias("wins_b"),
    )


def _h2h_rate(n, wins_a, wins_b, team_1, pair_a):
    own = F.when(team_1 == pair_a, wins_a).otherwise(wins_b)
    return F.when(F.coalesce(n, F.lit(0)) > 0, own / n).otherwise(F.lit(DEFAULT_RATE))


def _venue_events(fm: DataFrame, first_innings: DataFrame) -> DataFrame:
    chase_won = ((F.col("toss_decision") == "bat") & (F.col("team_1_win") == 0)) | (
        (F.col("toss_decision") == "field") & (F.col("team_1_win") == 1)
    )
    return fm.join(first_innings, "match_id", "left").select(
        "match_id", "match_date", "venue",
        F.when(chase_won, 1).otherwise(0).alias("chase_won"),
        F.col("first_total"),
        F.when(F.col("first_total").isNotNull(), 1).otherwise(0).alias("has_total"),
    )


def first_innings_totals(t: Tables) -> DataFrame:
    """innings.total_runs of each match's innings 1 row (copies collapse)."""
    return (
        t.innings.filter(F.col("innings_number") == 1)
        .groupBy("match_id")
        .agg(F.max("total_runs").alias("first_total"))
    )


def history_events(fm: DataFrame, first_innings: DataFrame) -> DataFrame:
    """History events of three kinds in one key layout (kind, k1, k2) with three value slots.

    * ``pair``  (team a, team b): meetings, wins of a, wins of b;
    * ``venue`` (venue, ''): matches, chases won, first-innings runs, matches with a total;
    * ``tv``    (team, venue): matches of the team at the venue, its wins.
    """
    pair = _pair_events(fm).select(
        F.lit("pair").alias("kind"), F.col("pair_a").alias("k1"), F.col("pair_b").alias("k2"), "match_date",
        F.col("wins_a").cast("double").alias("v1"), F.col("wins_b").cast("double").alias("v2"),
        F.lit(0.0).alias("v3"))
    ven = _venue_events(fm, first_innings).filter(F.col("venue").isNotNull()).select(
        F.lit("venue").alias("kind"), F.col("venue").alias("k1"), F.lit("").alias("k2"), "match_date",
        F.col("chase_won").cast("double").alias("v1"), F.col("first_total").cast("double").alias("v2"),
        F.col("has_total").cast("double").alias("v3"))
    tv = team_rows(fm).filter(F.col("venue").isNotNull()).select(
        F.lit("tv").alias("kind"), F.col("team").alias("k1"), F.col("venue").alias("k2"), "match_date",
        F.col("win").cast("double").alias("v1"), F.lit(0.0).alias("v2"), F.lit(0.0).alias("v3"))
    return pair.unionByName(ven).unionByName(tv)


def history_totals(fm: DataFrame, first_innings: DataFrame) -> DataFrame:
    """Earlier-date totals of the three history keys in one ordered pass."""
    return before_date_totals(history_events(fm, first_innings), ["kind", "k1", "k2"], "match_date",
                              ["v1", "v2", "v3"])


def _history_of(hist: DataFrame, kind: str) -> DataFrame:
    return hist.filter(F.col("kind") == kind).drop("kind")


def h2h_from(fm: DataFrame, hist: DataFrame) -> DataFrame:
    """Per feature match: earlier meetings of the pair and team_1's share of them."""
    ev = _pair_events(fm)
    h = _history_of(hist, "pair").withColumnRenamed("k1", "pair_a").withColumnRenamed("k2", "pair_b")
    j = ev.join(h, ["pair_a", "pair_b", "match_date"], "left")
    return j.select(
        "match_id",
        F.coalesce(F.col("n_before"), F.lit(0)).cast("long").alias("h2h_matches"),
        _h2h_rate(F.col("n_before"), F.col("v1_before"), F.col("v2_before"), F.col("team_1"),
                  F.col("pair_a")).alias("h2h_rate"),
    )


def venue_from(fm: DataFrame, hist: DataFrame) -> DataFrame:
    """Per feature match: chase success and mean first-innings total at the venue before its date."""
    h = _history_of(hist, "venue").withColumnRenamed("k1", "venue").drop("k2")
    j = fm.select("match_id", "venue", "match_date").join(h, ["venue", "match_date"], "left")
    return j.select(
        "match_id",
        F.when(F.col("n_before") > 0, F.col("v1_before") / F.col("n_before"))
        .otherwise(F.lit(DEFAULT_RATE)).alias("venue_chase_success_rate"),
        F.when(F.col("v3_before") > 0, F.col("v2_before") / F.col("v3_before"))
        .otherwise(F.lit(DEFAULT_VENUE_TOTAL)).alias("venue_avg_1st_inns_runs"),
    )


def team_venue_from(fm: DataFrame, hist: DataFrame) -> DataFrame:
    """Per feature match: each team's win share at the venue before the match date."""
    h = _history_of(hist, "tv")
    rate = F.when(F.col("n_before") > 0, F.col("v1_before") / F.col("n_before")).otherwise(F.lit(DEFAULT_RATE))
    h1 = h.select(F.col("k1").alias("team_1"), F.col("k2").alias("venue"), "match_date", rate.alias("r1"))
    h2 = h.select(F.col("k1").alias("team_2"), F.col("k2").alias("venue"), "match_date", rate.alias("r2"))
    out = fm.select("match_id", "team_1", "team_2", "venue", "match_date").join(
        h1, ["team_1", "venue", "match_date"], "left").join(h2, ["team_2", "venue", "match_date"], "left")
    r1 = F.coalesce(F.col("r1"), F.lit(DEFAULT_RATE))
    r2 = F.coalesce(F.col("r2"), F.lit(DEFAULT_RATE))
    return out.select(
        "match_id", r1.alias("team_1_venue_win_rate"), r2.alias("team_2_venue_win_rate"),
        (r1 - r2).alias("venue_win_rate_diff"),
    )


def _features_base(t: Tables):
    """Feature matches (cached: every feature branch reads them) and their history totals."""
    fm = scope.feature_matches(t).cache()
    return fm, history_totals(fm, first_innings_totals(t)).cache()


# --------------------------------------------------------------------------- feature table
def build_feature_table(t: Tables) -> DataFrame:
    return features_from(*_features_base(t))


def features_from(fm: DataFrame, hist: DataFrame) -> DataFrame:
    """The feature table of the matches ``fm``, given the history totals over them."""
    form = rolling_team_stats(fm).cache()
    f1 = form.select("match_id", F.col("team").alias("team_1"), F.col("form_last5").alias("f5_1"),
                     F.col("form_last10").alias("f10_1"), F.col("momentum").alias("m_1"))
    f2 = form.select("match_id", F.col("team").alias("team_2"), F.col("form_last5").alias("f5_2"),
                     F.col("form_last10").alias("f10_2"), F.col("momentum").alias("m_2"))
    out = (
        fm.join(f1, ["match_id", "team_1"], "left")
        .join(f2, ["match_id", "team_2"], "left")
        .join(venue_from(fm, hist), "match_id", "left")
        .join(h2h_from(fm, hist), "match_id", "left")
        .join(team_venue_from(fm, hist), "match_id", "left")
    )
    return out.select(
        "match_id", "match_date", "venue", "team_1", "team_2",
        F.when(F.col("toss_decision") == "bat", 1).otherwise(0).alias("toss_bat"),
        F.col("venue_avg_1st_inns_runs").cast("double"),
        F.col("venue_chase_success_rate").cast("double"),
        (F.col("h2h_rate") - F.lit(0.5)).alias("h2h_advantage"),
        (F.col("f5_1") - F.col("f5_2")).alias("form_last5_diff"),
        (F.col("f10_1") - F.col("f10_2")).alias("form_last10_diff"),
        (F.col("m_1") - F.col("m_2")).alias("momentum_diff"),
        F.col("venue_win_rate_diff"),
        F.col("team_1_win").cast("int"),
    )


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per decided scoped match with leak-free difference features, written as Parquet and read back."""
    return feature_table_to(spark, folder, work_dir(spark, "features"))


def feature_table_to(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Write the feature table as a new Parquet table at ``out_path`` and return it."""
    build_feature_table(Tables(spark, folder)).write.parquet(out_path)
    return spark.read.parquet(out_path)


def rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    """Per (match_id, team) of decided matches: win rate over the previous 5 and 10 decided matches."""
    s = rolling_team_stats(scope.feature_matches(Tables(spark, folder)))
    return s.select("match_id", "team", "form_last5", "form_last10")


def momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Per (match_id, team): (5*w1 + 4*w2 + 3*w3 + 2*w4 + w5) / 15 over the last five results, 0.5 before five exist."""
    s = rolling_team_stats(scope.feature_matches(Tables(spark, folder)))
    return s.select("match_id", "team", "momentum")


def h2h_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Head-to-head share of team_1 over the pair's meetings on earlier dates."""
    fm, hist = _features_base(Tables(spark, folder))
    return h2h_from(fm, hist)


def venue_chase_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Share of earlier matches at the venue won by the chasing side (0.5 without history)."""
    fm, hist = _features_base(Tables(spark, folder))
    return venue_from(fm, hist).select("match_id", "venue_chase_success_rate")


def venue_expanding_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean first-innings total at the venue over earlier dates (150 without history)."""
    fm, hist = _features_base(Tables(spark, folder))
    return venue_from(fm, hist).select("match_id", "venue_avg_1st_inns_runs")


def team_venue_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's earlier win share at the venue and the difference team_1 - team_2."""
    fm, hist = _features_base(Tables(spark, folder))
    return team_venue_from(fm, hist)


# --------------------------------------------------------------------------- serving
def build_serving_features(t: Tables, requests: DataFrame) -> DataFrame:
    """Features for (request_id, team_1, team_2, venue, as_of_date) requests.

    Only feature matches dated strictly before ``as_of_date`` count, with the
    same definitions as the training features.
    """
    fm = scope.feature_matches(t).cache()
    req = requests.withColumnRenamed("as_of_date", "match_date")

    # form over the last five matches before the date, per side
    rows = team_positions(team_rows(fm))
    probes = req.select(F.col("team_1").alias("team"), "match_date").unionByName(
        req.select(F.col("team_2").alias("team"), "match_date"))
    k = asof_totals(rows, probes, ["team"], "match_date").withColumnRenamed("n_before", "pos")
    d = F.col("_d")
    form = trailing_join(
        k, rows.select("team", "pos", "win"), ["team"], "pos", 10,
        [F.sum(F.when(d <= 5, F.col("win"))).alias("_w5"), F.count(F.when(d <= 5, F.lit(1))).alias("_c5"),
         F.sum("win").alias("_w10"), F.count(F.lit(1)).alias("_c10"),
         F.sum(F.when(d <= 5, (F.lit(6) - d) * F.col("win"))).alias("_wm")],
    ).select(
        "team", "match_date",
        F.coalesce(F.col("_w5") / F.col("_c5"), F.lit(DEFAULT_RATE)).alias("form"),
        F.coalesce(F.col("_w10") / F.col("_c10"), F.lit(DEFAULT_RATE)).alias("form10"),
        F.when(F.col("_c5") == 5, F.col("_wm") / F.lit(15.0)).otherwise(F.lit(DEFAULT_RATE)).alias("mom"))

    preq = req.select("*", F.least("team_1", "team_2").alias("pair_a"), F.greatest("team_1", "team_2").alias("pair_b"))
    # every history lookup of every request in one as-of pass over the keyed events
    probes = (
        preq.select(F.lit("pair").alias("kind"), F.col("pair_a").alias("k1"), F.col("pair_b").alias("k2"), "match_date")
        .unionByName(req.select(F.lit("venue").alias("kind"), F.col("venue").alias("k1"), F.lit("").alias("k2"),
                                "match_date"))
        .unionByName(req.select(F.lit("tv").alias("kind"), F.col("team_1").alias("k1"), F.col("venue").alias("k2"),
                                "match_date"))
        .unionByName(req.select(F.lit("tv").alias("kind"), F.col("team_2").alias("k1"), F.col("venue").alias("k2"),
                                "match_date"))
        .filter(F.col("k1").isNotNull() & F.col("k2").isNotNull())
    )
    hist = asof_totals(history_events(fm, first_innings_totals(t)), probes, ["kind", "k1", "k2"], "match_date",
                       ["v1", "v2", "v3"]).cache()
    ph = _history_of(hist, "pair").select(F.col("k1").alias("pair_a"), F.col("k2").alias("pair_b"), "match_date",
                                          "n_before", F.col("v1_before").alias("wins_a_before"),
                                          F.col("v2_before").alias("wins_b_before"))
    vh = _history_of(hist, "venue").select(F.col("k1").alias("venue"), "match_date",
                                           F.col("n_before").alias("n_before_vh"),
                                           F.col("v1_before").alias("chase_won_before"),
                                           F.col("v2_before").alias("first_total_before"),
                                           F.col("v3_before").alias("has_total_before"))
    tv = _history_of(hist, "tv").select(
        F.col("k1").alias("team"), F.col("k2").alias("venue"), "match_date",
        F.when(F.col("n_before") > 0, F.col("v1_before") / F.col("n_before")).alias("tv_rate"))

    f1 = form.select(F.col("team").alias("team_1"), "match_date", F.col("form").alias("form_1"),
                     F.col("form10").alias("form10_1"), F.col("mom").alias("mom_1"))
    f2 = form.select(F.col("team").alias("team_2"), "match_date", F.col("form").alias("form_2"),
                     F.col("form10").alias("form10_2"), F.col("mom").alias("mom_2"))
    tv1 = tv.select(F.col("team").alias("team_1"), "venue", "match_date", F.col("tv_rate").alias("tv_1"))
    tv2 = tv.select(F.col("team").alias("team_2"), "venue", "match_date", F.col("tv_rate").alias("tv_2"))
    out = (
        preq.join(f1, ["team_1", "match_date"], "left")
        .join(f2, ["team_2", "match_date"], "left")
        .join(ph, ["pair_a", "pair_b", "match_date"], "left")
        .join(vh, ["venue", "match_date"], "left")
        .join(tv1, ["team_1", "venue", "match_date"], "left")
        .join(tv2, ["team_2", "venue", "match_date"], "left")
    )
    return out.select(
        "request_id",
        (F.coalesce("form_1", F.lit(DEFAULT_RATE)) - F.coalesce("form_2", F.lit(DEFAULT_RATE))).alias("form_last5_diff"),
        _h2h_rate(F.col("n_before"), F.col("wins_a_before"), F.col("wins_b_before"), F.col("team_1"),
                  F.col("pair_a")).alias("h2h_rate"),
        F.when(F.col("has_total_before") > 0, F.col("first_total_before") / F.col("has_total_before"))
        .otherwise(F.lit(DEFAULT_VENUE_TOTAL)).alias("venue_avg_1st_inns_runs"),
        F.when(F.col("n_before_vh") > 0, F.col("chase_won_before") / F.col("n_before_vh"))
        .otherwise(F.lit(DEFAULT_RATE)).alias("venue_chase_success_rate"),
        (F.coalesce("tv_1", F.lit(DEFAULT_RATE)) - F.coalesce("tv_2", F.lit(DEFAULT_RATE))).alias("venue_win_rate_diff"),
        (F.coalesce("form10_1", F.lit(DEFAULT_RATE)) - F.coalesce("form10_2", F.lit(DEFAULT_RATE))).alias(
            "form_last10_diff"),
        (F.coalesce("mom_1", F.lit(DEFAULT_RATE)) - F.coalesce("mom_2", F.lit(DEFAULT_RATE))).alias("momentum_diff"),
    )


def serving_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features of every logged prediction, as of the prediction's day."""
    t = Tables(spark, folder)
    req = t.predictions.select(
        F.col("prediction_id").alias("request_id"), "team_1", "team_2", "venue",
        F.to_date("predicted_at").alias("as_of_date"),
    )
    return build_serving_features(t, req).select(
        F.col("request_id").alias("prediction_id"), "form_last5_diff", "h2h_rate", "venue_avg_1st_inns_runs",
        "venue_chase_success_rate", "venue_win_rate_diff")


def cv_fold_assignment(fm: DataFrame, folds: int = 5) -> DataFrame:
    """Walk-forward test folds: rows r in [n-(F-k)*ts, n-(F-1-k)*ts) form block k, ts = n // (F+1)."""
    ranked = running_totals(fm.select("match_id", "match_date"), [], ["match_date", "match_id"], pos="row_index")
    n = fm.agg(F.count(F.lit(1)).alias("_n"))
    j = ranked.crossJoin(n)
    ts = F.floor(F.col("_n") / F.lit(folds + 1))
    start = F.col("_n") - F.lit(folds) * ts
    fold = F.when((ts > 0) & (F.col("row_index") >= start), F.floor((F.col("row_index") - start) / ts))
    return j.select("match_id", F.col("row_index").cast("long"), fold.cast("int").alias("test_fold"))


def cv_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign decided matches to five walk-forward test folds in time order."""
    return cv_fold_assignment(scope.feature_matches(Tables(spark, folder)))


# Reference SQL (DuckDB) of the training features, written the direct way:
# ROWS windows for "previous N matches" and correlated sub-queries for
# "strictly earlier date" history.  Appended to scope.SCOPED_TABLES_SQL.
TEAM_FORM_ROWS_SQL = """
, tr AS (
  SELECT match_id, match_date, venue, team_1 AS team, CASE WHEN winner = team_1 THEN 1 ELSE 0 END AS win FROM fm
  UNION ALL
  SELECT match_id, match_date, venue, team_2 AS team, CASE WHEN winner = team_2 THEN 1 ELSE 0 END AS win FROM fm
), form AS (
  SELECT match_id, team,
    coalesce(avg(win) OVER w5, 0.5) AS form_last5,
    coalesce(avg(win) OVER w10, 0.5) AS form_last10,
    CASE WHEN count(*) OVER w5 = 5 THEN
      (5 * lag(win, 1) OVER w + 4 * lag(win, 2) OVER w + 3 * lag(win, 3) OVER w
       + 2 * lag(win, 4) OVER w + lag(win, 5) OVER w) / 15.0
    ELSE 0.5 END AS momentum
  FROM tr
  WINDOW w AS (PARTITION BY team ORDER BY match_date, match_id),
         w5 AS (PARTITION BY team ORDER BY match_date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
         w10 AS (PARTITION BY team ORDER BY match_date, match_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
), fi AS (
  SELECT match_id, max(total_runs) AS first_total FROM innings WHERE innings_number = 1 GROUP BY match_id
), hist AS (
  SELECT f.match_id,
    coalesce((SELECT avg(fi.first_total) FROM fm p JOIN fi ON fi.match_id = p.match_id
              WHERE p.venue = f.venue AND p.match_date < f.match_date), 150.0) AS venue_avg_1st_inns_runs,
    coalesce((SELECT avg(CASE WHEN (p.toss_decision = 'bat' AND p.team_1_win = 0)
                               OR (p.toss_decision = 'field' AND p.team_1_win = 1) THEN 1.0 ELSE 0.0 END)
              FROM fm p WHERE p.venue = f.venue AND p.match_date < f.match_date), 0.5) AS venue_chase_success_rate,
    (SELECT count(*) FROM fm p WHERE least(p.team_1, p.team_2) = least(f.team_1, f.team_2)
       AND greatest(p.team_1, p.team_2) = greatest(f.team_1, f.team_2) AND p.match_date < f.match_date)
      AS h2h_matches,
    coalesce((SELECT avg(CASE WHEN p.winner = f.team_1 THEN 1.0 ELSE 0.0 END) FROM fm p
              WHERE least(p.team_1, p.team_2) = least(f.team_1, f.team_2)
                AND greatest(p.team_1, p.team_2) = greatest(f.team_1, f.team_2)
                AND p.match_date < f.match_date), 0.5) AS h2h_rate,
    coalesce((SELECT avg(CASE WHEN p.winner = f.team_1 THEN 1.0 ELSE 0.0 END) FROM fm p
              WHERE p.venue = f.venue AND p.match_date < f.match_date AND f.team_1 IN (p.team_1, p.team_2)), 0.5)
      AS team_1_venue_win_rate,
    coalesce((SELECT avg(CASE WHEN p.winner = f.team_2 THEN 1.0 ELSE 0.0 END) FROM fm p
              WHERE p.venue = f.venue AND p.match_date < f.match_date AND f.team_2 IN (p.team_1, p.team_2)), 0.5)
      AS team_2_venue_win_rate
  FROM fm f
)
"""

FEATURE_TABLE_SQL = """
SELECT f.match_id, f.match_date, f.venue, f.team_1, f.team_2,
  CASE WHEN f.toss_decision = 'bat' THEN 1 ELSE 0 END AS toss_bat,
  h.venue_avg_1st_inns_runs, h.venue_chase_success_rate, h.h2h_rate - 0.5 AS h2h_advantage,
  a.form_last5 - b.form_last5 AS form_last5_diff, a.form_last10 - b.form_last10 AS form_last10_diff,
  a.momentum - b.momentum AS momentum_diff,
  h.team_1_venue_win_rate - h.team_2_venue_win_rate AS venue_win_rate_diff, f.team_1_win
FROM fm f JOIN hist h USING (match_id)
JOIN form a ON a.match_id = f.match_id AND a.team = f.team_1
JOIN form b ON b.match_id = f.match_id AND b.team = f.team_2
"""
ROLLING_FORM_SQL = "SELECT match_id, team, form_last5, form_last10 FROM form"
MOMENTUM_SQL = "SELECT match_id, team, momentum FROM form"
H2H_ASOF_SQL = "SELECT match_id, h2h_matches, h2h_rate FROM hist"
VENUE_CHASE_ASOF_SQL = "SELECT match_id, venue_chase_success_rate FROM hist"
VENUE_EXPANDING_AVG_SQL = "SELECT match_id, venue_avg_1st_inns_runs FROM hist"
TEAM_VENUE_ASOF_SQL = """
SELECT match_id, team_1_venue_win_rate, team_2_venue_win_rate,
       team_1_venue_win_rate - team_2_venue_win_rate AS venue_win_rate_diff FROM hist
"""
CV_FOLDS_SQL = """
, r AS (SELECT match_id, row_number() OVER (ORDER BY match_date, match_id) - 1 AS row_index,
               count(*) OVER () AS n FROM fm)
SELECT match_id, CAST(row_index AS BIGINT) AS row_index,
  CAST(CASE WHEN n // 6 > 0 AND row_index >= n - 5 * (n // 6)
       THEN (row_index - (n - 5 * (n // 6))) // (n // 6) END AS INTEGER) AS test_fold
FROM r
"""


def feature_sql(tail: str, with_history: bool = True) -> str:
    """Full reference SQL: shared scope, feature helpers, then ``tail``."""
    from crease.plans.scope import SCOPED_TABLES_SQL

    return SCOPED_TABLES_SQL + (TEAM_FORM_ROWS_SQL if with_history else "") + tail


# Over ranges of the phases scored in the rolling phase features.
PHASE_POWERPLAY = (0, 5)
PHASE_DEATH = (15, 19)


def phase_rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per team per decided match: powerplay and death runs, their means over the team's
    previous five matches and the days since its previous match."""
    t = Tables(spark, folder)
    fm = scope.feature_matches(t)
    b = scope.balls(t, fm, ["match_id", "over", "batting_team", "runs_total"])

    def in_overs(rng):
        return F.col("over").between(*rng)

    per_side = b.groupBy("match_id", F.col("batting_team").alias("team")).agg(
        F.sum(F.when(in_overs(PHASE_POWERPLAY), F.col("runs_total")).otherwise(0)).cast("long").alias("pp_runs"),
        F.sum(F.when(in_overs(PHASE_DEATH), F.col("runs_total")).otherwise(0)).cast("long").alias("death_runs"))
    rows = team_rows(fm).join(per_side, ["match_id", "team"], "left").select(
        "match_id", "team", "match_date", F.coalesce("pp_runs", F.lit(0)).alias("pp_runs"),
        F.coalesce("death_runs", F.lit(0)).alias("death_runs"))
    rows = team_positions(rows)
    d = F.col("_d")
    stats = trailing_join(rows, rows.select("team", "pos", "pp_runs", "death_runs", "match_date"), ["team"], "pos", 5,
                          [F.avg("pp_runs").alias("_pp"), F.avg("death_runs").alias("_death"),
                           F.max(F.when(d == 1, F.col("match_date"))).alias("_prev")])
    return stats.select("match_id", "team", "pp_runs", "death_runs", F.col("_pp").alias("avg_pp_runs_last5"),
                        F.col("_death").alias("avg_death_runs_last5"),
                        F.datediff("match_date", "_prev").alias("days_since_last"))


PHASE_ROLLING_FEATURES_SQL = """
, side AS (
  SELECT match_id, batting_team AS team, sum(CASE WHEN "over" BETWEEN 0 AND 5 THEN runs_total ELSE 0 END) AS pp,
    sum(CASE WHEN "over" BETWEEN 15 AND 19 THEN runs_total ELSE 0 END) AS death FROM balls GROUP BY ALL
), r AS (
  SELECT f.match_id, f.team, f.match_date, CAST(coalesce(s.pp, 0) AS BIGINT) AS pp_runs,
    CAST(coalesce(s.death, 0) AS BIGINT) AS death_runs
  FROM (SELECT match_id, match_date, team_1 AS team FROM fm UNION ALL SELECT match_id, match_date, team_2 FROM fm) f
  LEFT JOIN side s USING (match_id, team)
)
SELECT match_id, team, pp_runs, death_runs, avg(pp_runs) OVER w AS avg_pp_runs_last5,
  avg(death_runs) OVER w AS avg_death_runs_last5,
  CAST(match_date - lag(match_date) OVER (PARTITION BY team ORDER BY match_date, match_id) AS INTEGER) AS days_since_last
FROM r WINDOW w AS (PARTITION BY team ORDER BY match_date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


def scoring_discipline_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per team per decided match, over the team's previous five matches: mean runs scored and conceded,
    share of balls it did not score from, and its rates of wides and no-balls when bowling."""
    t = Tables(spark, folder)
    fm = scope.feature_matches(t)
    b = scope.balls(t, fm, ["match_id", "batting_team", "runs_total", "extras_wides", "extras_noballs"])
    innings = b.groupBy("match_id", F.col("batting_team").alias("team")).agg(
        F.sum("runs_total").alias("runs"), F.count(F.lit(1)).alias("balls"),
        F.count_if(F.col("runs_total") == 0).alias("dots"), F.count_if(F.col("extras_wides") > 0).alias("wides"),
        F.count_if(F.col("extras_noballs") > 0).alias("noballs"))
    sides = fm.select("match_id", "match_date", F.explode(F.array(
        F.struct(F.col("team_1").alias("team"), F.col("team_2").alias("other")),
        F.struct(F.col("team_2").alias("team"), F.col("team_1").alias("other")))).alias("_s")).select(
        "match_id", "match_date", "_s.*")
    batting = innings.select("match_id", "team", "runs", "balls", "dots")
    bowling = innings.select("match_id", F.col("team").alias("other"), F.col("runs").alias("conceded"),
                             F.col("balls").alias("bowled"), "wides", "noballs")
    counts = ["runs", "balls", "dots", "conceded", "bowled", "wides", "noballs"]
    rows = team_positions(sides.join(batting, ["match_id", "team"], "left").join(
        bowling, ["match_id", "other"], "left").fillna(0, counts))
    share = lambda part, whole: F.try_divide(F.sum(part).cast("double"), F.sum(whole))
    stats = trailing_join(rows.select("match_id", "team", "pos"), rows.select("team", "pos", *counts), ["team"], "pos", 5, [
        F.avg("runs").alias("avg_runs_last5"), F.avg("conceded").alias("avg_conceded_last5"),
        share("dots", "balls").alias("dot_share_last5"), share("wides", "bowled").alias("wide_rate_last5"),
        share("noballs", "bowled").alias("no_ball_rate_last5")])
    return stats.drop("pos")


def toss_only_form(spark: SparkSession, folder: str, matches: int = 5) -> DataFrame:
    """For both teams of every logged prediction: the win rate over their latest ``matches`` matches before that day
    in which they won the toss (0.5 without any), and how many matches that were.

    A match without a winner counts as not won.
    """
    t = Tables(spark, folder)
    won = scope.with_outcome(scope.kept_matches(t)).filter(
        F.col("team_1").isNotNull() & F.col("match_date").isNotNull()).select(
        F.col("team_1").alias("team"), "match_date", "match_id", F.col("team_1_win").alias("win"))
    rows = team_positions(won)
    asked = t.predictions.select("prediction_id", "team_1", "team_2", F.to_date("predicted_at").alias("match_date"))
    probes = asked.select(F.explode(F.array("team_1", "team_2")).alias("team"), "match_date")
    at = asof_totals(rows, probes, ["team"], "match_date").withColumnRenamed("n_before", "pos")
    form = trailing_join(at, rows.select("team", "pos", "win"), ["team"], "pos", matches,
                         [F.avg("win").alias("form"), F.count(F.lit(1)).alias("n")])
    out = asked
    for side in ("team_1", "team_2"):
        of_side = form.select(F.col("team").alias(side), "match_date",
                              F.coalesce("form", F.lit(DEFAULT_RATE)).alias(f"{side}_form"),
                              F.coalesce("n", F.lit(0)).cast("long").alias(f"{side}_matches"))
        out = join_on_keys(out, of_side, [side, "match_date"], [], "left")
    return out.select("prediction_id", "team_1_form", "team_2_form", "team_1_matches", "team_2_matches")


SCORING_DISCIPLINE_FEATURES_SQL = """
, side AS (
  SELECT match_id, batting_team AS team, sum(runs_total) AS runs, count(*) AS balls,
    count(*) FILTER (WHERE runs_total = 0) AS dots, count(*) FILTER (WHERE extras_wides > 0) AS wides,
    count(*) FILTER (WHERE extras_noballs > 0) AS noballs
  FROM balls GROUP BY ALL
), r AS (
  SELECT f.match_id, f.match_date, f.team, coalesce(a.runs, 0) AS runs, a.balls, a.dots,
    coalesce(b.runs, 0) AS conceded, b.balls AS bowled, b.wides, b.noballs
  FROM (SELECT match_id, match_date, team_1 AS team, team_2 AS other FROM fm
        UNION ALL SELECT match_id, match_date, team_2, team_1 FROM fm) f
  LEFT JOIN side a ON a.match_id = f.match_id AND a.team = f.team
  LEFT JOIN side b ON b.match_id = f.match_id AND b.team = f.other
)
SELECT match_id, team, avg(runs) OVER w AS avg_runs_last5, avg(conceded) OVER w AS avg_conceded_last5,
  sum(dots) OVER w / sum(balls) OVER w AS dot_share_last5, sum(wides) OVER w / sum(bowled) OVER w AS wide_rate_last5,
  sum(noballs) OVER w / sum(bowled) OVER w AS no_ball_rate_last5
FROM r WINDOW w AS (PARTITION BY team ORDER BY match_date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""
TOSS_ONLY_FORM_SQL = """
, sides AS (
  SELECT p.prediction_id, s.side, (
    SELECT {'f': avg(w), 'n': count(*)} FROM (
      SELECT CASE WHEN k.winner = k.toss_winner THEN 1 ELSE 0 END AS w FROM kept k
      WHERE k.toss_winner = (CASE s.side WHEN 1 THEN p.team_1 ELSE p.team_2 END)
        AND k.match_date < CAST(p.predicted_at AS DATE)
      ORDER BY k.match_date DESC, k.match_id DESC LIMIT 5)) AS r
  FROM predictions p, (VALUES (1), (2)) s(side)
)
SELECT a.prediction_id, coalesce(a.r.f, 0.5) AS team_1_form, coalesce(b.r.f, 0.5) AS team_2_form,
  a.r.n AS team_1_matches, b.r.n AS team_2_matches
FROM sides a JOIN sides b USING (prediction_id) WHERE a.side = 1 AND b.side = 2
"""


SERVING_FEATURES_SQL = """
, req AS (SELECT prediction_id, team_1, team_2, venue, CAST(predicted_at AS DATE) AS d FROM predictions),
frm AS (
  SELECT r.prediction_id,
    coalesce((SELECT avg(win) FROM (SELECT win FROM tr WHERE tr.team = r.team_1 AND tr.match_date < r.d
                                    ORDER BY match_date DESC, match_id DESC LIMIT 5)), 0.5) AS f1,
    coalesce((SELECT avg(win) FROM (SELECT win FROM tr WHERE tr.team = r.team_2 AND tr.match_date < r.d
                                    ORDER BY match_date DESC, match_id DESC LIMIT 5)), 0.5) AS f2
  FROM req r
)
SELECT r.prediction_id, f.f1 - f.f2 AS form_last5_diff,
  coalesce((SELECT avg(CASE WHEN p.winner = r.team_1 THEN 1.0 ELSE 0.0 END) FROM fm p
            WHERE least(p.team_1, p.team_2) = least(r.team_1, r.team_2)
              AND greatest(p.team_1, p.team_2) = greatest(r.team_1, r.team_2) AND p.match_date < r.d), 0.5) AS h2h_rate,
  coalesce((SELECT avg(fi.first_total) FROM fm p JOIN fi ON fi.match_id = p.match_id
            WHERE p.venue = r.venue AND p.match_date < r.d), 150.0) AS venue_avg_1st_inns_runs,
  coalesce((SELECT avg(CASE WHEN (p.toss_decision = 'bat' AND p.team_1_win = 0)
                            OR (p.toss_decision = 'field' AND p.team_1_win = 1) THEN 1.0 ELSE 0.0 END)
            FROM fm p WHERE p.venue = r.venue AND p.match_date < r.d), 0.5) AS venue_chase_success_rate,
  coalesce((SELECT avg(CASE WHEN p.winner = r.team_1 THEN 1.0 ELSE 0.0 END) FROM fm p
            WHERE p.venue = r.venue AND p.match_date < r.d AND r.team_1 IN (p.team_1, p.team_2)), 0.5)
  - coalesce((SELECT avg(CASE WHEN p.winner = r.team_2 THEN 1.0 ELSE 0.0 END) FROM fm p
            WHERE p.venue = r.venue AND p.match_date < r.d AND r.team_2 IN (p.team_1, p.team_2)), 0.5)
    AS venue_win_rate_diff
FROM req r JOIN frm f USING (prediction_id)
"""
