"""Drift monitoring of model features, outcomes and logged probabilities, and
the retraining decision.

Windows: over rows in time order (n rows), the reference window is the first
floor(0.8 n) rows; the current window is the rows of the last 180 days before
the newest row, or, when that holds fewer than 30 rows, the rows from
position floor(0.8 n) on.  Positions come from ``running_totals`` over the
whole table, which stays distributed at any size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.times import utc
from crease.operators.sequence import running_totals
from crease.plans import features, scope
from crease.plans.evaluation import probability_bin
from crease.plans.quality import exact_quantiles, features_long
from crease.session import history_path, materialize
from crease.sources.raw import Tables

REFERENCE_SHARE = 0.8
RECENT_DAYS = 180
MIN_CURRENT_ROWS = 30
PSI_DRIFT = 0.2
DRIFT_SHARE_ALERT = 0.5
TARGET_ALERT = 0.05
KL_ALERT = 0.1
FLOOR_SHARE = 1e-4


def assign_windows(df: DataFrame, time_col: str, id_col: str, recent_cutoff) -> DataFrame:
    """Add ``in_reference`` and ``in_current`` flags by the rules of the module docstring."""
    ranked = running_totals(df, [], [time_col, id_col], pos="_pos")
    stats = df.agg(F.count(F.lit(1)).alias("_n"), F.max(time_col).alias("_max"))
    j = ranked.crossJoin(stats)
    cut = F.floor(F.col("_n") * F.lit(REFERENCE_SHARE))
    recent = F.col(time_col) > recent_cutoff(F.col("_max"))
    n_recent = j.agg(F.count_if(recent).alias("_n_recent"))
    j = j.crossJoin(n_recent)
    current = F.when(F.col("_n_recent") >= MIN_CURRENT_ROWS, recent).otherwise(F.col("_pos") >= cut)
    return j.withColumn("in_reference", F.col("_pos") < cut).withColumn("in_current", current).drop(
        "_pos", "_n", "_max", "_n_recent")


def feature_windows(ft: DataFrame) -> DataFrame:
    return assign_windows(ft, "match_date", "match_id", lambda mx: F.date_sub(mx, RECENT_DAYS))


def drift_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Reference and current window membership of the feature table rows (a row may be in both)."""
    w = feature_windows(materialize(features.build_feature_table(Tables(spark, folder))))
    ref = w.filter("in_reference").select("match_id", F.lit("reference").alias("window"))
    cur = w.filter("in_current").select("match_id", F.lit("current").alias("window"))
    return ref.unionByName(cur)


def _feature_values(ft: DataFrame) -> DataFrame:
    """(feature, value, in_reference, in_current) rows for the model features."""
    w = feature_windows(ft)
    stack = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in features.MODEL_FEATURES)
    return w.selectExpr("in_reference", "in_current",
                        f"stack({len(features.MODEL_FEATURES)}, {stack}) as (feature, value)")


def ks_statistics(values: DataFrame) -> DataFrame:
    v = values.filter(F.col("value").isNotNull())
    per = v.groupBy("feature", "value").agg(
        F.count_if("in_reference").alias("r"), F.count_if("in_current").alias("c"))
    ran = running_totals(per, ["feature"], ["value"], ["r", "c"], pos="_p", step=F.round("value", 2))
    tot = v.groupBy("feature").agg(F.count_if("in_reference").alias("n_ref"), F.count_if("in_current").alias("n_cur"))
    j = ran.join(tot, "feature")
    gap = F.abs((F.col("r_before") + F.col("r")) / F.col("n_ref") - (F.col("c_before") + F.col("c")) / F.col("n_cur"))
    d = j.groupBy("feature").agg(
        F.max(F.when((F.col("n_ref") > 0) & (F.col("n_cur") > 0), gap)).alias("ks"))
    names = v.sparkSession.createDataFrame([(n,) for n in features.MODEL_FEATURES], "feature string")
    return names.join(d, "feature", "left").join(tot, "feature", "left").select(
        "feature", "ks", F.coalesce("n_ref", F.lit(0)).cast("long").alias("n_ref"),
        F.coalesce("n_cur", F.lit(0)).cast("long").alias("n_cur"))


def ks_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance of each model feature between the windows."""
    return ks_statistics(materialize(_feature_values(materialize(features.build_feature_table(Tables(spark, folder))))))


def psi_statistics(values: DataFrame) -> DataFrame:
    v = values.filter(F.col("value").isNotNull())
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    edges = exact_quantiles(v.filter("in_reference").select("feature", "value"), probs).groupBy("feature").agg(
        F.array_sort(F.collect_list(F.struct("p", "q"))).alias("_e")).select(
        "feature", F.transform("_e", lambda s: s["q"]).alias("edges"))
    binned = v.join(edges, "feature").withColumn(
        "bin", F.size(F.filter("edges", lambda e: e < F.col("value"))))
    counts = binned.groupBy("feature", "bin").agg(F.count_if("in_reference").alias("r"),
                                                  F.count_if("in_current").alias("c"))
    tot = binned.groupBy("feature").agg(F.count_if("in_reference").alias("nr"), F.count_if("in_current").alias("nc"))
    grid = edges.select("feature", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("bin"))
    g = grid.join(counts, ["feature", "bin"], "left").join(tot, "feature")
    ref = F.coalesce(F.col("r"), F.lit(0)) / F.col("nr")
    cur = F.coalesce(F.col("c"), F.lit(0)) / F.col("nc")
    ref = F.when(ref == 0, F.lit(FLOOR_SHARE)).otherwise(ref)
    cur = F.when(cur == 0, F.lit(FLOOR_SHARE)).otherwise(cur)
    return g.groupBy("feature").agg(F.sum((cur - ref) * F.log(cur / ref)).alias("psi"))


def psi_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability index of each model feature over reference deciles."""
    return psi_statistics(materialize(_feature_values(materialize(features.build_feature_table(Tables(spark, folder))))))


def kl_drift(spark: SparkSession, folder: str) -> DataFrame:
    """KL divergence of logged win probabilities, earlier window against recent window."""
    p = Tables(spark, folder).predictions.filter(F.col("prob_team_1").isNotNull())
    w = assign_windows(p.select("prediction_id", "predicted_at", "prob_team_1"), "predicted_at", "prediction_id",
                       lambda mx: mx - F.expr(f"INTERVAL {RECENT_DAYS} DAYS"))
    b = w.withColumn("bin", probability_bin(F.col("prob_team_1")))
    counts = b.groupBy("bin").agg(F.count_if("in_reference").alias("r"), F.count_if("in_current").alias("c"))
    grid = w.sparkSession.range(10).select(F.col("id").cast("int").alias("bin"))
    g = grid.join(counts, "bin", "left").select(
        "bin", (F.coalesce("r", F.lit(0)) + 1e-10).alias("r"), (F.coalesce("c", F.lit(0)) + 1e-10).alias("c"))
    tot = g.agg(F.sum("r").alias("tr"), F.sum("c").alias("tc"))
    kl = g.crossJoin(tot).agg(F.sum((F.col("r") / F.col("tr")) * F.log((F.col("r") / F.col("tr")) /
                                                                       (F.col("c") / F.col("tc")))).alias("kl"))
    return kl.withColumn("alert", F.col("kl") > KL_ALERT)


def target_statistics(ft: DataFrame) -> DataFrame:
    w = feature_windows(ft)
    agg = w.agg(F.avg(F.when(F.col("in_reference"), F.col("team_1_win"))).alias("ref_rate"),
                F.avg(F.when(F.col("in_current"), F.col("team_1_win"))).alias("cur_rate"))
    return agg.withColumn("diff", F.abs(F.col("cur_rate") - F.col("ref_rate"))).withColumn(
        "alert", F.col("diff") > TARGET_ALERT)


def target_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome rate of the reference and current windows, their difference and the alert."""
    return target_statistics(materialize(features.build_feature_table(Tables(spark, folder))))


def drift_summary(psi: DataFrame, target: DataFrame) -> DataFrame:
    flags = psi.agg(F.count_if(F.col("psi") > PSI_DRIFT).cast("int").alias("drifted"))
    out = flags.crossJoin(target.select(F.col("alert").alias("target_alert")))
    n = len(features.MODEL_FEATURES)
    return out.select(F.lit(n).alias("features"), "drifted", (F.col("drifted") / F.lit(float(n))).alias("drift_share"),
                      "target_alert").withColumn(
        "alert", (F.col("drift_share") > DRIFT_SHARE_ALERT) | F.col("target_alert"))


def run_drift_report(spark: SparkSession, folder: str, history_path: str) -> DataFrame:
    """Full drift run appended to the run history at ``history_path``; returns this run's summary.

    Each history row carries the run time, the summary and the per-feature
    statistics (PSI, KS and the drift flag) as an array.
    """
    ft = materialize(features.build_feature_table(Tables(spark, folder)))
    values = materialize(_feature_values(ft))
    psi = psi_statistics(values)
    ks = ks_statistics(values)
    summary = materialize(drift_summary(psi, target_statistics(ft)))
    per_feature = psi.join(ks, "feature", "left").agg(F.collect_list(F.struct(
        "feature", "psi", "ks", (F.col("psi") > PSI_DRIFT).alias("drifted"))).alias("feature_stats"))
    run = summary.crossJoin(per_feature).withColumns({"run_at": F.current_timestamp(), "source": F.lit(folder)})
    run.write.mode("append").parquet(history_path)
    return summary


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Full drift run: drifted features, drifted share, target drift and the alert; each run adds to one lasting history."""
    return run_drift_report(spark, folder, history_path(spark, "drift"))


def latest_drift_alert(spark: SparkSession, history_path: str) -> bool:
    """Alert of the newest run in a drift history (False when there is none)."""
    row = spark.read.parquet(history_path).agg(F.max_by("alert", "run_at")).first()
    return bool(row[0]) if row and row[0] is not None else False


MODEL_AGE_DAYS = 7.0
NEW_MATCHES = 50.0


def retrain_decision(t: Tables, last_trained_at: dt.datetime, as_of: dt.datetime, drift_alert: bool) -> DataFrame:
    kept = scope.kept_matches(t)
    trained, now = utc(last_trained_at), utc(as_of)
    new = kept.filter((F.col("match_date") > F.lit(trained.date())) & (F.col("match_date") <= F.lit(now.date()))).agg(
        F.count(F.lit(1)).cast("double").alias("value"))
    age = F.lit((now - trained).total_seconds() / 86400.0)
    rows = (
        new.select(F.lit("new_matches").alias("condition"), "value", F.lit(NEW_MATCHES).alias("threshold"))
        .unionByName(new.select(F.lit("model_age").alias("condition"), age.alias("value"),
                                F.lit(MODEL_AGE_DAYS).alias("threshold")))
        .unionByName(new.select(F.lit("drift_alert").alias("condition"), F.lit(1.0 if drift_alert else 0.0)
                                .alias("value"), F.lit(1.0).alias("threshold")))
        .withColumn("met", F.col("value") >= F.col("threshold"))
    )
    anyrow = rows.agg(F.count_if("met").cast("double").alias("value")).select(
        F.lit("any").alias("condition"), "value", F.lit(1.0).alias("threshold"), (F.col("value") >= 1).alias("met"))
    return rows.unionByName(anyrow)


def retrain_conditions(spark: SparkSession, folder: str, last_trained_at: dt.datetime | None = None,
                       as_of: dt.datetime | None = None, drift_alert: bool | None = None) -> DataFrame:
    """Whether the win model needs retraining: model age, new matches, latest drift alert.

    Defaults: ``as_of`` is the day after the newest kept match, the model was
    last trained 30 days before that, and the drift alert is that of a fresh
    drift run.
    """
    t = Tables(spark, folder)
    if as_of is None:
        newest = scope.kept_matches(t).agg(F.max("match_date")).first()[0]
        as_of = dt.datetime.combine(newest + dt.timedelta(days=1), dt.time())
    if last_trained_at is None:
        last_trained_at = as_of - dt.timedelta(days=30)
    if drift_alert is None:
        drift_alert = bool(drift_report(spark, folder).first()["alert"])
    return retrain_decision(t, last_trained_at, as_of, drift_alert)


# Reference SQL (DuckDB) over the feature table built by its reference SQL (``ftab``).
WINDOWS_SQL = """
, fw AS (
  SELECT *, row_number() OVER (ORDER BY match_date, match_id) - 1 AS pos, count(*) OVER () AS n,
    max(match_date) OVER () AS mx FROM ftab
), fw2 AS (
  SELECT *, pos < floor(0.8 * n) AS in_reference,
    CASE WHEN (SELECT count(*) FROM fw WHERE match_date > mx - INTERVAL 180 DAY) >= 30
         THEN match_date > mx - INTERVAL 180 DAY ELSE pos >= floor(0.8 * n) END AS in_current
  FROM fw
)
"""
DRIFT_WINDOWS_SQL = WINDOWS_SQL + """
SELECT match_id, 'reference' AS window FROM fw2 WHERE in_reference
UNION ALL SELECT match_id, 'current' FROM fw2 WHERE in_current
"""
TARGET_DRIFT_SQL = WINDOWS_SQL + """
SELECT avg(CASE WHEN in_reference THEN team_1_win END) AS ref_rate, avg(CASE WHEN in_current THEN team_1_win END) AS cur_rate,
  abs(avg(CASE WHEN in_current THEN team_1_win END) - avg(CASE WHEN in_reference THEN team_1_win END)) AS diff,
  abs(avg(CASE WHEN in_current THEN team_1_win END) - avg(CASE WHEN in_reference THEN team_1_win END)) > 0.05 AS alert
FROM fw2
"""
KS_DRIFT_SQL = WINDOWS_SQL + """
, lv AS (
  SELECT in_reference, in_current, unnest(['toss_bat', 'venue_avg_1st_inns_runs', 'venue_chase_success_rate',
    'h2h_advantage', 'form_last5_diff', 'form_last10_diff', 'momentum_diff', 'venue_win_rate_diff']) AS feature,
    unnest([CAST(toss_bat AS DOUBLE), venue_avg_1st_inns_runs, venue_chase_success_rate, h2h_advantage,
    form_last5_diff, form_last10_diff, momentum_diff, venue_win_rate_diff]) AS value FROM fw2
), nn AS (SELECT * FROM lv WHERE value IS NOT NULL),
tot AS (SELECT feature, count(*) FILTER (WHERE in_reference) AS n_ref, count(*) FILTER (WHERE in_current) AS n_cur
        FROM nn GROUP BY feature),
pts AS (
  SELECT DISTINCT a.feature, a.value,
    (SELECT count(*) FROM nn b WHERE b.feature = a.feature AND b.in_reference AND b.value <= a.value) AS r,
    (SELECT count(*) FROM nn b WHERE b.feature = a.feature AND b.in_current AND b.value <= a.value) AS c
  FROM nn a
)
SELECT t.feature, max(CASE WHEN t.n_ref > 0 AND t.n_cur > 0 THEN abs(r * 1.0 / t.n_ref - c * 1.0 / t.n_cur) END) AS ks,
  t.n_ref, t.n_cur
FROM tot t JOIN pts USING (feature) GROUP BY t.feature, t.n_ref, t.n_cur
"""
KL_DRIFT_SQL = """
, pw AS (
  SELECT *, row_number() OVER (ORDER BY predicted_at, prediction_id) - 1 AS pos, count(*) OVER () AS n,
    max(predicted_at) OVER () AS mx FROM predictions WHERE prob_team_1 IS NOT NULL
), pw2 AS (
  SELECT *, pos < floor(0.8 * n) AS in_reference,
    CASE WHEN (SELECT count(*) FROM pw WHERE predicted_at > mx - INTERVAL 180 DAY) >= 30
         THEN predicted_at > mx - INTERVAL 180 DAY ELSE pos >= floor(0.8 * n) END AS in_current,
    least(floor(prob_team_1 * 10), 9) AS bin
  FROM pw
), g AS (
  SELECT b.bin, count(*) FILTER (WHERE in_reference) + 1e-10 AS r, count(*) FILTER (WHERE in_current) + 1e-10 AS c
  FROM range(10) b(bin) LEFT JOIN pw2 ON pw2.bin = b.bin GROUP BY b.bin
)
SELECT sum(r / (SELECT sum(r) FROM g) * ln((r / (SELECT sum(r) FROM g)) / (c / (SELECT sum(c) FROM g)))) AS kl,
  sum(r / (SELECT sum(r) FROM g) * ln((r / (SELECT sum(r) FROM g)) / (c / (SELECT sum(c) FROM g)))) > 0.1 AS alert
FROM g
"""
