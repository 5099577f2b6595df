"""Quality of logged win probabilities.

A logged prediction is evaluated when it has a probability and its match is a
kept, decided match; its label is 1 when the match winner is the prediction's
team_1.  Curve metrics (ROC, AUC, average precision) are exact: scores are
grouped into distinct values with positive and negative counts, and
cumulative counts over the score order come from ``running_totals``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.cricket import confidence_band as band_of
from crease.functions.names import is_decided
from crease.operators.sequence import running_totals
from crease.plans import scope
from crease.sources.raw import Tables

EPS = 1e-15
THRESHOLD = 0.5


def evaluated_predictions(t: Tables) -> DataFrame:
    """(prediction_id, model_version, venue, p, label) of evaluable logged predictions."""
    kept = scope.kept_matches(t)
    decided = kept.filter(is_decided(F.col("winner"), F.col("result_type"))).select("match_id", "winner")
    p = t.predictions.filter(F.col("prob_team_1").isNotNull()).join(decided, "match_id")
    return p.select("prediction_id", "model_version", "venue", F.col("prob_team_1").alias("p"),
                    F.when(F.col("winner") == F.col("team_1"), 1).otherwise(0).alias("label"))


def log_loss_term(p, label):
    q = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return -(label * F.log(q) + (1 - label) * F.log(1 - q))


def _confusion_counts():
    pred = F.col("p") >= THRESHOLD
    pos = F.col("label") == 1
    return [F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
            F.count_if(~pred & ~pos).alias("tn"), F.count_if(~pred & pos).alias("fn")]


def _safe(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per model version: n, log loss, Brier score, accuracy, precision, recall and F1 at 0.5."""
    ev = evaluated_predictions(Tables(spark, folder))
    agg = ev.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"), F.avg(log_loss_term(F.col("p"), F.col("label"))).alias("log_loss"),
        F.avg((F.col("p") - F.col("label")) ** 2).alias("brier"), *_confusion_counts())
    tp, fp, tn, fn = (F.col(c) for c in ["tp", "fp", "tn", "fn"])
    precision = _safe(tp, tp + fp)
    recall = _safe(tp, tp + fn)
    return agg.select("model_version", "n", "log_loss", "brier", ((tp + tn) / F.col("n")).alias("accuracy"),
                      precision.alias("precision"), recall.alias("recall"),
                      _safe(2 * precision * recall, precision + recall).alias("f1"))


def confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Per model version: confusion counts at threshold 0.5."""
    ev = evaluated_predictions(Tables(spark, folder))
    return ev.groupBy("model_version").agg(*_confusion_counts())


def score_counts(ev: DataFrame, key: str = "model_version") -> DataFrame:
    """Per (key, distinct score): positives and negatives at it and strictly below it, and class totals."""
    per = ev.groupBy(key, "p").agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg"))
    ran = running_totals(per, [key], ["p"], ["pos", "neg"], pos="_rank", step=F.round("p", 3))
    totals = ev.groupBy(key).agg(F.sum("label").alias("n_pos"), F.sum(1 - F.col("label")).alias("n_neg"))
    return ran.join(totals, key).drop("_rank")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Per model version: positives, negatives and the ROC AUC with tied scores counted half."""
    sc = score_counts(evaluated_predictions(Tables(spark, folder)))
    agg = sc.groupBy("model_version").agg(
        F.first("n_pos").alias("positives"), F.first("n_neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives") * F.col("negatives")))
    return agg.select("model_version", F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      auc.alias("auc"))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per model version and distinct score t: true and false positive rates of predicting 1 when p >= t."""
    sc = score_counts(evaluated_predictions(Tables(spark, folder)))
    tpr = F.when(F.col("n_pos") > 0, (F.col("n_pos") - F.col("pos_before")) / F.col("n_pos"))
    fpr = F.when(F.col("n_neg") > 0, (F.col("n_neg") - F.col("neg_before")) / F.col("n_neg"))
    return sc.select("model_version", F.col("p").alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr"))


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per model version: average precision over distinct scores and the prevalence."""
    ev = evaluated_predictions(Tables(spark, folder))
    sc = score_counts(ev)
    tp = F.col("n_pos") - F.col("pos_before")
    fp = F.col("n_neg") - F.col("neg_before")
    ap = sc.groupBy("model_version").agg(
        F.first("n_pos").alias("_npos"), F.sum(F.when(F.col("n_pos") > 0, F.col("pos") / F.col("n_pos") * tp / (tp + fp))).alias("_ap"))
    prev = ev.groupBy("model_version").agg(F.avg("label").alias("prevalence"))
    return ap.join(prev, "model_version").select(
        "model_version", F.when(F.col("_npos") > 0, F.col("_ap")).alias("average_precision"), "prevalence")


def probability_bin(p):
    return F.least(F.floor(p * 10), F.lit(9)).cast("int")


def calibration_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Reliability table: ten probability bins with mean prediction, observed rate and their gap."""
    ev = evaluated_predictions(Tables(spark, folder))
    agg = ev.groupBy("model_version", probability_bin(F.col("p")).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"), F.avg("label").alias("mean_label"))
    return agg.withColumn("gap", F.abs(F.col("mean_p") - F.col("mean_label")))


def segment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Log loss and accuracy per model version and venue of the prediction."""
    ev = evaluated_predictions(Tables(spark, folder))
    correct = F.when((F.col("p") >= THRESHOLD) == (F.col("label") == 1), 1.0).otherwise(0.0)
    return ev.groupBy("model_version", "venue").agg(
        F.count(F.lit(1)).alias("n"), F.avg(log_loss_term(F.col("p"), F.col("label"))).alias("log_loss"),
        F.avg(correct).alias("accuracy"))


def confidence_band(spark: SparkSession, folder: str) -> DataFrame:
    """Favourite, favourite's percentage and confidence band of every logged prediction."""
    p = Tables(spark, folder).predictions.filter(F.col("prob_team_1").isNotNull())
    pct = 100.0 * F.greatest(F.col("prob_team_1"), 1 - F.col("prob_team_1"))
    return p.select("prediction_id",
                    F.when(F.col("prob_team_1") >= THRESHOLD, F.col("team_1")).otherwise(F.col("team_2")).alias(
                        "favourite"),
                    pct.alias("favourite_pct"), band_of(pct).alias("band"))


# Reference SQL (DuckDB), appended to scope.SCOPED_TABLES_SQL.
EVALUATED_SQL = """
, ev AS (
  SELECT p.prediction_id, p.model_version, p.venue, p.prob_team_1 AS p,
    CASE WHEN d.winner = p.team_1 THEN 1 ELSE 0 END AS label
  FROM predictions p JOIN decided d USING (match_id) WHERE p.prob_team_1 IS NOT NULL
)
"""
BINARY_METRICS_SQL = EVALUATED_SQL + """
, c AS (
  SELECT model_version, count(*) AS n,
    avg(-(label * ln(least(greatest(p, 1e-15), 1 - 1e-15)) + (1 - label) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15))))
      AS log_loss, avg((p - label) ^ 2) AS brier,
    count(*) FILTER (WHERE p >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE p >= 0.5 AND label = 0) AS fp,
    count(*) FILTER (WHERE p < 0.5 AND label = 0) AS tn, count(*) FILTER (WHERE p < 0.5 AND label = 1) AS fn
  FROM ev GROUP BY model_version
), pr AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c
)
SELECT model_version, n, log_loss, brier, (tp + tn) / n AS accuracy, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM pr
"""
CONFUSION_SQL = EVALUATED_SQL + """
SELECT model_version, count(*) FILTER (WHERE p >= 0.5 AND label = 1) AS tp,
  count(*) FILTER (WHERE p >= 0.5 AND label = 0) AS fp, count(*) FILTER (WHERE p < 0.5 AND label = 0) AS tn,
  count(*) FILTER (WHERE p < 0.5 AND label = 1) AS fn
FROM ev GROUP BY model_version
"""
ROC_AUC_SQL = EVALUATED_SQL + """
SELECT model_version, CAST(sum(label) AS BIGINT) AS positives, CAST(sum(1 - label) AS BIGINT) AS negatives,
  CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
    (SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) FROM ev a, ev b
     WHERE a.model_version = e.model_version AND b.model_version = e.model_version AND a.label = 1 AND b.label = 0)
    / (sum(label) * sum(1 - label)) END AS auc
FROM ev e GROUP BY model_version
"""
ROC_CURVE_SQL = EVALUATED_SQL + """
, th AS (SELECT DISTINCT model_version, p AS threshold FROM ev)
SELECT th.model_version, th.threshold,
  (SELECT count(*) FILTER (WHERE label = 1 AND p >= th.threshold) * 1.0 / nullif(count(*) FILTER (WHERE label = 1), 0)
   FROM ev WHERE ev.model_version = th.model_version) AS tpr,
  (SELECT count(*) FILTER (WHERE label = 0 AND p >= th.threshold) * 1.0 / nullif(count(*) FILTER (WHERE label = 0), 0)
   FROM ev WHERE ev.model_version = th.model_version) AS fpr
FROM th
"""
PR_CURVE_SQL = EVALUATED_SQL + """
, th AS (
  SELECT model_version, p AS t, count(*) FILTER (WHERE label = 1) AS pos_at FROM ev GROUP BY ALL
), pt AS (
  SELECT th.*, (SELECT count(*) FILTER (WHERE label = 1) FROM ev WHERE ev.model_version = th.model_version AND ev.p >= th.t) AS tp,
    (SELECT count(*) FROM ev WHERE ev.model_version = th.model_version AND ev.p >= th.t) AS called,
    (SELECT count(*) FILTER (WHERE label = 1) FROM ev WHERE ev.model_version = th.model_version) AS npos
  FROM th
)
SELECT model_version, CASE WHEN max(npos) > 0 THEN sum(pos_at * 1.0 / npos * tp / called) END AS average_precision,
  (SELECT avg(label) FROM ev WHERE ev.model_version = pt.model_version) AS prevalence
FROM pt GROUP BY model_version
"""
CALIBRATION_BINS_SQL = EVALUATED_SQL + """
SELECT model_version, CAST(least(floor(p * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(p) AS mean_p,
  avg(label) AS mean_label, abs(avg(p) - avg(label)) AS gap
FROM ev GROUP BY ALL
"""
SEGMENT_METRICS_SQL = EVALUATED_SQL + """
SELECT model_version, venue, count(*) AS n,
  avg(-(label * ln(least(greatest(p, 1e-15), 1 - 1e-15)) + (1 - label) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15))))
    AS log_loss, avg(CASE WHEN (p >= 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ev GROUP BY ALL
"""
CONFIDENCE_BAND_SQL = """
SELECT prediction_id, CASE WHEN prob_team_1 >= 0.5 THEN team_1 ELSE team_2 END AS favourite,
  100.0 * greatest(prob_team_1, 1 - prob_team_1) AS favourite_pct,
  CASE WHEN 100.0 * greatest(prob_team_1, 1 - prob_team_1) >= 62 THEN 'High'
       WHEN 100.0 * greatest(prob_team_1, 1 - prob_team_1) >= 54 THEN 'Moderate' ELSE 'Low' END AS band
FROM predictions WHERE prob_team_1 IS NOT NULL
"""
