"""Retraining of the win model: train when a condition is met, replace the standing model only if the new one is better."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.sequence import running_totals
from crease.plans import drift, evaluation, features, models
from crease.session import history_path, materialize, side_by_side, work_dir
from crease.sources.raw import Tables

TEST_SHARE = 5  # the newest fifth of the matches judges both models
# Promotion gate: the candidate's log loss relative to the standing model's, and its largest calibration error.
LOG_LOSS_RATIO = 0.98
MAX_CALIBRATION_ERROR = 0.05
RESULT = "model string, due boolean, log_loss double, brier double, calibration_error double, promoted boolean"


def holdout_metrics(model: PipelineModel, test: DataFrame) -> tuple[float | None, ...]:
    """Log loss, Brier score and calibration error on ``test``; nulls without rows."""
    scored = models.positive_probability(model.transform(test)).select(F.col("prob").alias("p"),
                                                                     F.col(models.LABEL).alias("label"))
    bins = scored.groupBy(evaluation.probability_bin(F.col("p")).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(evaluation.log_loss_term(F.col("p"), F.col("label"))).alias("loss"),
        F.sum((F.col("p") - F.col("label")) ** 2).alias("square"), F.abs(F.sum(F.col("p") - F.col("label"))).alias("gap"))
    return tuple(bins.agg(*[F.try_divide(F.sum(c), F.sum("n")) for c in ("loss", "square", "gap")]).first())


def passes_gate(standing: tuple, candidate: tuple) -> bool:
    """Whether the candidate is clearly better than the standing model and well calibrated."""
    if None in standing or None in candidate:
        return False
    return (candidate[0] <= LOG_LOSS_RATIO * standing[0] and candidate[1] <= standing[1]
            and candidate[2] <= MAX_CALIBRATION_ERROR)


def train_on(rows: DataFrame, name: str) -> dict:
    return models.select_and_save(models.with_folds(rows.drop("_pos")), work_dir(rows.sparkSession, name))


def retrain(spark: SparkSession, folder: str, last_trained_at: dt.datetime, as_of: dt.datetime, drift_alert: bool,
            history: str) -> DataFrame:
    """One run of the job; an event with its conditions, metrics and decision is appended to ``history``.

    A promoted candidate is fitted anew on all matches up to ``as_of`` and
    saved; the event names its folder.  Otherwise the standing model stays.
    """
    conditions = [r.asDict() for r in drift.retrain_decision(
        Tables(spark, folder), last_trained_at, as_of, drift_alert).collect()]  # four rows
    due = any(c["met"] for c in conditions if c["condition"] == "any")
    rows = features.build_feature_table(Tables(spark, folder)).filter(F.col("match_date") <= F.lit(as_of.date()))
    rows = materialize(running_totals(rows, [], ["match_date", "match_id"], pos="_pos"))
    n = rows.count()
    older = rows.filter(F.col("_pos") < n - n // TEST_SHARE)
    test = rows.filter(F.col("_pos") >= n - n // TEST_SHARE)
    known = older.filter(F.col("match_date") < F.lit(last_trained_at.date()))
    first = known.isEmpty()
    due = due or first
    metrics: dict[str, tuple] = {"standing": (None,) * 3, "candidate": (None,) * 3}
    promoted, saved = first, None
    if due and n:
        trained = side_by_side(spark, [
            partial(train_on, data, name) for data, name in [(older, "candidate"), (known, "standing")][:1 if first else 2]])
        candidate = trained[0]
        metrics["candidate"] = holdout_metrics(candidate["model"], test)
        if not first:
            metrics["standing"] = holdout_metrics(trained[1]["model"], test)
            promoted = passes_gate(metrics["standing"], metrics["candidate"])
        if promoted:
            saved = work_dir(spark, "champion")
            models.fit(rows.drop("_pos"), candidate["champion"]).write().save(saved)
    result = [(name, due, *values, promoted) for name, values in metrics.items()]
    event = [(dt.datetime.now(dt.timezone.utc), folder, due, promoted, saved,
              [(c["condition"], c["value"], c["threshold"], c["met"]) for c in conditions],
              [(name, *values) for name, values in metrics.items()])]
    spark.createDataFrame(event, (
        "run_at timestamp, source string, due boolean, promoted boolean, model_path string, "
        "conditions array<struct<condition:string,value:double,threshold:double,met:boolean>>, "
        "metrics array<struct<model:string,log_loss:double,brier:double,calibration_error:double>>")).write.mode(
        "append").parquet(history)
    return spark.createDataFrame(result, RESULT)


def retrain_if_due(spark: SparkSession, folder: str, last_trained_at: dt.datetime = dt.datetime(2022, 1, 1),
                   as_of: dt.datetime = dt.datetime(2027, 1, 1)) -> DataFrame:
    """Retrain the win model when its age, new matches or drift ask for it; the better model stands."""
    alert = bool(drift.drift_report(spark, folder).first()["alert"])
    return retrain(spark, folder, last_trained_at, as_of, alert, history_path(spark, "retraining"))
