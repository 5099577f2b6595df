"""An in-play model: the batting side's chance to win after every ball.

One logistic model per innings.  A side that needs some runs from some balls
will score a sum of many small, uncertain amounts, whose spread grows with the
square root of the balls left.  Runs needed (or made beyond the usual pace) are
therefore divided by that root, which makes the log-odds close to linear.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.cricket import chase_probability
from crease.operators.sequence import running_totals
from crease.plans.live import BALLS_IN_INNINGS, ball_state_training_set
from crease.session import materialize, work_dir
from crease.sources.raw import Tables

LABEL = "batting_team_won"
TRAINING_SHARE = 0.8
REGULARISATION = 1e-4

# Inputs per innings, from the state after the ball.  ``balls_left`` and ``in_hand`` come first; the others build on them.
RESOURCES = (f"greatest({BALLS_IN_INNINGS} - legal_balls_so_far, 0) AS balls_left, "
             "greatest(10 - wickets_so_far, 0) AS in_hand")
INPUTS = {
    1: {
        "pace": "runs_so_far / sqrt(balls_left + 60)",
        "ball_share": "legal_balls_so_far / sqrt(balls_left + 60)",
        "lost": "(10 - in_hand) / 10",
        "lost_early": "(10 - in_hand) * balls_left / 1200",
    },
    2: {
        "need": "greatest(target - runs_so_far, 0) / sqrt(balls_left + 1)",
        "room": "sqrt(balls_left)",
        "hand": "in_hand / 10",
        "need_by_hand": "greatest(target - runs_so_far, 0) / sqrt(balls_left + 1) * in_hand / 10",
        "room_by_hand": "sqrt(balls_left) * in_hand / 10",
        "reached": "CASE WHEN runs_so_far >= target THEN 1 ELSE 0 END",
        "failed": "CASE WHEN runs_so_far < target AND (balls_left = 0 OR in_hand = 0) THEN 1 ELSE 0 END",
    },
}


def model_of_innings(number: int) -> Pipeline:
    """The untrained model of innings 1 or 2; its inputs are computed inside, so a saved model takes plain states."""
    inputs = INPUTS[number]
    columns = ", ".join(f"CAST({formula} AS DOUBLE) AS {name}" for name, formula in inputs.items())
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {RESOURCES} FROM __THIS__"),
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=list(inputs), outputCol="inputs"),
        StandardScaler(inputCol="inputs", outputCol="scaled", withMean=True),
        LogisticRegression(featuresCol="scaled", labelCol=LABEL, regParam=REGULARISATION, standardization=False),
    ])


def win_probabilities(model: PipelineModel, states: DataFrame) -> DataFrame:
    """``states`` with ``win_prob``, the batting side's chance to win."""
    scored = model.transform(states)
    return scored.select(*states.columns, vector_to_array("probability")[1].alias("win_prob"))


def split_by_time(states: DataFrame, matches: DataFrame) -> DataFrame:
    """``states`` with ``is_test``: the oldest four fifths of their matches train, the others test."""
    dated = states.select("match_id").distinct().join(matches, "match_id")
    ranked = running_totals(dated, [], ["match_date", "match_id"])
    bound = F.floor(F.lit(TRAINING_SHARE) * ranked.count())
    return states.join(ranked.select("match_id", (F.col("pos") >= bound).alias("is_test")), "match_id")


def _log_loss(prob: Column) -> Column:
    p = F.when(prob.isNotNull(), F.least(F.greatest(prob, F.lit(1e-15)), F.lit(1 - 1e-15)))
    return F.avg(-F.when(F.col(LABEL) == 1, F.ln(p)).otherwise(F.ln(1 - p)))


def train_on(states: DataFrame, out_dir: str) -> DataFrame:
    """Fit, save and test one model per innings of ``states`` (with ``is_test``).

    Models go to ``<out_dir>/model/innings=<n>`` and the test states with their
    probabilities to ``<out_dir>/test_states``.  Without training states of an
    innings there is no model; its figures are null.
    """
    spark = states.sparkSession
    counts = {r["innings_number"]: r for r in states.groupBy("innings_number").agg(
        F.count_if(~F.col("is_test")).alias("n_train"), F.count_if("is_test").alias("n_test"),
        F.avg(F.when(~F.col("is_test"), F.col(LABEL))).alias("base_rate")).collect()}
    for number, found in counts.items():
        own = states.filter(F.col("innings_number") == number)
        test = own.filter("is_test")
        if found["n_train"]:
            model = model_of_innings(number).fit(own.filter(~F.col("is_test")))
            model.save(f"{out_dir}/model/innings={number}")
            scored = win_probabilities(model, test)
        else:
            scored = test.withColumn("win_prob", F.lit(None).cast("double"))
        scored.withColumn("base_rate", F.lit(found["base_rate"]).cast("double")).write.mode("append").parquet(
            f"{out_dir}/test_states")
    formula = F.when(F.col("innings_number") == 2, chase_probability(
        F.col("runs_so_far"), F.col("wickets_so_far"), F.col("legal_balls_so_far"), F.col("target"), BALLS_IN_INNINGS))
    sizes = spark.createDataFrame([(n, c["n_train"], c["n_test"]) for n, c in sorted(counts.items())],
                                  "innings_number int, n_train long, n_test long")
    if not counts:
        return sizes.select("*", *[F.lit(None).cast("double").alias(c) for c in METRICS])
    metrics = spark.read.parquet(f"{out_dir}/test_states").groupBy("innings_number").agg(
        _log_loss(F.col("win_prob")).alias("log_loss"), F.avg((F.col("win_prob") - F.col(LABEL)) ** 2).alias("brier"),
        _log_loss(F.col("base_rate")).alias("baseline_log_loss"), F.avg((formula - F.col(LABEL)) ** 2).alias("formula_brier"))
    return sizes.join(metrics, "innings_number", "left").select("innings_number", "n_train", "n_test", *METRICS)


METRICS = ["log_loss", "brier", "baseline_log_loss", "formula_brier"]


def train_live_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the in-play model on older matches and compare it with the resource formula on later ones."""
    states = ball_state_training_set(spark, folder).filter(
        (F.col("innings_number") == 1) | ((F.col("innings_number") == 2) & F.col("target").isNotNull()))
    states = materialize(states)
    # every row of a match carries the same date but for its revisions; the newest one counts
    matches = Tables(spark, folder).matches.groupBy("match_id").agg(F.max_by("match_date", "revision").alias("match_date"))
    return train_on(materialize(split_by_time(states, matches)), work_dir(spark, "live-model"))
