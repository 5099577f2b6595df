"""Win-probability models with Spark ML.

One declared feature list serves training and scoring.  Each candidate is a
``Pipeline`` of median imputation, standardisation and a classifier, fitted
on training rows only; walk-forward folds (see ``features.cv_fold_assignment``)
give out-of-fold predictions and metrics.  The champion (lowest mean log loss)
is refitted on all rows and saved with its metrics table.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.cricket import confidence_band
from crease.operators.sequence import running_totals
from crease.plans import evaluation, features, scope
from crease.plans.layers import INNINGS_KEY
from crease.session import history_path, materialize, side_by_side, work_dir
from crease.sources.raw import Tables

FEATURES = features.MODEL_FEATURES
LABEL = "team_1_win"
FOLDS = 5
LOGISTIC_C = 0.5
SEED = 7
ROWS_PER_TASK = 10_000


def _preprocess() -> list:
    imputed = [f"{c}_imp" for c in FEATURES]
    return [
        Imputer(strategy="median", inputCols=FEATURES, outputCols=imputed),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def candidates(n_rows: int) -> dict:
    """The compared classifiers; class weights balance the two outcomes."""
    return {
        # L2 penalty equal to an inverse strength of 0.5 on the summed loss
        "logistic_regression": LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol="weight",
                                                  regParam=1.0 / (LOGISTIC_C * max(n_rows, 1)), elasticNetParam=0.0,
                                                  standardization=False, maxIter=200),
        "random_forest": RandomForestClassifier(featuresCol="features", labelCol=LABEL, weightCol="weight",
                                                numTrees=200, maxDepth=8, minInstancesPerNode=5, seed=SEED),
        "gbt": GBTClassifier(featuresCol="features", labelCol=LABEL, weightCol="weight", maxIter=30, maxDepth=3,
                             stepSize=0.1, subsamplingRate=0.8, seed=SEED),
    }


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """weight = n / (2 * rows of the row's class), computed on ``df`` itself."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"), F.sum(LABEL).alias("_pos"))
    w = F.when(F.col(LABEL) == 1, F.col("_n") / (2.0 * F.col("_pos"))).otherwise(
        F.col("_n") / (2.0 * (F.col("_n") - F.col("_pos"))))
    return df.crossJoin(counts).withColumn("weight", w.cast("double")).drop("_n", "_pos")


def fit(df: DataFrame, name: str) -> PipelineModel:
    train = with_balanced_weights(df)
    clf = candidates(train.count())[name]
    return Pipeline(stages=_preprocess() + [clf]).fit(train)


def positive_probability(scored: DataFrame) -> DataFrame:
    """Add ``prob``; a model that saw losses only has no probability of a win and gives 0."""
    return scored.withColumn("prob", F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)))


def training_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table rows with their walk-forward fold, materialised once for the many fits."""
    return with_folds(features.build_feature_table(Tables(spark, folder)))


def with_folds(ft: DataFrame) -> DataFrame:
    folds = features.cv_fold_assignment(ft.select("match_id", "match_date"), FOLDS)
    data = materialize(ft.join(folds, "match_id"))
    # every fit passes over the rows some hundred times, so a pass should not be made of many tiny tasks
    return data.coalesce(1 + data.count() // ROWS_PER_TASK)


def fold_starts(data: DataFrame) -> dict[int, int]:
    """The ``row_index`` at which each walk-forward test block begins."""
    blocks = data.filter(F.col("test_fold").isNotNull()).groupBy("test_fold").agg(F.min("row_index")).collect()
    return dict(sorted(tuple(block) for block in blocks))


def out_of_fold(data: DataFrame, names: list[str]) -> DataFrame:
    """Out-of-fold predictions (model, fold, match_id, prob, label) of every candidate."""
    starts = fold_starts(data)

    def predictions(k: int, name: str) -> DataFrame:
        model = fit(data.filter(F.col("row_index") < starts[k]), name)
        return positive_probability(model.transform(data.filter(F.col("test_fold") == k))).select(
            F.lit(name).alias("model"), F.lit(k).alias("fold"), "match_id", "prob", F.col(LABEL).alias("label"))

    # the forests take longest and go first; the order of the rows does not matter
    slow_first = sorted(((k, name) for k in starts for name in names), key=lambda kn: (kn[1] != "random_forest", -kn[0]))
    parts = side_by_side(data.sparkSession, [partial(predictions, k, name) for k, name in slow_first])
    if not parts:  # too few matches for a single fold
        return data.sparkSession.createDataFrame([], "model string, fold int, match_id string, prob double, label int")
    return materialize(reduce(DataFrame.unionByName, parts))


def fold_metrics(oof: DataFrame) -> DataFrame:
    """Per (model, fold): log loss, ROC AUC, accuracy, F1 at 0.5 and Brier score."""
    ev = oof.select(F.concat_ws("#", "model", F.col("fold").cast("string")).alias("mf"), F.col("prob").alias("p"),
                    "label")
    sc = evaluation.score_counts(ev, key="mf")
    auc = sc.groupBy("mf").agg((F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg")))
                                / F.nullif(F.first("n_pos") * F.first("n_neg"), F.lit(0))).alias("roc_auc"))
    pred = F.col("p") >= 0.5
    basic = ev.groupBy("mf").agg(
        F.avg(evaluation.log_loss_term(F.col("p"), F.col("label"))).alias("log_loss"),
        F.avg(F.when(pred == (F.col("label") == 1), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg((F.col("p") - F.col("label")) ** 2).alias("brier"),
        F.count_if(pred & (F.col("label") == 1)).alias("tp"), F.count_if(pred & (F.col("label") == 0)).alias("fp"),
        F.count_if(~pred & (F.col("label") == 1)).alias("fn"))
    f1 = F.when(2 * F.col("tp") + F.col("fp") + F.col("fn") > 0,
                2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(F.lit(0.0))
    j = basic.join(auc, "mf", "left").withColumn("f1", f1)
    return j.select(F.split("mf", "#")[0].alias("model"), F.split("mf", "#")[1].cast("int").alias("fold"),
                    "log_loss", "roc_auc", "accuracy", "f1", "brier")


def compare(per_fold: DataFrame) -> DataFrame:
    agg = per_fold.groupBy("model").agg(
        F.avg("log_loss").alias("log_loss"), F.stddev_pop("log_loss").alias("log_loss_std"),
        F.avg("roc_auc").alias("roc_auc"), F.avg("accuracy").alias("accuracy"), F.avg("f1").alias("f1"),
        F.avg("brier").alias("brier"))
    # three candidate rows: ranking them in one partition is trivial
    best = F.row_number().over(Window.orderBy(F.col("log_loss").asc_nulls_last(), F.col("model"))) == 1
    return agg.withColumn("is_champion", best)


def train_and_select(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Train on the matches of ``folder``; see ``select_and_save``."""
    return select_and_save(training_frame(spark, folder), out_dir)


def select_and_save(data: DataFrame, out_dir: str) -> dict:
    """Compare the candidates, refit the champion on all rows and save model, metrics and OOF predictions.

    ``out_dir`` must not hold a model yet.
    """
    names = list(candidates(1))
    oof = out_of_fold(data, names)
    table = compare(fold_metrics(oof))
    table = materialize(table)
    best = table.filter("is_champion").first()
    champion = best["model"] if best else names[0]
    model = fit(data, champion)
    model.write().save(f"{out_dir}/champion")
    table.write.parquet(f"{out_dir}/metrics")
    oof.write.parquet(f"{out_dir}/out_of_fold")
    version = f"{champion}-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}"
    return {"data": data, "oof": oof, "table": table, "champion": champion, "model": model, "version": version}


# One training per session and state of the training rows: the jobs below that
# need the champion (scoring, calibration, importances) reuse it, and new or
# changed matches lead to a new one.
_TRAINED: dict = {}


def trained_champion(spark: SparkSession, folder: str) -> dict:
    data = training_frame(spark, folder)
    row = F.xxhash64("match_id", "match_date", LABEL, *[F.round(c, 6) for c in FEATURES])
    key = (spark.sparkContext.applicationId, *data.agg(F.count(F.lit(1)), F.bit_xor(row)).first())
    if key not in _TRAINED:
        _TRAINED[key] = select_and_save(data, work_dir(spark, "win-model"))
    return _TRAINED[key]


def train_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward comparison of the candidates; the champion is refitted and saved."""
    res = trained_champion(spark, folder)
    return res["table"].select("model", "log_loss", "log_loss_std", "roc_auc", "accuracy", "f1", "brier",
                               "is_champion")


def learning_curve(spark: SparkSession, folder: str, steps: int = 8) -> DataFrame:
    """How the champion's ROC area grows with its training matches: per step, from a tenth of them to all.

    In every walk-forward fold the champion's kind of model is fitted on the
    oldest part of the training rows and scored on these and on the test
    block.  A fold with one outcome only on either side has no area and is
    left out of the means.
    """
    res = trained_champion(spark, folder)
    return curve_from(res["data"], res["champion"], steps)


def curve_from(data: DataFrame, name: str, steps: int = 8) -> DataFrame:
    blocks = data.filter(F.col("test_fold").isNotNull()).groupBy("test_fold").agg(
        F.min("row_index"), F.min(LABEL), F.max(LABEL)).collect()  # one row per fold
    both_from = data.groupBy(LABEL).agg(F.min("row_index").alias("i")).agg(F.max("i")).first()[0]
    widest, smallest = 7 + 9 * (steps - 1), 7
    plan = [(step, fold, max(1, start * (smallest + 9 * step) // widest), low != high)
            for step in range(steps) for fold, start, low, high in blocks]

    def scores(step: int, fold: int, rows: int) -> DataFrame:
        old = F.col("row_index") < rows
        model = fit(data.filter(old), name)
        parts = model.transform(data.filter(old | (F.col("test_fold") == fold)))
        return positive_probability(parts).select(
            F.concat_ws("#", F.lit(step), F.lit(fold), F.when(old, "train").otherwise("test")).alias("part"),
            F.col("prob").alias("p"), F.col(LABEL).alias("label"))

    scored = side_by_side(data.sparkSession, [partial(scores, step, fold, rows) for step, fold, rows, mixed in plan
                                              if mixed and rows > both_from])
    grid = data.sparkSession.createDataFrame(
        [(step, (smallest + 9 * step) / widest, sum(p[2] for p in plan if p[0] == step)) for step in range(steps)],
        "step int, fraction double, train_rows long")
    if not scored:
        return grid.select("*", *[F.lit(None).cast("double").alias(c) for c in ("train_auc", "test_auc", "test_auc_std")])
    counts = evaluation.score_counts(materialize(reduce(DataFrame.unionByName, scored)), key="part")
    areas = counts.groupBy("part").agg((F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg")))
                                        / (F.first("n_pos") * F.first("n_neg"))).alias("auc"))
    on = lambda part: F.when(F.split("part", "#")[2] == part, F.col("auc"))
    means = areas.groupBy(F.split("part", "#")[0].cast("int").alias("step")).agg(
        F.avg(on("train")).alias("train_auc"), F.avg(on("test")).alias("test_auc"),
        F.stddev_pop(on("test")).alias("test_auc_std"))
    return grid.join(means, "step", "left")


def fixture_features(t: Tables, swapped: bool = False) -> DataFrame:
    """All eight model features for every logged prediction, as of its day (toss_bat = 0), or with the teams ``swapped``."""
    first, second = ("team_2", "team_1") if swapped else ("team_1", "team_2")
    req = t.predictions.select(F.col("prediction_id").alias("request_id"), F.col(first).alias("team_1"),
                               F.col(second).alias("team_2"), "venue", F.to_date("predicted_at").alias("as_of_date"))
    s = features.build_serving_features(t, req)
    return s.select(F.col("request_id").alias("prediction_id"), F.lit(0).alias("toss_bat"),
                    "venue_avg_1st_inns_runs", "venue_chase_success_rate",
                    (F.col("h2h_rate") - 0.5).alias("h2h_advantage"), "form_last5_diff", "form_last10_diff",
                    "momentum_diff", "venue_win_rate_diff")


def score_with(model: PipelineModel, t: Tables, log_path: str | None = None,
               model_version: str = "champion", fixtures: DataFrame | None = None) -> DataFrame:
    """Score the logged fixtures; ``fixtures`` are their ``fixture_features`` if these are there already."""
    fx = (fixture_features(t) if fixtures is None else fixtures).join(t.predictions.select("prediction_id", "team_1", "team_2"), "prediction_id")
    scored = positive_probability(model.transform(fx))
    p = F.col("prob")
    out = scored.select(
        "prediction_id", p.alias("prob_team_1"), (1 - p).alias("prob_team_2"),
        F.when(p >= 0.5, F.col("team_1")).otherwise(F.col("team_2")).alias("favourite"),
        confidence_band(100.0 * F.greatest(p, 1 - p)).alias("band"))
    if log_path:
        out = materialize(out)
        out.withColumn("model_version", F.lit(model_version)).withColumn("scored_at", F.current_timestamp()).write.mode(
            "append").parquet(log_path)
    return out


def score_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Score every logged fixture with the champion; scores are appended to a prediction log."""
    t = Tables(spark, folder)
    # the fixtures' features do not wait for the model
    res, fixtures = side_by_side(spark, [partial(trained_champion, spark, folder), lambda: materialize(fixture_features(t))])
    return score_with(res["model"], t, history_path(spark, "fixture-scores"), res["version"], fixtures)


def calibrate(oof_champion: DataFrame) -> DataFrame:
    iso = IsotonicRegression(featuresCol="raw_prob", labelCol="label", predictionCol="calibrated_prob",
                             isotonic=True)
    model = iso.fit(oof_champion)
    return model.transform(oof_champion).select("match_id", "raw_prob", "calibrated_prob")


def calibrate_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Isotonic calibration of the champion's out-of-fold probabilities."""
    res = trained_champion(spark, folder)
    oof = res["oof"].filter(F.col("model") == res["champion"]).select(
        "match_id", F.col("prob").alias("raw_prob"), F.col("label").cast("double").alias("label"))
    return calibrate(oof)


def importances(model: PipelineModel) -> list[float]:
    clf = model.stages[-1]
    if hasattr(clf, "coefficients"):
        return [abs(float(v)) for v in clf.coefficients.toArray()]
    return [float(v) for v in clf.featureImportances.toArray()]


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Features of the champion ranked by importance (|coefficient| or impurity importance)."""
    res = trained_champion(spark, folder)
    rows = list(zip(FEATURES, importances(res["model"])))
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int"))


def scrambled(block: DataFrame, seed: int, repeats: int) -> DataFrame:
    """``block`` once per feature and repeat, with that feature's values dealt out again at random among its rows.

    The value that comes p-th in a random order goes to the p-th row; both
    orders are counted in steps, so no task sorts a whole column.
    """
    copies = block.withColumn("scrambled", F.explode(F.array(*map(F.lit, FEATURES)))).withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    own = F.coalesce(*[F.when(F.col("scrambled") == f, F.col(f).cast("double")) for f in FEATURES])
    drawn = copies.select("scrambled", "repeat", own.alias("value"), "match_id",
                          F.xxhash64(F.lit(seed), "scrambled", "repeat", "match_id").alias("draw"))
    dealt = running_totals(drawn, ["scrambled", "repeat"], ["draw", "match_id"], pos="place",
                           step=F.shiftright("draw", 56)).select("scrambled", "repeat", "place", "value")
    first = block.agg(F.min("row_index").alias("first"))
    rows = copies.crossJoin(first).withColumn("place", F.col("row_index") - F.col("first")).drop("first")
    return rows.join(dealt, ["scrambled", "repeat", "place"]).withColumns({
        f: F.when(F.col("scrambled") == f, F.col("value")).otherwise(F.col(f)) for f in FEATURES})


def importance_by_scrambling(data: DataFrame, name: str, seed: int = SEED, repeats: int = 5) -> DataFrame:
    """How much log loss each feature saves a kind of model on the walk-forward test blocks.

    Losses are compared row by row, so a feature that a fitted model does not use has exactly 0 there.
    """
    loss = evaluation.log_loss_term(F.col("prob"), F.col(LABEL))

    def gains_of(fold: int, start: int) -> DataFrame:
        model = fit(data.filter(F.col("row_index") < start), name)
        plain = positive_probability(model.transform(data.filter(F.col("test_fold") == fold)))
        block = materialize(plain.withColumn("loss", loss).select(*data.columns, "loss"))
        after = positive_probability(model.transform(scrambled(block, seed, repeats)))
        return materialize(after.groupBy("scrambled", "repeat").agg(F.avg(loss - F.col("loss")).alias("gain")))

    parts = side_by_side(data.sparkSession, [partial(gains_of, fold, start) for fold, start in fold_starts(data).items()])
    if not parts:
        return data.sparkSession.createDataFrame([], "feature string, importance double, importance_std double, rank int")
    gains = reduce(DataFrame.unionByName, parts)
    found = gains.groupBy(F.col("scrambled").alias("feature")).agg(
        F.avg("gain").alias("importance"), F.stddev_pop("gain").alias("importance_std"))
    return found.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("int"))


def permutation_importance(spark: SparkSession, folder: str, seed: int = SEED, model: str | None = None) -> DataFrame:
    """Features ranked by how much worse the champion, or another candidate ``model``, predicts without their order."""
    data = training_frame(spark, folder) if model else None
    if data is None:
        trained = trained_champion(spark, folder)
        data, model = trained["data"], trained["champion"]
    return importance_by_scrambling(data, model, seed)


def linear_contributions(model: PipelineModel, data: DataFrame) -> DataFrame:
    """Per row and feature: standardised imputed value times the logistic coefficient."""
    clf = model.stages[-1]
    coef = F.array(*[F.lit(float(v)) for v in clf.coefficients.toArray()])
    names = F.array(*[F.lit(f) for f in FEATURES])
    scaled = model.transform(data).select("match_id", vector_to_array("features").alias("x"))
    per = scaled.select("match_id", F.posexplode(F.arrays_zip(names.alias("feature"), F.col("x"), coef.alias("c")))
                        .alias("i", "z")).select("match_id", F.col("z.feature").alias("feature"),
                                                 (F.col("z.x") * F.col("z.c")).alias("contribution"))
    mean_abs = per.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs"))
    return per.join(mean_abs, "feature").select("match_id", "feature", "contribution", "mean_abs")


def contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Per match and feature: contribution to the logistic model's score, with its mean absolute size."""
    data = training_frame(spark, folder)
    model = fit(data, "logistic_regression")
    return linear_contributions(model, data)


# --------------------------------------------------------------------------- expected first-innings total
LEGAL_BALLS_IN_OVER = 6


def over_states(t: Tables) -> DataFrame:
    """State at the end of every completed over of innings 1: over, runs and dismissals so far, final total."""
    kept = scope.kept_matches(t)
    b = scope.balls(t, kept, ["match_id", "innings_number", "over", "ball_in_over", "runs_total"]).filter(
        F.col("innings_number") == 1)
    w = scope.dismissals(t, kept).filter(F.col("innings_number") == 1).groupBy("match_id", "over").agg(
        F.count(F.lit(1)).alias("w"))
    per = b.groupBy("match_id", "innings_number", "over").agg(
        F.sum("runs_total").alias("r"), F.sum("is_legal").alias("legal")).join(
        w, ["match_id", "over"], "left").withColumn("w", F.coalesce("w", F.lit(0)))
    ran = running_totals(per, INNINGS_KEY, ["over"], ["r", "w"], pos="_p", bounded=True)
    total = b.groupBy("match_id").agg(F.sum("runs_total").cast("double").alias("label"))
    return ran.filter(F.col("legal") >= LEGAL_BALLS_IN_OVER).select("match_id", F.col("over").cast("double").alias("over"),
                      (F.col("r_before") + F.col("r")).cast("double").alias("runs_so_far"),
                      (F.col("w_before") + F.col("w")).cast("double").alias("wickets_so_far")).join(
        total, "match_id").join(kept.select("match_id", "match_date"), "match_id")


def expected_total_model(spark: SparkSession, folder: str, train_share: float = 0.8) -> DataFrame:
    """Linear model of the final first-innings total from the end-of-over state; error against a mean baseline."""
    t = Tables(spark, folder)
    ex = materialize(over_states(t))
    matches = ex.select("match_id", "match_date").distinct()
    ranked = running_totals(matches, [], ["match_date", "match_id"], pos="_r")
    n = matches.count()
    cut = int(n * train_share)
    split = ranked.select("match_id", (F.col("_r") < cut).alias("_train"))
    data = ex.join(split, "match_id")
    train, test = data.filter("_train"), data.filter(~F.col("_train"))
    assembler = VectorAssembler(inputCols=["over", "runs_so_far", "wickets_so_far"], outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="label")]).fit(train)
    mean_total = train.agg(F.avg("label")).first()[0]
    pred = model.transform(test)
    err = F.col("prediction") - F.col("label")
    return pred.agg(F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(err)).alias("mae"),
                    F.sqrt(F.avg(err * err)).alias("rmse"),
                    F.avg(F.abs(F.lit(mean_total) - F.col("label"))).alias("baseline_mae"))


def symmetry_check(model: PipelineModel, t: Tables) -> DataFrame:
    """Score each logged fixture as given and with the teams swapped (toss_bat 0 both ways)."""
    return asymmetries(model, fixture_features(t), fixture_features(t, swapped=True))


def asymmetries(model: PipelineModel, given: DataFrame, swapped: DataFrame) -> DataFrame:
    p_ab = positive_probability(model.transform(given)).select("prediction_id", F.col("prob").alias("p_ab"))
    p_ba = positive_probability(model.transform(swapped)).select("prediction_id", F.col("prob").alias("p_ba"))
    return p_ab.join(p_ba, "prediction_id").withColumn("asymmetry", F.abs(F.col("p_ab") + F.col("p_ba") - 1.0))


def symmetry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged fixture: the champion's probability both ways round and |p(a,b) + p(b,a) - 1|."""
    t = Tables(spark, folder)
    res, given, swapped = side_by_side(spark, [
        partial(trained_champion, spark, folder), lambda: materialize(fixture_features(t)),
        lambda: materialize(fixture_features(t, swapped=True))])
    return asymmetries(res["model"], given, swapped)
