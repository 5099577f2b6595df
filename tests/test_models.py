"""Model jobs: bounds on held-out quality, calibration laws and the linear
decomposition law.  Quality bounds are statistical, so training uses the
sf0.1 tables (a few thousand matches)."""

import math
import threading
from functools import partial

import pytest
from pyspark.sql import functions as F

from crease.plans import models
from crease.session import side_by_side


@pytest.fixture(scope="module")
def trained(spark, sf01, tmp_path_factory):
    return models.train_and_select(spark, sf01, str(tmp_path_factory.mktemp("m") / "model"))


def test_champion_beats_base_rate_and_chance(trained):
    table = {r["model"]: r for r in trained["table"].collect()}
    assert set(table) == {"logistic_regression", "random_forest", "gbt"}
    champ = [r for r in table.values() if r["is_champion"]]
    assert len(champ) == 1 and champ[0]["model"] == min(table, key=lambda m: table[m]["log_loss"])
    data = trained["data"]
    base = []
    for k in range(5):
        start = data.filter(F.col("test_fold") == k).agg(F.min("row_index")).first()[0]
        rate = data.filter(F.col("row_index") < start).agg(F.avg("team_1_win")).first()[0]
        labels = [r[0] for r in data.filter(F.col("test_fold") == k).select("team_1_win").collect()]
        base.append(sum(-(y * math.log(rate) + (1 - y) * math.log(1 - rate)) for y in labels) / len(labels))
    assert champ[0]["log_loss"] < sum(base) / len(base)
    assert champ[0]["roc_auc"] > 0.5


def test_isotonic_calibration_laws(trained):
    oof = trained["oof"].filter(F.col("model") == trained["champion"]).select(
        "match_id", F.col("prob").alias("raw_prob"), F.col("label").cast("double").alias("label"))
    cal = models.calibrate(oof).join(oof.select("match_id", "label"), "match_id").toPandas().sort_values("raw_prob")
    assert cal.calibrated_prob.between(0, 1).all()
    assert cal.calibrated_prob.is_monotonic_increasing
    assert abs(cal.calibrated_prob.mean() - cal.label.mean()) < 1e-9
    assert ((cal.calibrated_prob - cal.label) ** 2).mean() <= ((cal.raw_prob - cal.label) ** 2).mean() + 1e-12


def test_contributions_add_up_to_logit(spark, trained):
    data = trained["data"]
    model = models.fit(data, "logistic_regression")
    contrib = models.linear_contributions(model, data).groupBy("match_id").agg(F.sum("contribution").alias("s"))
    probs = models.positive_probability(model.transform(data)).select("match_id", "prob")
    intercept = model.stages[-1].intercept
    for r in contrib.join(probs, "match_id").collect():
        assert r["s"] + intercept == pytest.approx(math.log(r["prob"] / (1 - r["prob"])), abs=1e-6)


def test_expected_total_beats_mean(spark, sf001):
    r = models.expected_total_model(spark, sf001).collect()[0]
    assert r["n_test"] > 0 and r["mae"] < r["baseline_mae"]


def test_fixture_scores(spark, sf01, trained):
    from crease.sources.raw import Tables

    out = models.score_with(trained["model"], Tables(spark, sf01)).toPandas()
    assert out.prob_team_1.between(0, 1).all()
    assert ((out.prob_team_1 + out.prob_team_2) - 1).abs().max() < 1e-12


def test_swapping_teams_mirrors_features(spark, sf01, trained):
    from crease.sources.raw import Tables

    out = models.symmetry_check(trained["model"], Tables(spark, sf01)).toPandas()
    assert len(out) > 0 and out.asymmetry.between(0, 1).all()
    assert out.p_ab.between(0, 1).all() and out.p_ba.between(0, 1).all()


def test_curve_ends_at_the_champions_area(trained):
    rows = sorted(models.curve_from(trained["data"], trained["champion"], steps=3).collect())
    assert [r["step"] for r in rows] == [0, 1, 2] and rows[-1]["fraction"] == 1.0
    assert rows[0]["train_rows"] < rows[1]["train_rows"] < rows[2]["train_rows"]
    champion = trained["table"].filter("is_champion").first()
    assert abs(rows[-1]["test_auc"] - champion["roc_auc"]) < 0.02 and rows[-1]["test_auc"] > 0.5


def test_training_rows_are_not_scattered_over_many_tasks(spark):
    # matches made up for the test
    rows = spark.range(300).select(F.concat(F.lit("m"), "id").alias("match_id"),
                                   F.date_add(F.lit("2020-01-01"), F.col("id").cast("int")).alias("match_date"))
    data = models.with_folds(rows.repartition(16))
    assert data.rdd.getNumPartitions() == 1 and data.count() == 300


def test_independent_fits_run_side_by_side_in_order(spark):
    together = threading.Barrier(3)

    def task(number):
        together.wait(timeout=30)  # passes only when all three are running
        return spark.range(number).count()

    assert side_by_side(spark, [partial(task, n) for n in (3, 1, 2)]) == [3, 1, 2]


@pytest.mark.parametrize("job, builds", [("score_fixtures", 1), ("symmetry_audit", 2)])
def test_fixture_features_do_not_wait_for_the_training(spark, tmp_path, monkeypatch, job, builds):
    together = threading.Barrier(1 + builds)

    def features(t, swapped=False):
        together.wait(timeout=30)  # passes only while the training runs
        return spark.range(1)

    monkeypatch.setattr(models, "fixture_features", features)
    monkeypatch.setattr(models, "trained_champion", lambda *_: together.wait(timeout=30) and None or {"model": None, "version": "v"})
    monkeypatch.setattr(models, "score_with", lambda model, t, log, version, fixtures: fixtures)
    monkeypatch.setattr(models, "asymmetries", lambda model, given, swapped: given, raising=False)
    assert getattr(models, job)(spark, str(tmp_path)).count() == 1
