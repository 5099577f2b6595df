import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from crease.plans import in_play
from crease.session import work_dir

STATE = ("match_id string, innings_number int, runs_so_far long, wickets_so_far long, legal_balls_so_far long, "
         "target int, batting_team_won int, is_test boolean")


def chases(spark, matches=60):
    """Made-up chases of 121 runs: even matches score two a ball and win, odd ones half a run a ball and lose."""
    rows = [(f"m{m:03}", 2, int(ball * (2 if m % 2 == 0 else 0.5)), 0, ball, 121, 1 - m % 2, m >= matches * 0.8)
            for m in range(matches) for ball in range(1, 61)]
    return spark.createDataFrame(rows, STATE)


def test_later_matches_beat_the_base_rate_and_the_formula(spark, sf01):
    rows = {r.innings_number: r for r in in_play.train_live_model(spark, sf01).collect()}
    assert rows.keys() == {1, 2}
    assert rows[1].log_loss < 0.95 * rows[1].baseline_log_loss and rows[1].formula_brier is None
    assert rows[2].log_loss < 0.8 * rows[2].baseline_log_loss and rows[2].brier < rows[2].formula_brier


def test_the_oldest_matches_train(spark):
    states = spark.createDataFrame([(f"m{i}", b) for i in range(7) for b in (1, 2)], "match_id string, ball int")
    days = spark.createDataFrame([(f"m{i}", dt.date(2020, 1, 3 - i // 3)) for i in range(9)], "match_id string, match_date date")
    split = in_play.split_by_time(states, days)
    # seven matches have states; by day and id their order is 6, 3, 4, 5, 0, 1, 2
    assert {r.match_id for r in split.filter("is_test").collect()} == {"m1", "m2"} and split.count() == 14


def test_a_saved_model_scores_new_balls(spark):
    out = work_dir(spark, "in-play-test")
    found = in_play.train_on(chases(spark), out).first()
    assert (found.n_train, found.n_test) == (48 * 60, 12 * 60) and found.log_loss < 0.2
    model = PipelineModel.load(f"{out}/model/innings=2")
    now = spark.createDataFrame([(100, 1, 50, 121), (20, 1, 50, 121)],
                                "runs_so_far long, wickets_so_far long, legal_balls_so_far long, target int")
    ahead, behind = [r.win_prob for r in in_play.win_probabilities(model, now).orderBy(F.desc("runs_so_far")).collect()]
    assert ahead > 0.9 > 0.1 > behind


def test_without_training_states_there_is_no_model(spark):
    only_test = in_play.train_on(chases(spark, 2).withColumn("is_test", F.lit(True)), work_dir(spark, "in-play-test"))
    assert [tuple(r)[:4] for r in only_test.collect()] == [(2, 0, 120, None)]
    nothing = in_play.train_on(chases(spark, 2).filter("false"), work_dir(spark, "in-play-test"))
    assert nothing.count() == 0 and nothing.columns == only_test.columns
