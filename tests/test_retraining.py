import datetime as dt

from crease.plans import retraining


def test_gate_asks_for_a_clear_gain():
    standing = (0.70, 0.25, 0.10)
    assert retraining.passes_gate(standing, (0.68, 0.25, 0.05))
    assert not retraining.passes_gate(standing, (0.69, 0.24, 0.01))  # hardly better
    assert not retraining.passes_gate(standing, (0.60, 0.26, 0.01))  # larger squared error
    assert not retraining.passes_gate(standing, (0.60, 0.20, 0.06))  # badly calibrated
    assert not retraining.passes_gate(standing, (None, None, None))


def test_trains_only_when_due_and_logs_each_run(spark, sf001, tmp_path):
    history = str(tmp_path / "events")
    day = dt.datetime(2000, 1, 2)
    idle = retraining.retrain(spark, sf001, dt.datetime(2030, 1, 1), dt.datetime(2030, 1, 2), False, history).collect()
    assert {(r["model"], r["due"], r["log_loss"], r["promoted"]) for r in idle} == {
        ("standing", False, None, False), ("candidate", False, None, False)}
    first = retraining.retrain(spark, sf001, day - dt.timedelta(days=400), dt.datetime(2030, 1, 1), False, history)
    rows = {r["model"]: r for r in first.collect()}
    assert all(r["due"] and r["promoted"] for r in rows.values())
    assert rows["standing"]["log_loss"] is None and 0 < rows["candidate"]["log_loss"] < 2
    events = spark.read.parquet(history).orderBy("run_at").collect()
    assert [(e["due"], e["promoted"], e["model_path"] is not None) for e in events] == [(False, False, False), (True, True, True)]
