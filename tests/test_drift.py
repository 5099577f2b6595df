import datetime as dt
import math
import time

import pytest

from crease.plans import drift, quality, scope
from crease.sources.raw import Tables
from tests.oracle import assert_matches_sql, duck


@pytest.mark.parametrize("query,sql", [
    (drift.drift_windows, quality.feature_table_view_sql(drift.DRIFT_WINDOWS_SQL)),
    (drift.target_drift, quality.feature_table_view_sql(drift.TARGET_DRIFT_SQL)),
    (drift.ks_drift, quality.feature_table_view_sql(drift.KS_DRIFT_SQL)),
    (drift.kl_drift, "WITH x AS (SELECT 1)" + drift.KL_DRIFT_SQL),
], ids=["drift_windows", "target_drift", "ks_drift", "kl_drift"])
def test_drift_matches_sql(spark, sf001, query, sql):
    assert_matches_sql(query(spark, sf001), sql, sf001)


def test_psi_against_direct_computation(spark, sf001):
    got = {r["feature"]: r["psi"] for r in drift.psi_drift(spark, sf001).collect()}
    con = duck(sf001)
    base = quality.feature_table_view_sql(drift.WINDOWS_SQL + " SELECT * FROM fw2")
    df = con.execute(base).df()
    for feature, value in got.items():
        ref = df.loc[df.in_reference, feature].dropna().astype(float).sort_values().to_numpy()
        cur = df.loc[df.in_current, feature].dropna().astype(float).to_numpy()
        n = len(ref)
        edges = []
        for i in range(1, 10):
            h = (n - 1) * i / 10.0
            lo, hi = math.floor(h), math.ceil(h)
            edges.append(ref[lo] + (h - lo) * (ref[hi] - ref[lo]))

        def shares(xs):
            counts = [0] * 10
            for x in xs:
                counts[sum(e < x for e in edges)] += 1
            return [c / len(xs) if c else 1e-4 for c in counts]

        r, c = shares(ref), shares(cur)
        want = sum((cv - rv) * math.log(cv / rv) for rv, cv in zip(r, c))
        assert value == pytest.approx(want, rel=1e-9, abs=1e-12), feature


def test_drift_report_appends_history(spark, sf001, tmp_path):
    hist = str(tmp_path / "history")
    first = drift.run_drift_report(spark, sf001, hist).collect()[0]
    drift.run_drift_report(spark, sf001, hist)
    runs = spark.read.parquet(hist)
    assert runs.count() == 2
    assert first["features"] == 8 and first["drift_share"] == first["drifted"] / 8
    assert len(runs.first()["feature_stats"]) == 8
    assert drift.latest_drift_alert(spark, hist) == first["alert"]


def test_retrain_conditions(spark, sf001):
    rows = {r["condition"]: r for r in drift.retrain_conditions(
        spark, sf001, last_trained_at=dt.datetime(2020, 1, 1, 12), as_of=dt.datetime(2020, 1, 20), drift_alert=False
    ).collect()}
    assert rows["model_age"]["value"] == pytest.approx(18.5)
    new = duck(sf001).execute(scope.SCOPED_TABLES_SQL + """
        SELECT count(*) FROM kept WHERE match_date > DATE '2020-01-01' AND match_date <= DATE '2020-01-20'""").fetchone()[0]
    assert rows["new_matches"]["value"] == new
    assert rows["drift_alert"]["met"] is False
    assert rows["any"]["value"] == sum(rows[k]["met"] for k in ["model_age", "new_matches", "drift_alert"])


def test_new_matches_do_not_depend_on_the_machine_zone(spark, sf001, monkeypatch):
    day = duck(sf001).execute(scope.SCOPED_TABLES_SQL + "SELECT max(match_date) FROM kept").fetchone()[0]
    as_of = dt.datetime(day.year, day.month, day.day)
    decide = lambda: drift.retrain_decision(Tables(spark, sf001), as_of - dt.timedelta(days=900), as_of, False).collect()
    plain = decide()
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        assert decide() == plain
    finally:
        monkeypatch.undo()
        time.tzset()
