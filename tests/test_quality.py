import datetime as dt
import time

import numpy as np
import pytest

from crease.plans import quality, scope
from tests.oracle import assert_matches_sql, duck


@pytest.mark.parametrize("query,sql", [
    (quality.reconcile_innings, scope.SCOPED_TABLES_SQL + quality.RECONCILE_INNINGS_SQL),
    (quality.orphan_wickets, quality.ORPHAN_WICKETS_SQL),
    (quality.anomaly_audit, scope.SCOPED_TABLES_SQL + quality.ANOMALY_AUDIT_SQL),
    (quality.layer_row_counts, quality.LAYER_ROW_COUNTS_SQL),
    (quality.column_profile, quality.feature_table_view_sql(quality.COLUMN_PROFILE_SQL)),
    (quality.dataset_card, quality.feature_table_view_sql(quality.DATASET_CARD_SQL)),
], ids=["reconcile_innings", "orphan_wickets", "anomaly_audit", "layer_row_counts", "column_profile", "dataset_card"])
def test_quality_query_matches_sql(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)


def test_orphan_wickets_broadcasts_no_balls(spark, odd, capsys):
    quality.orphan_wickets(spark, odd).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_dq_report_counts_violations(spark, odd):
    rep = {r["check_name"]: r for r in quality.dq_report(spark, odd).collect()}
    assert len(rep) == 10
    con = duck(odd)
    expected_arith = con.execute(scope.SCOPED_TABLES_SQL + """
        SELECT count(*) FROM balls WHERE NOT coalesce(runs_total = runs_batter + runs_extras, false)""").fetchone()[0]
    assert rep["runs_arithmetic"]["violations"] == expected_arith
    assert rep["match_id_unique"]["violations"] == 0 and rep["match_id_unique"]["passed"]
    expected_total = con.execute(scope.SCOPED_TABLES_SQL + """
        SELECT count(*) FROM innings WHERE match_id IN (SELECT match_id FROM kept)
        AND NOT coalesce(total_runs BETWEEN 0 AND 400, false)""").fetchone()[0]
    assert rep["innings_total_range"]["violations"] == expected_total


def test_corr_matrix_is_symmetric_with_unit_diagonal(spark, sf001):
    rows = quality.corr_matrix(spark, sf001).collect()
    assert len(rows) == 64
    c = {(r["feature_a"], r["feature_b"]): r["corr"] for r in rows}
    for (a, b), v in c.items():
        if v is not None:
            assert abs(v - c[(b, a)]) < 1e-9
            if a == b:
                assert abs(v - 1.0) < 1e-9


def test_feature_histogram_counts_all_values(spark, sf001):
    h = quality.feature_histogram(spark, sf001)
    n = quality.dataset_card(spark, sf001).collect()[0]["rows"]
    per = {r["feature"]: r["total"] for r in h.groupBy("feature").agg({"count": "sum"})
           .withColumnRenamed("sum(count)", "total").collect()}
    assert len(per) == 8 and all(v == n for v in per.values())
    assert h.filter("bin < 0 or bin > 29").count() == 0


def test_freshness_statuses(spark, sf001):
    as_of = dt.datetime(2027, 1, 1)
    rows = {r["asset"]: r for r in quality.freshness(spark, sf001, as_of).collect()}
    assert set(rows) == {"matches", "feed_events", "predictions", "match_files"}
    latest = duck(sf001).execute("SELECT max(received_at) FROM feed_events").fetchone()[0]
    assert abs(rows["feed_events"]["age_days"] - (as_of - latest).total_seconds() / 86400.0) < 1e-6
    roll = quality.freshness_rollup(spark, sf001, as_of).collect()[0]
    assert roll["assets"] == 4 and roll["failing"] == sum(r["status"] != "PASS" for r in rows.values())


def test_correlation_with_a_constant_is_null(spark):
    rows = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, None)], "a double, b double, c double")
    found = {(r.feature_a, r.feature_b): r["corr"] for r in quality.correlations(rows, ["a", "b", "c"]).collect()}
    assert found[("a", "b")] is None and found[("b", "b")] is None
    assert found[("a", "c")] == pytest.approx(1.0)


def test_quantiles_where_most_rows_share_a_value(spark):
    values = [0.0] * 700 + [1.0] * 250 + [i / 7 for i in range(51)]
    rows = spark.createDataFrame([("x", v) for v in values], "feature string, value double")
    found = {r.p: r.q for r in quality.exact_quantiles(rows, [0.0, 0.25, 0.7, 0.75, 1.0]).collect()}
    assert found == pytest.approx({p: float(np.quantile(values, p)) for p in found})


def test_ages_do_not_depend_on_the_machine_zone(spark, odd, monkeypatch):
    noon = dt.datetime(2026, 12, 31, 12)
    ages = {r.asset: r.age_days for r in quality.freshness(spark, odd, noon).collect()}
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert {r.asset: r.age_days for r in quality.freshness(spark, odd, noon).collect()} == ages
        zoned = noon.replace(tzinfo=dt.timezone.utc)
        assert {r.asset: r.age_days for r in quality.freshness(spark, odd, zoned).collect()} == ages
    finally:
        monkeypatch.undo()
        time.tzset()
    newest = duck(odd).execute("SELECT epoch(max(received_at)) FROM feed_events").fetchone()[0]
    assert ages["feed_events"] == pytest.approx((dt.datetime(2026, 12, 31, 12, tzinfo=dt.timezone.utc).timestamp() - newest) / 86400)


def test_ages_of_written_assets(spark, odd, tmp_path):
    root = str(tmp_path / "assets")
    first = {r.asset: r for r in quality.asset_ages(spark, odd, root).collect()}
    assert {name: r.status for name, r in first.items()} == {
        "training_dataset": "PASS", "champion_model": "MISSING", "drift_reports": "MISSING"}
    assert 0 <= first["training_dataset"].age_days < 1 and first["drift_reports"].age_days is None
    (tmp_path / "assets" / "drift_reports").mkdir()  # a folder without files is missing too
    later = {r.asset: r for r in quality.ages_of_assets(
        spark, root, dt.datetime.now(dt.timezone.utc) + dt.timedelta(days=8)).collect()}
    assert later["training_dataset"].status == "FAIL" and later["drift_reports"].status == "MISSING"
