import pytest

from crease.plans import evaluation, scope
from tests.oracle import assert_matches_sql

CASES = [
    (evaluation.binary_metrics, evaluation.BINARY_METRICS_SQL),
    (evaluation.confusion, evaluation.CONFUSION_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.pr_curve, evaluation.PR_CURVE_SQL),
    (evaluation.calibration_bins, evaluation.CALIBRATION_BINS_SQL),
    (evaluation.segment_metrics, evaluation.SEGMENT_METRICS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_evaluation_matches_sql(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), scope.SCOPED_TABLES_SQL + sql, odd)


def test_confidence_band(spark, odd):
    assert_matches_sql(evaluation.confidence_band(spark, odd), evaluation.CONFIDENCE_BAND_SQL, odd)
