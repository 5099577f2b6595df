from crease.plans import features, scope
from tests.oracle import assert_matches_sql


def test_feature_table_matches_direct_definition(spark, sf001):
    assert_matches_sql(features.feature_table(spark, sf001), features.feature_sql(features.FEATURE_TABLE_SQL), sf001)


def test_rolling_form_and_momentum(spark, sf001):
    assert_matches_sql(features.rolling_form(spark, sf001), features.feature_sql(features.ROLLING_FORM_SQL), sf001)
    assert_matches_sql(features.momentum(spark, sf001), features.feature_sql(features.MOMENTUM_SQL), sf001)


def test_history_features(spark, sf001):
    assert_matches_sql(features.h2h_asof(spark, sf001), features.feature_sql(features.H2H_ASOF_SQL), sf001)
    assert_matches_sql(features.team_venue_asof(spark, sf001), features.feature_sql(features.TEAM_VENUE_ASOF_SQL), sf001)


def test_cv_folds(spark, sf001):
    assert_matches_sql(features.cv_folds(spark, sf001), features.feature_sql(features.CV_FOLDS_SQL, False), sf001)


def test_feature_table_on_odd_rows(spark, odd):
    assert_matches_sql(features.feature_table(spark, odd), features.feature_sql(features.FEATURE_TABLE_SQL), odd)


def test_serving_features_match_direct_definition(spark, odd):
    assert_matches_sql(features.serving_features(spark, odd), features.feature_sql(features.SERVING_FEATURES_SQL), odd)


def test_scoring_and_discipline_over_earlier_matches(spark, sf001, odd):
    sql = scope.SCOPED_TABLES_SQL + features.SCORING_DISCIPLINE_FEATURES_SQL
    for folder in (sf001, odd):
        assert_matches_sql(features.scoring_discipline_features(spark, folder), sql, folder)


def test_form_over_matches_with_the_toss_won(spark, odd):
    assert_matches_sql(features.toss_only_form(spark, odd), scope.SCOPED_TABLES_SQL + features.TOSS_ONLY_FORM_SQL, odd)
