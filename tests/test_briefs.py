import datetime as dt

from pyspark.sql import functions as F

from crease.plans import briefs, scope
from crease.sources.raw import Tables
from tests.oracle import assert_matches_sql


def test_briefs_match_sql(spark, odd, sf001):
    for folder in (odd, sf001):
        assert_matches_sql(briefs.match_brief(spark, folder), scope.SCOPED_TABLES_SQL + briefs.MATCH_BRIEF_SQL, folder)


def test_matches_from_the_day_on_change_nothing(spark, odd):
    t = Tables(spark, odd)
    day = dt.date(2016, 6, 1)
    fixtures = t.predictions.select("prediction_id", "team_1", "team_2", "venue", F.lit(day).alias("match_date"))
    earlier = Tables(spark, odd, {"matches": t.matches.filter(F.col("match_date") < day)})
    known, told = (sorted(map(str, briefs.fixture_briefs(x, fixtures).collect())) for x in (t, earlier))
    assert known == told and any("key_batter=None" not in row for row in known)


def test_a_team_against_itself_gives_one_row(spark, odd):
    t = Tables(spark, odd)
    fixture = spark.createDataFrame([(1, "India", "India", "nowhere", dt.date(1990, 1, 1))],
                                    "prediction_id long, team_1 string, team_2 string, venue string, match_date date")
    assert [tuple(r) for r in briefs.fixture_briefs(t, fixture).collect()] == [
        (1, "India", 0.5, 0, 0, None, None, None, None)]
