import pytest

from crease.sources.raw import Tables
from crease.streaming import feed
from tests.oracle import assert_matches_sql


def _batch(fn):
    def run(spark, folder):
        return fn(feed.feed_deliveries(Tables(spark, folder).feed_events))
    return run


@pytest.mark.parametrize("query,sql", [
    (_batch(feed.scoreboard), feed.LIVE_SCOREBOARD_SQL),
    (_batch(feed.over_summary), feed.FEED_OVER_SUMMARY_SQL),
    (_batch(feed.tumbling_runs), feed.FEED_TUMBLING_RUNS_SQL),
    (_batch(feed.sessions), feed.FEED_SESSIONS_SQL),
    (_batch(feed.chase_probabilities), feed.LIVE_WIN_PROB_STREAM_SQL),
    (feed.feed_lateness_report, feed.FEED_LATENESS_REPORT_SQL),
], ids=["scoreboard", "over_summary", "tumbling_runs", "sessions", "chase_probabilities", "lateness_report"])
def test_feed_reports_match_sql(spark, odd, query, sql):
    assert_matches_sql(query(spark, odd), sql, odd)
