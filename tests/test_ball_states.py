from pyspark.sql import functions as F

from crease.sources.raw import Tables
from crease.streaming import ball_states
from tests.oracle import assert_matches_sql


def test_stream_with_a_restart_matches_sql(spark, odd, tmp_path):
    events = Tables(spark, odd).feed_events
    cuts = events.selectExpr("percentile(unix_micros(received_at), array(0.3, 0.7)) AS p").first().p
    arrived = F.unix_micros("received_at")
    places = [str(tmp_path / name) for name in ("arrivals", "state", "checkpoint")]
    for chunk in (arrived < cuts[0], (arrived >= cuts[0]) & (arrived < cuts[1]), arrived >= cuts[1]):
        events.where(chunk).coalesce(1).write.mode("append").parquet(places[0])
        ball_states.run_ball_state_stream(spark, *places)  # stops after each chunk and starts again
    assert_matches_sql(ball_states.ball_states(spark, places[1]), ball_states.BALL_STATES_SQL, odd)
