import pytest

from crease.sources.raw import Tables
from crease.streaming import feed, feed_windows


@pytest.fixture(scope="module")
def events(spark, odd):
    return Tables(spark, odd).feed_events.orderBy("received_at").toPandas()


@pytest.mark.parametrize("size", [900, 4000])
def test_every_delivery_counts_once_whatever_the_batches(spark, odd, events, tmp_path, size, monkeypatch):
    state = str(tmp_path)
    batches = [spark.createDataFrame(events[i:i + size], Tables(spark, odd).feed_events.schema)
               for i in range(0, len(events), size)][:6]
    read = batches[0]
    for number, batch in enumerate(batches):
        if number == 2:  # this batch breaks off after it has written its rows, and is repeated
            with monkeypatch.context() as patched:
                patched.setattr(feed_windows, "_publish", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    feed_windows.apply_batch(spark, batch, number, state)
        before = {tuple(r) for r in spark.read.parquet(f"{state}/windows").drop("attempt").collect()} if number else set()
        feed_windows.apply_batch(spark, batch, number, state)
        assert before <= {tuple(r) for r in spark.read.parquet(f"{state}/windows").drop("attempt").collect()}
        read = read.unionByName(batch) if number else read
    for _ in range(2):
        feed_windows.end_feed(spark, state)
    found = feed_windows.closed_windows(spark, state).toPandas()
    plain = feed.tumbling_runs(feed.feed_deliveries(read)).toPandas()
    both = found.merge(plain, on=["match_id", "window_start", "window_end"], how="outer", suffixes=("", "_all"))
    assert len(both) == len(found) == len(plain)
    assert (both.deliveries + both.late_deliveries == both.deliveries_all).all()
    assert (both.runs + both.late_runs == both.runs_all.fillna(0)).all()

    # a delivery may only be late if an earlier event is 30 minutes past the end of its window
    seen = read.toPandas().sort_values("received_at", kind="stable")
    newest = seen.timestamp.cummax().shift()
    first = seen[seen.event_type == "delivery"].drop_duplicates(feed.DELIVERY_KEY)
    ends = first.timestamp.dt.floor("5min") + feed_windows.dt.timedelta(minutes=35)
    assert found.late_deliveries.sum() <= (newest[first.index] >= ends).sum()
    assert found.late_deliveries.sum() > 0
