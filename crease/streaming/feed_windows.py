"""Five-minute windows of the live feed, each published once when it closes.

A window closes when some event is ``wait`` past its end.  A delivery that comes
later than that is written to a table of its own instead.  What a batch wrote
counts only once the batch is noted as done, so a batch that is repeated after
a failure counts once, and a published window is never touched again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.sequence import join_on_keys
from crease.schemas import schema
from crease.sources.bronze import read_if_exists
from crease.streaming.feed import DELIVERY_KEY, TUMBLE, feed_deliveries, with_bucket

WAIT = dt.timedelta(minutes=30)
WINDOW = ["match_id", "window_start", "window_end"]
DONE = "batch long, attempt string, horizon timestamp"
DELIVERIES = ("match_id string, innings_number int, over int, ball_in_over int, window_start timestamp, "
              "window_end timestamp, runs int, bucket int, attempt string")
WINDOWS = "match_id string, window_start timestamp, window_end timestamp, deliveries long, runs long, attempt string"


def _done(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame:
    """The finished batches, or those before one: which attempt counts, and up to when windows were closed."""
    done = read_if_exists(spark, f"{state_dir}/done", DONE)
    done = spark.createDataFrame([], DONE) if done is None else done
    return done if before is None else done.where(F.col("batch") < before)


def _stored(spark: SparkSession, state_dir: str, name: str, columns: str, done: DataFrame) -> DataFrame:
    """What finished batches wrote to a table."""
    rows = read_if_exists(spark, f"{state_dir}/{name}", columns)
    rows = spark.createDataFrame([], columns) if rows is None else rows
    return rows.join(done.select("attempt").distinct(), "attempt", "left_semi")


def _publish(counted: DataFrame, state_dir: str, attempt: str) -> None:
    counted.groupBy(*WINDOW).agg(F.count(F.lit(1)).alias("deliveries"), F.sum("runs").cast("long").alias("runs")).withColumn(
        "attempt", F.lit(attempt)).write.mode("append").parquet(f"{state_dir}/windows")


def apply_batch(spark: SparkSession, events: DataFrame, batch: int, state_dir: str, wait: dt.timedelta = WAIT) -> None:
    """One micro-batch: deal its new deliveries to open windows or to the late ones, then close windows that are due."""
    done, attempt = _done(spark, state_dir, batch).persist(), uuid.uuid4().hex
    events = events.persist()
    try:
        # the times up to which windows are closed before and after this batch, as values, so that scans can skip by them
        before = done.agg(F.unix_micros(F.max("horizon"))).first()[0]
        reached = events.agg(F.unix_micros(F.max("timestamp") - F.lit(wait))).first()[0]
        moment = lambda micros: F.timestamp_micros(F.lit(micros).cast("long"))
        closed, due = moment(before), moment(max((x for x in (before, reached) if x is not None), default=None))
        window = F.window("timestamp", TUMBLE)
        fresh = with_bucket(feed_deliveries(events).select(
            *DELIVERY_KEY, window.start.alias("window_start"), window.end.alias("window_end"),
            F.coalesce("runs_total", F.lit(0)).alias("runs")))
        buckets = [r[0] for r in fresh.select("bucket").distinct().collect()]  # no more than the feed has buckets
        seen = [_stored(spark, state_dir, name, DELIVERIES, done).where(F.col("bucket").isin(buckets))
                for name in ("counted", "late")]
        key = ["bucket", *DELIVERY_KEY]
        fresh = join_on_keys(fresh, seen[0].unionByName(seen[1]).select(*key), key, [], "left_anti")
        late = F.coalesce(F.col("window_end") <= closed, F.lit(False))
        for name, rows in (("counted", fresh.where(~late)), ("late", fresh.where(late))):
            rows.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy(
                "bucket").parquet(f"{state_dir}/{name}")
        own = spark.createDataFrame([(attempt,)], "attempt string")
        counted = _stored(spark, state_dir, "counted", DELIVERIES, done.select("attempt").union(own))
        still_open = F.lit(True) if before is None else F.col("window_end") > closed
        _publish(counted.where((F.col("window_end") <= due) & still_open), state_dir, attempt)
        own.select(F.lit(batch).cast("long").alias("batch"), "attempt", due.alias("horizon")).coalesce(1).write.mode(
            "append").parquet(f"{state_dir}/done")
    finally:
        events.unpersist()
        done.unpersist()


def run_window_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                      wait: dt.timedelta = WAIT, files_per_batch: int = 1) -> None:
    """Read all feed files that have arrived in ``source_dir``, oldest first."""
    events = spark.readStream.schema(schema("feed_events")).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    events.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda rows, batch: apply_batch(spark, rows, batch, state_dir, wait)).trigger(
        availableNow=True).start().awaitTermination()


def end_feed(spark: SparkSession, state_dir: str) -> None:
    """The feed is over: publish the windows that are still open.  Doing so again publishes nothing."""
    done, attempt = _done(spark, state_dir), uuid.uuid4().hex
    last, closed = done.agg(F.max("batch"), F.max("horizon")).first()
    if last is None:
        return
    counted = _stored(spark, state_dir, "counted", DELIVERIES, done)
    published = _stored(spark, state_dir, "windows", WINDOWS, done)
    _publish(join_on_keys(counted, published.select(*WINDOW), WINDOW, [], "left_anti"), state_dir, attempt)
    spark.createDataFrame([(last, attempt, closed)], DONE).write.mode("append").parquet(f"{state_dir}/done")


def closed_windows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The published windows, with the number and runs of the deliveries that came too late for them."""
    done = _done(spark, state_dir)
    on_time = _stored(spark, state_dir, "windows", WINDOWS, done).select(
        *WINDOW, "deliveries", "runs", F.lit(0).cast("long").alias("late_deliveries"), F.lit(0).cast("long").alias("late_runs"))
    late = _stored(spark, state_dir, "late", DELIVERIES, done).select(
        *WINDOW, F.lit(0).cast("long").alias("deliveries"), F.lit(0).cast("long").alias("runs"),
        F.lit(1).cast("long").alias("late_deliveries"), F.col("runs").cast("long").alias("late_runs"))
    figures = ["deliveries", "runs", "late_deliveries", "late_runs"]
    return on_time.unionByName(late).groupBy(*WINDOW).agg(*[F.sum(c).alias(c) for c in figures])
