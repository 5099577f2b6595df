"""The live ball feed: deduplicated deliveries, scoreboards and feed reports.

Events may arrive twice and late.  A delivery is identified by
(match_id, innings_number, over, ball_in_over); whatever order or batches the
events arrive in, the deliveries table holds each delivery once, so every
report below equals the same report over the deduplicated feed.

``run_feed_stream`` is the Structured Streaming job: it reads arrival files,
appends unseen deliveries to a keyed table (its state lives in storage, not
in executor memory, so duplicates are caught however late they come), and
updates the scoreboard rows of the innings each micro-batch touched.  The
checkpoint makes a restart resume after the last committed batch, and a
replayed batch adds nothing because both writes are keyed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.cricket import chase_probability, legal_ball
from crease.operators.sequence import running_totals
from crease.schemas import schema
from crease.sources import bronze

DELIVERY_KEY = ["match_id", "innings_number", "over", "ball_in_over"]
INNINGS = ["match_id", "innings_number"]
LATE_SECONDS = 60
TUMBLE = "5 minutes"
SESSION_GAP_SECONDS = 600
BALLS_IN_INNINGS = 120
# Parts of the stored feed; the matches being played fall into few of them.
BUCKETS = 32


def feed_deliveries(events: DataFrame) -> DataFrame:
    """Delivery events, one row per delivery key (the first to arrive), missing wides/no-balls as 0.

    Keeping the earliest arrival makes the result independent of how the feed
    is cut into batches: a stream read in arrival order keeps the same row.
    """
    d = events.filter(F.col("event_type") == "delivery")
    rest = [c for c in d.columns if c not in DELIVERY_KEY and c != "received_at"]
    first = d.groupBy(*DELIVERY_KEY).agg(F.min(F.struct("received_at", *rest)).alias("_e"))
    d = first.select(*DELIVERY_KEY, "_e.*").select(*events.columns)
    return d.withColumn("extras_wides", F.coalesce("extras_wides", F.lit(0))).withColumn(
        "extras_noballs", F.coalesce("extras_noballs", F.lit(0)))


def scoreboard(deliveries: DataFrame) -> DataFrame:
    """Per innings: batting team, runs, wickets, legal balls and the last over reached."""
    return deliveries.groupBy(*INNINGS).agg(
        F.max("batting_team").alias("batting_team"),
        F.sum("runs_total").cast("long").alias("runs"),
        F.count_if(F.col("is_wicket")).alias("wickets"),
        F.sum(legal_ball(F.col("extras_wides"), F.col("extras_noballs"))).cast("long").alias("legal_balls"),
        F.max("over").alias("last_over"))


def over_summary(deliveries: DataFrame) -> DataFrame:
    """Per over: first and last event time, deliveries, runs and wickets."""
    return deliveries.groupBy(*INNINGS, "over").agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("deliveries"), F.sum("runs_total").cast("long").alias("runs"),
        F.count_if(F.col("is_wicket")).alias("wickets"))


def tumbling_runs(deliveries: DataFrame) -> DataFrame:
    """Runs and deliveries per match in five-minute event-time windows."""
    w = deliveries.groupBy("match_id", F.window("timestamp", TUMBLE).alias("w")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("runs_total").cast("long").alias("runs"))
    return w.select("match_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "deliveries", "runs")


def sessions(deliveries: DataFrame) -> DataFrame:
    """Playing sessions per match: a new one starts after a pause of more than ten minutes."""
    ts = F.col("timestamp").cast("double")
    ran = running_totals(deliveries.select("match_id", "timestamp", *DELIVERY_KEY[1:]), ["match_id"],
                         ["timestamp", "innings_number", "over", "ball_in_over"], pos="_pos", bounded=True)
    prev = ran.select("match_id", (F.col("_pos") + 1).alias("_pos"), F.col("timestamp").alias("_prev_ts"))
    j = ran.join(prev, ["match_id", "_pos"], "left")
    starts = F.when(F.col("_prev_ts").isNull() | (ts - F.col("_prev_ts").cast("double") > SESSION_GAP_SECONDS), 1) \
        .otherwise(0)
    flagged = j.withColumn("_start", starts)
    numbered = running_totals(flagged, ["match_id"], ["_pos"], ["_start"], pos="_p2", bounded=True).withColumn(
        "_session", F.col("_start_before") + F.col("_start"))
    return numbered.groupBy("match_id", "_session").agg(
        F.min("timestamp").alias("session_start"),
        (F.max("timestamp") + F.expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")).alias("session_end"),
        F.count(F.lit(1)).alias("deliveries")).drop("_session")


def chase_probabilities(deliveries: DataFrame) -> DataFrame:
    """Chasing side's win probability after every second-innings delivery of the feed."""
    d = deliveries.withColumn("legal", legal_ball(F.col("extras_wides"), F.col("extras_noballs"))).withColumn(
        "wkt", F.when(F.col("is_wicket"), 1).otherwise(0))
    targets = d.filter(F.col("innings_number") == 1).groupBy("match_id").agg(
        (F.sum("runs_total") + 1).cast("long").alias("target"))
    # feed rows may lack a position; like SQL engines, such rows sort last
    order = [F.col("over").asc_nulls_last(), F.col("ball_in_over").asc_nulls_last()]
    second = running_totals(d.filter(F.col("innings_number") == 2), INNINGS, order,
                            ["runs_total", "wkt", "legal"], pos="_p", bounded=True).join(targets, "match_id")
    r = F.col("runs_total_before") + F.coalesce("runs_total", F.lit(0))
    w = F.col("wkt_before") + F.col("wkt")
    b = F.col("legal_before") + F.col("legal")
    return second.select("match_id", "over", "ball_in_over", "target", (F.col("target") - r).cast("long").alias(
        "runs_needed"), chase_probability(r, w, b, F.col("target"), BALLS_IN_INNINGS).alias("chase_prob"))


def lateness_report(events: DataFrame) -> DataFrame:
    """Per match: events, repeated events, late arrivals (over a minute) and the worst lateness in seconds."""
    content = [c for c in events.columns if c != "received_at"]
    lag = F.col("received_at").cast("double") - F.col("timestamp").cast("double")
    totals = events.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(lag > LATE_SECONDS).alias("late_events"),
        F.max(lag).alias("max_lateness_s"))
    distinct = events.select(*content).distinct().groupBy("match_id").agg(F.count(F.lit(1)).alias("_distinct"))
    return totals.join(distinct, "match_id").select(
        "match_id", "events", (F.col("events") - F.col("_distinct")).alias("duplicates"), "late_events",
        "max_lateness_s")


def feed_lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lateness and duplication of the live feed per match (over all landed events)."""
    from crease.sources.raw import Tables

    return lateness_report(Tables(spark, folder).feed_events)


# --------------------------------------------------------------------------- the streaming job
def with_bucket(df: DataFrame) -> DataFrame:
    """Add the storage bucket of a row's match; both tables of the feed are partitioned by it."""
    return df.withColumn("bucket", F.pmod(F.xxhash64("match_id"), F.lit(BUCKETS)).cast("int"))


def apply_feed_batch(spark: SparkSession, batch: DataFrame, state_dir: str) -> None:
    """One micro-batch: keep unseen deliveries, then renew the scoreboard of the touched buckets.

    Only buckets with a delivery in the batch are read or written, so the cost
    of a batch does not grow with the matches that are over.  A bucket's
    scoreboard is derived anew from its deliveries and written as its next
    version; a batch that is replayed after a failure ends in the same tables.
    """
    fresh = with_bucket(feed_deliveries(batch)).persist()
    try:
        touched = [r[0] for r in fresh.select("bucket").distinct().collect()]  # at most BUCKETS numbers
        if not touched:
            return
        in_touched = F.col("bucket").isin(touched)
        seen = bronze.read_if_exists(spark, f"{state_dir}/deliveries", fresh.schema)
        unseen = bronze.append_unseen(None if seen is None else seen.filter(in_touched), fresh, ["bucket", *DELIVERY_KEY])
        unseen.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(f"{state_dir}/deliveries")
    finally:
        fresh.unpersist()
    deliveries = spark.read.schema(fresh.schema).parquet(f"{state_dir}/deliveries").filter(in_touched)
    boards = bronze.read_if_exists(spark, f"{state_dir}/scoreboard")
    version = 0 if boards is None else boards.filter(in_touched).agg(F.max("version")).first()[0] or 0
    board = with_bucket(scoreboard(deliveries)).withColumn("version", F.lit(version + 1))
    board.repartition("bucket").write.mode("append").partitionBy("bucket", "version").parquet(f"{state_dir}/scoreboard")


def run_feed_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                    trigger_once: bool = True, interval: str = "1 minute", files_per_batch: int = 1):
    """Stream feed event files from ``source_dir`` into the keyed tables under ``state_dir``.

    With ``trigger_once`` the job processes every available file (one file per
    micro-batch, oldest first) and stops; otherwise it keeps polling every
    ``interval`` and the running query is returned.
    """
    stream = (spark.readStream.schema(schema("feed_events")).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, _batch_id: apply_feed_batch(spark, df, state_dir)))
    if trigger_once:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=interval).start()


def streamed_deliveries(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every delivery of the feed once."""
    return spark.read.parquet(f"{state_dir}/deliveries").drop("bucket")


def streamed_scoreboard(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest scoreboard of every bucket."""
    boards = spark.read.parquet(f"{state_dir}/scoreboard")
    latest = boards.groupBy("bucket").agg(F.max("version").alias("version"))
    return boards.join(latest, ["bucket", "version"], "left_semi").select(
        "match_id", "innings_number", "batting_team", "runs", "wickets", "legal_balls", "last_over")


# Reference SQL (DuckDB) of the feed reports over the landed feed_events table.
FEED_DELIVERIES_SQL = """
WITH fd AS (
  SELECT * EXCLUDE (extras_wides, extras_noballs), coalesce(extras_wides, 0) AS extras_wides,
    coalesce(extras_noballs, 0) AS extras_noballs
  FROM (SELECT *, row_number() OVER (PARTITION BY match_id, innings_number, "over", ball_in_over
                                      ORDER BY received_at, event_type, batting_team, batter, bowler, runs_batter,
                                      runs_extras, runs_total, extras_wides, extras_noballs, is_wicket,
                                      wicket_player_out, wicket_kind, "timestamp") AS rn
        FROM feed_events WHERE event_type = 'delivery') WHERE rn = 1
)
"""
LIVE_SCOREBOARD_SQL = FEED_DELIVERIES_SQL + """
SELECT match_id, innings_number, max(batting_team) AS batting_team, CAST(sum(runs_total) AS BIGINT) AS runs,
  count(*) FILTER (WHERE is_wicket) AS wickets,
  CAST(sum(CASE WHEN extras_wides = 0 AND extras_noballs = 0 THEN 1 ELSE 0 END) AS BIGINT) AS legal_balls,
  max("over") AS last_over
FROM fd GROUP BY ALL
"""
FEED_OVER_SUMMARY_SQL = FEED_DELIVERIES_SQL + """
SELECT match_id, innings_number, "over", min("timestamp") AS first_ts, max("timestamp") AS last_ts,
  count(*) AS deliveries, CAST(sum(runs_total) AS BIGINT) AS runs, count(*) FILTER (WHERE is_wicket) AS wickets
FROM fd GROUP BY ALL
"""
FEED_TUMBLING_RUNS_SQL = FEED_DELIVERIES_SQL + """
SELECT match_id, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
  time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end, count(*) AS deliveries,
  CAST(sum(runs_total) AS BIGINT) AS runs
FROM fd GROUP BY ALL
"""
FEED_SESSIONS_SQL = FEED_DELIVERIES_SQL + """
, g AS (
  SELECT match_id, "timestamp",
    CASE WHEN lag("timestamp") OVER w IS NULL OR "timestamp" - lag("timestamp") OVER w > INTERVAL 10 MINUTE
         THEN 1 ELSE 0 END AS st
  FROM fd WINDOW w AS (PARTITION BY match_id ORDER BY "timestamp", innings_number, "over", ball_in_over)
), s AS (
  SELECT *, sum(st) OVER (PARTITION BY match_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT match_id, min("timestamp") AS session_start, max("timestamp") + INTERVAL 10 MINUTE AS session_end,
  count(*) AS deliveries
FROM s GROUP BY match_id, sid
"""
FEED_LATENESS_REPORT_SQL = """
SELECT match_id, count(*) AS events,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM feed_events f2
                                    WHERE f2.match_id = f.match_id)) AS duplicates,
  count(*) FILTER (WHERE epoch(received_at) - epoch("timestamp") > 60) AS late_events,
  max(epoch(received_at) - epoch("timestamp")) AS max_lateness_s
FROM feed_events f GROUP BY match_id
"""
LIVE_WIN_PROB_STREAM_SQL = FEED_DELIVERIES_SQL + """
, t AS (SELECT match_id, sum(runs_total) + 1 AS target FROM fd WHERE innings_number = 1 GROUP BY match_id),
s AS (
  SELECT match_id, "over", ball_in_over,
    sum(runs_total) OVER w AS r, count(*) FILTER (WHERE is_wicket) OVER w AS wk,
    sum(CASE WHEN extras_wides = 0 AND extras_noballs = 0 THEN 1 ELSE 0 END) OVER w AS b
  FROM fd WHERE innings_number = 2
  WINDOW w AS (PARTITION BY match_id, innings_number ORDER BY "over", ball_in_over ROWS UNBOUNDED PRECEDING)
)
SELECT s.match_id, s."over", s.ball_in_over, CAST(t.target AS BIGINT) AS target, CAST(t.target - s.r AS BIGINT) AS runs_needed,
  CASE WHEN t.target - s.r <= 0 THEN 1.0 ELSE least(greatest(((10 - s.wk) / 10.0) * ((120 - s.b) / 120.0)
    * (6.0 * s.r / greatest(s.b, 1)) / greatest(6.0 * (t.target - s.r) / greatest(120 - s.b, 1), 0.1), 0), 1) END AS chase_prob
FROM s JOIN t USING (match_id)
"""
