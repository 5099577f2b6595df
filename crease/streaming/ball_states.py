"""The score after every ball of the live feed, kept by a stateful stream.

The state of an innings is its deliveries so far.  A new one changes the score
from its place in the innings on, so the stream puts out the rows from there to
the end: usually one, more when a ball arrives late.  Readers take the newest
row of each ball.  State and output are bound to the batch number, so a
restart repeats a batch without counting anything twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crease.schemas import schema
from crease.streaming.feed import DELIVERY_KEY, INNINGS

BALL = ["over", "ball_in_over", "batter", "bowler", "runs", "wicket", "legal"]
STATE = "balls array<struct<over:int,ball_in_over:int,batter:string,bowler:string,runs:int,wicket:int,legal:int>>"
OUTPUT = ("match_id string, innings_number int, over int, ball_in_over int, batter string, bowler string, "
          "runs_so_far long, wickets_so_far long, legal_balls_so_far long")


def _place(ball: tuple) -> tuple:
    """Sort key of a ball: over, then position, nulls last."""
    return tuple((value is None, value or 0) for value in ball[:2])


def _value(value, default=None):
    return default if pd.isna(value) else value


def advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add the arrived deliveries of one innings to its state; the earliest arrival of a ball counts."""
    balls = {_place(ball): tuple(ball) for ball in (state.get[0] if state.exists else [])}
    arrived = pd.concat(list(batches)).sort_values("received_at", kind="stable")
    changed = []
    for row in arrived.itertuples(index=False):
        over, position = _value(row.over), _value(row.ball_in_over)
        legal = not _value(row.extras_wides, 0) and not _value(row.extras_noballs, 0)
        ball = (None if over is None else int(over), None if position is None else int(position), _value(row.batter),
                _value(row.bowler), int(_value(row.runs_total, 0)), int(bool(_value(row.is_wicket, False))), int(legal))
        if _place(ball) not in balls:
            balls[_place(ball)] = ball
            changed.append(_place(ball))
    if not changed:
        return
    state.update(([balls[place] for place in sorted(balls)],))
    rows, totals, first = [], [0, 0, 0], min(changed)
    for place in sorted(balls):
        totals = [total + gain for total, gain in zip(totals, balls[place][4:])]
        if place >= first:
            rows.append((*key, *balls[place][:4], *totals))
    out = pd.DataFrame(rows, columns=[part.split()[0] for part in OUTPUT.split(", ")])
    yield out.astype({"innings_number": "Int32", "over": "Int32", "ball_in_over": "Int32"})


def run_ball_state_stream(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                          files_per_batch: int = 1) -> None:
    """Read all feed files that have arrived in ``source_dir``, oldest first, and add the ball scores they change."""
    events = spark.readStream.schema(schema("feed_events")).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    states = events.where(F.col("event_type") == "delivery").groupBy(*INNINGS).applyInPandasWithState(
        advance, OUTPUT, STATE, "update", GroupStateTimeout.NoTimeout)

    def put_out(rows: DataFrame, batch: int) -> None:
        rows.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(f"{state_dir}/ball_states")

    states.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(put_out).trigger(
        availableNow=True).start().awaitTermination()


def ball_states(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per delivery with the score of its innings up to and including it, as of the last batch."""
    rows = spark.read.parquet(f"{state_dir}/ball_states")
    rest = [c for c in rows.columns if c not in DELIVERY_KEY]
    newest = rows.groupBy(*DELIVERY_KEY).agg(F.max_by(F.struct(*rest), "batch").alias("r"))
    return newest.select(*DELIVERY_KEY, "r.*").drop("batch")


# Reference SQL (DuckDB) over feed_events.
BALL_STATES_SQL = """
WITH first AS (
  SELECT * FROM feed_events WHERE event_type = 'delivery'
  QUALIFY row_number() OVER (PARTITION BY match_id, innings_number, "over", ball_in_over ORDER BY received_at) = 1
)
SELECT match_id, innings_number, "over", ball_in_over, batter, bowler,
  CAST(sum(coalesce(runs_total, 0)) OVER s AS BIGINT) AS runs_so_far,
  CAST(sum(CASE WHEN is_wicket THEN 1 ELSE 0 END) OVER s AS BIGINT) AS wickets_so_far,
  CAST(sum(CASE WHEN coalesce(extras_wides, 0) = 0 AND coalesce(extras_noballs, 0) = 0 THEN 1 ELSE 0 END) OVER s AS BIGINT)
    AS legal_balls_so_far
FROM first
WINDOW s AS (PARTITION BY match_id, innings_number ORDER BY "over" NULLS LAST, ball_in_over NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
