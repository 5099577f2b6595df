"""Settling the live feed: the final match document replaces what the feed reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.sequence import join_on_keys
from crease.session import materialize
from crease.sources import documents
from crease.sources.raw import Tables
from crease.streaming.feed import DELIVERY_KEY, INNINGS, feed_deliveries, scoreboard


def ball_differences(final: DataFrame, live: DataFrame) -> DataFrame:
    """Per innings: balls that only ``final`` has, that only ``live`` has, and that differ in ``runs_total``.

    Both sides are summed into one row per ball, so balls without an over or
    position meet as well, and an innings of any length spreads over the tasks.
    A ball listed twice in a document has the runs of both.
    """
    def side(rows: DataFrame, is_final: int) -> DataFrame:
        return rows.select(*DELIVERY_KEY, F.lit(is_final).alias("is_final"), "runs_total")

    def runs(is_final: int):
        return F.sum(F.when(F.col("is_final") == is_final, F.col("runs_total")))

    balls = side(final, 1).unionByName(side(live, 0)).groupBy(*DELIVERY_KEY).agg(
        F.max("is_final").alias("in_final"), F.min("is_final").alias("only_final"),
        runs(1).eqNullSafe(runs(0)).alias("same"))
    return balls.groupBy(*INNINGS).agg(
        F.count_if(F.col("only_final") == 1).alias("missing_balls"),
        F.count_if(F.col("in_final") == 0).alias("extra_balls"),
        F.count_if((F.col("in_final") == 1) & (F.col("only_final") == 0) & ~F.col("same")).alias("changed_balls"))


def settled_innings(events: DataFrame, files: DataFrame) -> DataFrame:
    """One row per innings with its final figures, their source, and how far the feed was off.

    A match with a readable document takes all its innings from there; others
    keep those of the feed.  Women's matches are left out.
    """
    # the newest document of a match decides whether it is a women's match; it is parsed once for all uses below
    latest = materialize(documents.latest_documents(documents.parse_files(files), mens_only=False).select(
        "match_id", F.struct(F.struct("doc.info.gender").alias("info"), "doc.innings").alias("doc")))
    docs = latest.filter(~documents.is_womens())
    live = feed_deliveries(events)
    final = docs.transform(documents.ball_rows).select(*DELIVERY_KEY, F.col("d.runs.total").alias("runs_total"))
    off = ["missing_balls", "extra_balls", "changed_balls"]
    settled = join_on_keys(
        documents.innings_fold(docs).select(
            *INNINGS, F.lit("document").alias("source"), F.col("total_runs").alias("runs"),
            F.col("total_wickets").alias("wickets"), F.col("total_balls").alias("legal_balls")),
        ball_differences(final, live), INNINGS, [], "left").fillna(0, off)
    unsettled = scoreboard(live.join(latest.select("match_id"), "match_id", "left_anti")).select(
        *INNINGS, F.lit("feed").alias("source"), "runs", "wickets", "legal_balls",
        *[F.lit(None).cast("long").alias(c) for c in off])
    return settled.unionByName(unsettled)


def settle_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Final score of every innings of the feed and the drop folder, with the feed's mistakes."""
    t = Tables(spark, folder)
    return settled_innings(t.feed_events, t.match_files)
