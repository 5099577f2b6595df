"""Approximate aggregates with stated error bounds, for reports that do not
need exact answers over very large inputs: HyperLogLog++ distinct counts and
Greenwald-Khanna quantiles, both mergeable partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans import scope
from crease.sources.raw import Tables

# Relative standard deviation of the distinct-count sketch (well inside a 5 % error).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct batters and bowlers per season."""
    t = Tables(spark, folder)
    kept = scope.kept_matches(t)
    b = scope.balls(t, kept, ["match_id", "batter", "bowler"]).join(kept.select("match_id", "season"), "match_id")
    return b.groupBy("season").agg(
        F.approx_count_distinct("batter", DISTINCT_RSD).alias("batters"),
        F.approx_count_distinct("bowler", DISTINCT_RSD).alias("bowlers"))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of first-innings totals per venue, with the exact count."""
    t = Tables(spark, folder)
    kept = scope.kept_matches(t)
    b = scope.balls(t, kept, ["match_id", "innings_number", "runs_total"]).filter(F.col("innings_number") == 1)
    totals = b.groupBy("match_id").agg(F.sum("runs_total").alias("total")).join(
        kept.select("match_id", "venue"), "match_id")
    q = F.percentile_approx("total", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = totals.groupBy("venue").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("venue", "n", F.col("_q")[0].cast("double").alias("q25"),
                      F.col("_q")[1].cast("double").alias("q50"), F.col("_q")[2].cast("double").alias("q75"))
