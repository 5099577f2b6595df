"""Groups and rules found in the match data: players of a kind, and what goes together when a side wins."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans import players, scope, venues
from crease.session import materialize, work_dir
from crease.sources.raw import Tables

FIGURES = ["runs", "strike_rate", "wickets", "economy"]


# --------------------------------------------------------------------------- players
def career_figures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per player: runs and wickets (0 if absent), strike rate and economy (the mean if absent)."""
    batting = players.player_batting(spark, folder).select(F.col("batter").alias("player"), "runs", "strike_rate")
    bowling = players.player_bowling(spark, folder).select(F.col("bowler").alias("player"), "wickets", "economy")
    both = batting.join(bowling, "player", "full").filter(F.col("player").isNotNull())
    both = materialize(both.fillna(0, ["runs", "wickets"]))
    means = both.agg(F.avg("strike_rate").alias("_sr"), F.avg("economy").alias("_ec"))
    return both.crossJoin(means).select(
        "player", "runs", F.coalesce("strike_rate", "_sr", F.lit(0.0)).alias("strike_rate"), "wickets",
        F.coalesce("economy", "_ec", F.lit(0.0)).alias("economy"))


def group_by_figures(rows: DataFrame, columns: list[str], k: int, tries: int = 10) -> DataFrame:
    """Add ``cluster`` (0 to k-1) and ``distance`` to the group's centre, both over standardised ``columns``.

    K-means runs on the distinct sets of figures, weighted by how many rows
    show them, so equal rows share a group.  Where a start leaves a group
    empty although there are ``k`` different sets, another start is tried.
    """
    stats = rows.agg(*[f(c).alias(f"_{n}_{c}") for c in columns for n, f in (("m", F.avg), ("s", F.stddev_pop))])
    z = [f"_z_{c}" for c in columns]
    scaled = materialize(rows.crossJoin(stats).select(*rows.columns, *[
        F.coalesce(F.try_divide(F.col(c) - F.col(f"_m_{c}"), F.col(f"_s_{c}")), F.lit(0.0)).alias(f"_z_{c}")
        for c in columns]))
    points = materialize(VectorAssembler(inputCols=z, outputCol="_v").transform(
        scaled.groupBy(*z).agg(F.count(F.lit(1)).cast("double").alias("_w"))))
    wanted = min(k, points.count())
    if wanted == 0:
        return rows.withColumn("cluster", F.lit(0)).withColumn("distance", F.lit(0.0))
    for seed in range(tries):
        means = KMeans(featuresCol="_v", predictionCol="cluster", weightCol="_w", k=k, seed=seed, maxIter=200, tol=1e-9,
                       initMode="k-means||" if seed % 2 == 0 else "random")
        grouped = materialize(means.fit(points).transform(points).select(*z, "cluster"))
        if grouped.select("cluster").distinct().count() == wanted:
            break
    placed = scaled.join(grouped, z)
    centres = placed.groupBy("cluster").agg(*[F.avg(c).alias(f"_c{c}") for c in z])
    gap = reduce(lambda a, b: a + b, [(F.col(c) - F.col(f"_c{c}")) ** 2 for c in z])
    return placed.join(centres, "cluster").select(*rows.columns, "cluster", F.sqrt(gap).alias("distance"))


def player_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Players grouped by career runs, strike rate, wickets and economy."""
    return group_by_figures(career_figures(spark, folder), FIGURES, k)


# --------------------------------------------------------------------------- winning sides
def winning_baskets(t: Tables) -> DataFrame:
    """(match_id, items) per decided match: what held for the side that won."""
    kept = scope.kept_matches(t)
    fm = scope.feature_matches(t, kept)
    phases = ["powerplay", "middle", "death"]
    runs = dict(zip(phases, ("pp_runs", "middle_runs", "death_runs")))
    by_innings = venues.phase_mart(t, kept).groupBy("match_id").agg(*[
        F.max(F.when(F.col("innings_number") == n, F.col(column))).alias(f"{phase}_{n}")
        for phase, column in runs.items() for n in (1, 2)])
    won_toss = F.col("team_1_win") == 1
    first = F.coalesce(F.col("toss_decision") == F.when(won_toss, "bat").otherwise("field"), F.lit(False))
    ahead = [F.when(F.when(first, F.col(f"{phase}_1") > F.col(f"{phase}_2"))
                    .otherwise(F.col(f"{phase}_2") > F.col(f"{phase}_1")), f"{phase}=ahead") for phase in phases]
    items = F.array_compact(F.array(
        F.concat(F.lit("team="), "winner"), F.concat(F.lit("venue="), "venue"),
        F.when(won_toss, "toss=won").otherwise("toss=lost"), F.when(first, "batted=first").otherwise("batted=second"),
        *ahead))
    return fm.join(by_innings, "match_id", "left").select("match_id", items.alias("items"))


def association_rules(baskets: DataFrame, out_dir: str, support: float = 0.05, confidence: float = 0.6) -> DataFrame:
    """Rules from one or more items to one further item.

    The frequent combinations (items, freq) are written to ``out_dir``; every
    part of a frequent combination is frequent too, so rules need nothing else.
    """
    slack = 1e-9  # a share exactly at a bound counts
    found = FPGrowth(itemsCol="items", minSupport=support - slack).fit(baskets).freqItemsets
    found.select(F.array_sort("items").alias("items"), "freq").write.parquet(out_dir)
    sets = baskets.sparkSession.read.parquet(out_dir)
    total = baskets.agg(F.count(F.lit(1)).alias("_n"))
    whole = sets.filter(F.size("items") > 1).select("items", F.col("freq").alias("matches"),
                                                    F.explode("items").alias("consequent"))
    rules = whole.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "matches")
    left = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_left"))
    right = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_right"))
    share = F.col("matches") / F.col("_left")
    return rules.join(left, "antecedent").join(right, "consequent").crossJoin(total).filter(
        share >= confidence - slack).select(
        "antecedent", "consequent", "matches", (F.col("matches") / F.col("_n")).alias("support"),
        share.alias("confidence"), (share / (F.col("_right") / F.col("_n"))).alias("lift"))


def winning_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Which circumstances of a match go together when a side wins, as rules with support, confidence and lift."""
    return association_rules(materialize(winning_baskets(Tables(spark, folder))), work_dir(spark, "winning-combinations"))
