"""What players are worth: ratings against the opponents they faced, and runs gained per match.

``player_ratings`` fits one number per batter and one per bowler to the runs of
all legal balls, held towards zero, so that runs against strong bowlers count
more than runs against weak ones.  Balls are summed per pair of players first;
the fit then works on these sums alone and keeps all its vectors distributed.

``player_impact`` compares what happened on each ball with what innings in the
same situation went on to score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.plans import scope
from crease.plans.layers import INNINGS_KEY, ball_states
from crease.session import materialize
from crease.sources.raw import Tables

PENALTY = 100.0
# The fit ends when its error has shrunk by this factor.
PRECISION = 1e-10
MAX_STEPS = 1000


# --------------------------------------------------------------------------- ratings
def _passed_on(pairs: DataFrame, values: DataFrame, source: str, target: str) -> DataFrame:
    """Per ``target`` player: the sum of ``value`` over the ``source`` players met, weighted by balls."""
    return pairs.join(values.select(source, "value"), source).groupBy(target).agg(
        F.sum(F.col("balls") * F.col("value")).alias("received"))


def opponent_adjusted(pairs: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Ratings from (batter, bowler, balls, runs), one row per pair that met.

    The effects a of batters and b of bowlers minimise the squared error of
    mean + a + b over all balls plus ``penalty`` times their squares.  Bowlers
    are eliminated from the normal equations, and conjugate gradients solve
    the rest for the batters.  Each step is two joins of the pair sums with
    one value per player.  No rows give no ratings.
    """
    pairs = materialize(pairs)
    total = pairs.agg(F.sum("runs").cast("double") / F.sum("balls")).first()[0]
    if total is None:
        total = 0.0

    def players(role: str) -> DataFrame:
        return materialize(pairs.groupBy(role).agg(F.sum("balls").alias("n"), F.sum("runs").alias("s")).select(
            role, "n", "s", (F.col("n") + penalty).alias("weight"), (F.col("s") - total * F.col("n")).alias("excess")))

    batters, bowlers = players("batter"), players("bowler")

    def bowler_answer(values: DataFrame) -> DataFrame:
        """What the bowlers' effects return to the batters when these have ``value``."""
        met = _passed_on(pairs, values, "batter", "bowler").join(bowlers, "bowler")
        return _passed_on(pairs, met.select("bowler", (F.col("received") / F.col("weight")).alias("value")),
                          "bowler", "batter")

    first = _passed_on(pairs, bowlers.withColumn("value", F.col("excess") / F.col("weight")), "bowler", "batter")
    state = batters.join(first, "batter").select(
        "batter", "weight", F.lit(0.0).alias("effect"), (F.col("excess") - F.col("received")).alias("rest")
    ).withColumn("step", F.col("rest") / F.col("weight"))
    start = None
    for _ in range(MAX_STEPS):
        answer = bowler_answer(state.withColumn("value", F.col("step")))
        state = materialize(state.join(answer, "batter").withColumn(
            "image", F.col("weight") * F.col("step") - F.col("received")).drop("received"))
        size, curve, mixed, square = state.agg(
            F.sum(F.col("rest") ** 2 / F.col("weight")), F.sum(F.col("step") * F.col("image")),
            F.sum(F.col("rest") * F.col("image") / F.col("weight")),
            F.sum(F.col("image") ** 2 / F.col("weight"))).first()
        start = size if start is None else start
        if not size or size <= start * PRECISION ** 2:
            break
        length = size / curve
        following = max(size - 2 * length * mixed + length ** 2 * square, 0.0)
        state = state.select(
            "batter", "weight", (F.col("effect") + length * F.col("step")).alias("effect"),
            (F.col("rest") - length * F.col("image")).alias("rest"), "step",
        ).withColumn("step", F.col("rest") / F.col("weight") + following / size * F.col("step"))
    else:
        raise ArithmeticError(f"ratings did not settle within {MAX_STEPS} steps")

    batter_effects = state.select("batter", F.col("effect").alias("value"))
    bowler_effects = _passed_on(pairs, batter_effects, "batter", "bowler").join(bowlers, "bowler").withColumn(
        "value", (F.col("excess") - F.col("received")) / F.col("weight"))

    def rated(role: str, found: DataFrame) -> DataFrame:
        return found.select(
            F.lit(role).alias("role"), F.col(role).alias("player"), F.col("n").cast("long").alias("balls"),
            (F.col("s") / F.col("n")).alias("runs_per_ball"), (F.lit(total) + F.col("value")).alias("rating"))

    return rated("batter", batters.join(batter_effects, "batter")).unionByName(rated("bowler", bowler_effects))


def player_ratings(spark: SparkSession, folder: str, penalty: float = PENALTY) -> DataFrame:
    """Batters and bowlers rated by runs per legal ball against an average opponent."""
    t = Tables(spark, folder)
    balls = scope.balls(t, scope.kept_matches(t), ["batter", "bowler", "runs_batter"]).filter(F.col("is_legal") == 1)
    pairs = balls.groupBy("batter", "bowler").agg(F.count(F.lit(1)).alias("balls"), F.sum("runs_batter").alias("runs"))
    return opponent_adjusted(pairs, penalty)


# --------------------------------------------------------------------------- impact
SITUATION = ["innings_number", "legal_gone", "wickets_gone"]


def ball_values(states: DataFrame) -> DataFrame:
    """Per ball: its runs plus the change it made to the runs that its innings could still expect.

    The expectation of a situation (innings, legal balls and wickets gone) is
    the mean of what all innings scored from there on.  There are only as many
    situations as balls times wickets of an innings, whatever the data.
    """
    innings = Window.partitionBy(*INNINGS_KEY)
    before = states.select(
        *INNINGS_KEY, "batter", "bowler", "runs_total",
        F.col("is_legal_before").alias("legal_gone"), F.col("is_wicket_before").alias("wickets_gone"),
        F.col("legal_balls_so_far").alias("legal_next"), F.col("wicket_balls_so_far").alias("wickets_next"),
        (F.sum("runs_total").over(innings) - F.col("runs_total_before")).alias("to_come"),
        (F.col("ball_index") == F.max("ball_index").over(innings)).alias("is_last"))
    promise = before.groupBy(*SITUATION).agg(F.avg("to_come").alias("promise"))
    after = promise.select("innings_number", F.col("legal_gone").alias("legal_next"),
                           F.col("wickets_gone").alias("wickets_next"), F.col("promise").alias("promise_next"))
    return before.join(promise, SITUATION).join(after, ["innings_number", "legal_next", "wickets_next"], "left").select(
        *INNINGS_KEY, "batter", "bowler",
        (F.col("runs_total") + F.when(F.col("is_last"), 0.0).otherwise(F.col("promise_next")) - F.col("promise"))
        .alias("value"))


def player_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that each player gained with the bat and saved with the ball in each match."""
    t = Tables(spark, folder)
    values = ball_values(ball_states(t, scope.kept_matches(t)))
    nothing = F.lit(None).cast("double")
    shares = values.select("match_id", F.inline(F.array(
        F.struct(F.col("batter").alias("player"), F.col("value").alias("batting"), nothing.alias("bowling")),
        F.struct(F.col("bowler").alias("player"), nothing.alias("batting"), (-F.col("value")).alias("bowling")))))
    return shares.groupBy("match_id", "player").agg(
        F.sum("batting").alias("batting_impact"), F.sum("bowling").alias("bowling_impact"))


# Reference SQL (DuckDB), appended to scope.SCOPED_TABLES_SQL.
PLAYER_IMPACT_SQL = """
, numbered AS (
  SELECT match_id, innings_number, batter, bowler, runs_total,
    row_number() OVER o AS rn,
    coalesce(sum(is_legal) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lg,
    coalesce(sum(is_wicket) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS wg,
    sum(runs_total) OVER (o ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS to_come
  FROM wballs
  WINDOW o AS (PARTITION BY match_id, innings_number ORDER BY "over", ball_in_over, batter, bowler)
), promises AS (
  SELECT innings_number, lg, wg, avg(to_come) AS promise FROM numbered GROUP BY ALL
), promised AS (
  SELECT n.*, p.promise FROM numbered n JOIN promises p USING (innings_number, lg, wg)
), valued AS (
  SELECT *, runs_total - promise
    + coalesce(lead(promise) OVER (PARTITION BY match_id, innings_number ORDER BY rn), 0) AS v
  FROM promised
)
SELECT match_id, player, sum(bat) AS batting_impact, sum(bowl) AS bowling_impact FROM (
  SELECT match_id, batter AS player, v AS bat, NULL AS bowl FROM valued
  UNION ALL SELECT match_id, bowler, NULL, -v FROM valued)
GROUP BY ALL
"""
