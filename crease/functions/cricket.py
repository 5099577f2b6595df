"""Column builders for cricket quantities: legal balls, phases, rates and the
resource-based chase probability.  All are plain Spark expressions, so they run
inside whole-stage code generation in batch and streaming plans alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Over ranges (0-based over numbers) of the three phases of an innings.
POWERPLAY_LAST_OVER = 5
MIDDLE_LAST_OVER = 14


def legal_ball(wides: Column, noballs: Column) -> Column:
    """1 when the ball is neither a wide nor a no-ball (missing counts count 0)."""
    illegal = (F.coalesce(wides, F.lit(0)) != 0) | (F.coalesce(noballs, F.lit(0)) != 0)
    return F.when(illegal, F.lit(0)).otherwise(F.lit(1))


def phase(over: Column) -> Column:
    """'powerplay' for overs 0-5, 'middle' for 6-14, 'death' from 15 on."""
    return (
        F.when(over <= POWERPLAY_LAST_OVER, F.lit("powerplay"))
        .when(over <= MIDDLE_LAST_OVER, F.lit("middle"))
        .when(over.isNotNull(), F.lit("death"))
    )


def ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``scale * numerator / denominator`` as a double, null when the denominator is 0 or null."""
    den = denominator.cast("double")
    return F.when(den != 0, F.lit(scale) * numerator.cast("double") / den)


def chase_probability(runs: Column, wickets: Column, legal_balls: Column, target: Column,
                      balls_in_innings: int = 120) -> Column:
    """Resource-based probability that the chasing side wins from this state.

    With r runs, w wickets and b legal balls gone: need = target - r and
    left = balls_in_innings - b.  The chase is won (1.0) once need <= 0;
    otherwise the product of wickets in hand, balls in hand and the ratio of
    current to required run rate (the latter floored at 0.1), clipped to [0, 1].
    """
    r = runs.cast("double")
    w = wickets.cast("double")
    b = legal_balls.cast("double")
    need = target.cast("double") - r
    left = F.lit(float(balls_in_innings)) - b
    current_rate = F.lit(6.0) * r / F.greatest(b, F.lit(1.0))
    required_rate = F.greatest(F.lit(6.0) * need / F.greatest(left, F.lit(1.0)), F.lit(0.1))
    raw = ((F.lit(10.0) - w) / F.lit(10.0)) * (left / F.lit(float(balls_in_innings))) * current_rate / required_rate
    return F.when(need <= 0, F.lit(1.0)).otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)))


def confidence_band(favourite_pct: Column) -> Column:
    """'High' from 62 %, 'Moderate' from 54 %, else 'Low'."""
    return (
        F.when(favourite_pct >= 62, F.lit("High"))
        .when(favourite_pct >= 54, F.lit("Moderate"))
        .otherwise(F.lit("Low"))
    )


def correlation(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation as an aggregate; null where either side does not vary."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
