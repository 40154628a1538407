"""Shrink error rates toward a beta prior fitted on all users (empirical Bayes).

Raw rates would rank a user with one error in two events at the top. The prior captures how much
true rates vary, and therefore how many events it takes for a user's observed rate to dominate.
"""

from math import exp, log, pi, prod

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    zeroifnull,
)

from footfall.sources.scratch import checkpoint_and_measure

# The search runs over the log odds of the prior's mean and the log of alpha + beta. Both are
# clamped to this bound, because the optimum is at infinity when all users have the same rate.
_PARAM_BOUND = 20.0

# Each iteration evaluates points up to this many steps on either side of the current best.
_GRID_RADIUS = 5
_INITIAL_STEP_SIZES = (0.4, 1.6)
_MIN_STEP_SIZE = 0.005


def smooth_rates(counts: DataFrame) -> DataFrame:
    """Add the fitted prior and ``smoothed_rate``, given ``total_events`` and ``error_count``."""
    alpha, beta = fit_prior(counts)
    rate = (col("error_count") + alpha) / (col("total_events") + alpha + beta)
    return counts.withColumns(
        {"prior_alpha": lit(alpha), "prior_beta": lit(beta), "smoothed_rate": rate}
    )


def fit_prior(counts: DataFrame) -> tuple[float, float]:
    """Return the maximum-likelihood alpha and beta of a beta-binomial model of the counts.

    Users with identical counts are aggregated into a histogram. Each pass over it evaluates a full
    grid of candidates, and the grid then narrows around the best one.
    """
    user_count = col("users")
    histogram, metrics = checkpoint_and_measure(
        counts.groupBy("total_events", "error_count").agg(count("*").alias("users")),
        users=zeroifnull(F.sum(user_count)),
        rates=zeroifnull(F.sum(user_count * col("error_count") / col("total_events"))),
    )
    if not metrics["users"]:
        return 1.0, 1.0
    mean = (metrics["rates"] + 0.01) / (metrics["users"] + 0.02)
    centre, step_sizes, log_likelihood = (
        (log(mean / (1 - mean)), 3.0),
        _INITIAL_STEP_SIZES,
        float("-inf"),
    )
    while max(step_sizes) > _MIN_STEP_SIZE:
        best = _grid_search(histogram, centre, step_sizes)
        gain = (best.likelihood - log_likelihood) / metrics["users"]
        # Widen the grid along any axis where a better point was found on the boundary.
        step_sizes = tuple(
            step
            * (
                2
                if abs(offset) == _GRID_RADIUS and gain > 1e-6
                else 1 / (_GRID_RADIUS - 1)
            )
            for step, offset in zip(step_sizes, (best.odds_step, best.strength_step))
        )
        centre = (best.odds, best.strength)
        log_likelihood = best.likelihood
    log_odds, log_strength = centre
    return exp(log_strength) / (1 + exp(-log_odds)), exp(log_strength) / (
        1 + exp(log_odds)
    )


def _grid_search(
    histogram: DataFrame, centre: tuple[float, ...], step_sizes: tuple[float, ...]
) -> Row:
    grid = histogram
    for name, midpoint, step in zip(("odds", "strength"), centre, step_sizes):
        grid = grid.withColumn(
            f"{name}_step", explode(sequence(lit(-_GRID_RADIUS), lit(_GRID_RADIUS)))
        )
        value = col(f"{name}_step") * step + midpoint
        grid = grid.withColumn(
            name, least(greatest(value, lit(-_PARAM_BOUND)), lit(_PARAM_BOUND))
        )
    grid = grid.withColumns(
        {
            "alpha": F.exp("strength") / (1 + F.exp(-col("odds"))),
            "beta": F.exp("strength") / (1 + F.exp("odds")),
        }
    )
    alpha, beta, total, errors = map(
        col, ("alpha", "beta", "total_events", "error_count")
    )
    # The log-likelihood is a signed sum of log-gamma terms. Explode them into one row per term.
    terms = posexplode(
        array(
            *(alpha + errors, alpha),
            *(beta + (total - errors), beta),
            *(alpha + beta, alpha + beta + total),
        )
    )
    signed_term = col("users") * (1 - 2 * (col("term") % 2)) * _log_gamma(col("x"))
    return (
        grid.select("*", terms.alias("term", "x"))
        .groupBy("odds", "strength", "odds_step", "strength_step")
        .agg(F.sum(signed_term).alias("likelihood"))
        .orderBy(desc("likelihood"), "odds_step", "strength_step")
        .first()
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series at ``x + 6``, accurate to nine decimals."""
    z = x + 6
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    log_gamma_z = (z - 0.5) * F.log(z) - z + log(2 * pi) / 2 + series
    return log_gamma_z - F.log(prod(x + n for n in range(6)))
