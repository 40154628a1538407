"""Detect users whose pace, paths, errors or spending are far above their platform's baseline.

The baseline uses medians and upper percentiles, which are robust to outliers.
Events are attributed to the session owner.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from footfall.functions.times import time_bucket_index
from footfall.operators.errors import error_count_aggs
from footfall.operators.events import (
    select_events_of_type,
    get_page_views,
    join_session_owner,
)
from footfall.operators.frames import skew_join, union_by_name, with_group_total
from footfall.schema import DEFAULT_CURRENCY
from footfall.sources.scratch import checkpoint_and_measure

SIGNALS = ("pace", "paths", "errors", "spending")

# The 95th percentile of a normal distribution, in standard deviations.
_NORMAL_P95 = 1.645

# Lower bound on a signal's log-scale spread, for platforms with almost no variance between users.
_MIN_SPREAD = 0.25


def build_behaviour_features(
    events: DataFrame, sessions: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute four log-scale signals for each user with events.

    - ``pace``: the peak number of events per minute in a single session
    - ``paths``: the mean surprisal of the user's page views, given overall page popularity
    - ``errors``: the error rate, smoothed toward 5% for users with few events
    - ``spending``: the sum of purchase amounts, each normalised by the median for its currency
    """
    minute_counts = events.groupBy(
        "session_id", time_bucket_index(timedelta(minutes=1))
    ).agg(*error_count_aggs())
    activity = minute_counts.groupBy("session_id").agg(
        F.sum("total_events").alias("events"),
        F.sum("error_count").alias("failures"),
        F.max("total_events").alias("peak"),
    )

    page_views = (
        get_page_views(events)
        .groupBy("session_id", "page")
        .agg(count("*").alias("views"))
    )
    page_views, metrics = checkpoint_and_measure(
        page_views, views=zeroifnull(F.sum("views"))
    )
    surprisal = col("views") * log(metrics["views"] / col("popularity"))
    paths = with_group_total(page_views, ["page"], "views", "popularity").select(
        "session_id", "views", surprisal.alias("surprise")
    )

    currency = coalesce("properties.currency", lit(DEFAULT_CURRENCY))
    purchases = select_events_of_type(
        events, "purchase", amount=col("properties.amount"), currency=currency
    )
    median_amounts = purchases.groupBy("currency").agg(
        percentile_approx("amount", 0.5).alias("usual")
    )
    spending = skew_join(purchases, median_amounts, ["currency"]).select(
        "session_id", (col("amount") / col("usual")).alias("spent")
    )

    sum_cols = ("events", "failures", "views", "surprise", "spent")
    sum_aggs = (F.sum(name).alias(name) for name in sum_cols)
    per_session = union_by_name([activity, paths, spending]).groupBy("session_id")
    return (
        join_session_owner(
            per_session.agg(*sum_aggs, F.max("peak").alias("peak")), sessions, users
        )
        .groupBy("user_id", "platform")
        .agg(
            F.sum("events").alias("total_events"),
            log(F.max("peak")).alias("pace"),
            # Smooth with two zero-surprisal views so that one rare page does not make an outlier.
            zeroifnull(F.sum("surprise") / (F.sum("views") + 2)).alias("paths"),
            log((F.sum("failures") + 1) / (F.sum("events") + 20)).alias("errors"),
            log1p(zeroifnull(F.sum("spent"))).alias("spending"),
        )
    )


def fit_baseline(features: DataFrame) -> DataFrame:
    """Compute each signal's median and its spread above the median, per platform."""
    aggs = []
    for name in SIGNALS:
        median, p95 = (percentile_approx(name, [0.5, 0.95])[i] for i in range(2))
        spread = greatest((p95 - median) / _NORMAL_P95, lit(_MIN_SPREAD))
        aggs += [median.alias(f"{name}_median"), spread.alias(f"{name}_spread")]
    return features.groupBy("platform").agg(*aggs)


def score_users(
    features: DataFrame, baseline: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Compute each user's robust z-score against the baseline for every signal.

    ``score`` is the L2 norm of the positive z-scores, ``main_signal`` names the largest of them,
    and ``is_anomalous`` is true when the score reaches the threshold.
    """
    z_scores = {
        f"{name}_z": F.round(
            (col(name) - col(f"{name}_median")) / col(f"{name}_spread"), 4
        )
        for name in SIGNALS
    }
    score = F.round(sqrt(sum(greatest(name, lit(0.0)) ** 2 for name in z_scores)), 4)
    signal_structs = (
        struct(col(f"{n}_z").alias("z"), lit(n).alias("signal")) for n in SIGNALS
    )
    return (
        skew_join(features, baseline, ["platform"])
        .withColumns(z_scores)
        .select(
            "user_id",
            "platform",
            "total_events",
            *z_scores,
            score.alias("score"),
            when(score > 0, greatest(*signal_structs).signal).alias("main_signal"),
            (score >= threshold).alias("is_anomalous"),
        )
    )
