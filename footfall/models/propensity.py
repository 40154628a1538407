"""Predict the probability that a user purchases in the coming weeks from their past activity."""

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, log1p, try_divide

from footfall.functions.times import truncate_to_day, instant
from footfall.models.training import fit_logistic, with_probability
from footfall.operators.events import filter_time_range, is_type

HORIZON = timedelta(days=21)

_COUNT_COLUMNS = (
    "past_purchases",
    "past_events",
    "purchase_days",
    "active_days",
    "recent_days",
)
FEATURES = tuple(f"log_{name}" for name in _COUNT_COLUMNS)


def build_user_features(
    users: DataFrame, events: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Build pre-cutoff features and the ``bought`` label for users created before the cutoff.

    Days are counted as well as events, since one long visit is a weaker signal than many short ones.
    """
    is_past = col("occurred_at") < instant(cutoff)
    is_purchase = is_type("purchase")
    daily_activity = (
        filter_time_range(events, end=cutoff + horizon)
        .groupBy("user_id", truncate_to_day())
        .agg(
            count_if(is_past).alias("events"),
            count_if(is_past & is_purchase).alias("purchases"),
            bool_or(is_past & (col("occurred_at") >= instant(cutoff - horizon))).alias(
                "recent"
            ),
            bool_or(~is_past & is_purchase).alias("bought"),
        )
    )
    user_activity = daily_activity.groupBy("user_id").agg(
        F.sum("purchases").alias("past_purchases"),
        F.sum("events").alias("past_events"),
        count_if(col("purchases") > 0).alias("purchase_days"),
        count_if(col("events") > 0).alias("active_days"),
        count_if("recent").alias("recent_days"),
        bool_or("bought").alias("bought"),
    )
    return (
        users.filter(col("created_at") < instant(cutoff))
        .select("user_id")
        .join(user_activity, "user_id", "left")
        .fillna(dict.fromkeys(_COUNT_COLUMNS, 0) | {"bought": False})
        .withColumns(
            {feature: log1p(count) for feature, count in zip(FEATURES, _COUNT_COLUMNS)}
        )
    )


def fit_propensity(
    users: DataFrame,
    events: DataFrame,
    cutoff: datetime,
    path: str,
    horizon: timedelta = HORIZON,
) -> PipelineModel:
    """Fit and save a logistic regression, with labels from the last ``horizon`` before the cutoff."""
    features = build_user_features(users, events, cutoff - horizon, horizon)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = features.select(*FEATURES, col("bought").alias("label"))
    return fit_logistic(examples, assembler, path, prior=10.0)


def score_propensity(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each user's propensity ``score`` with the actual outcome."""
    scored = with_probability(model, features, "score")
    return scored.select("user_id", "past_purchases", "score", "bought")


def evaluate_ranking(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC (ties count half) and, to check calibration, expected and actual buyers.

    Scores are rounded into 10,000 bins, which bounds the row count of the running total.
    """
    score_bins = scored.groupBy(F.round("score", 4).alias("step")).agg(
        count_if("bought").cast("double").alias("buyers"),
        count_if(~col("bought")).alias("others"),
        F.sum("score").alias("expected"),
    )
    negatives_below = F.sum("others").over(Window.orderBy("step")) - col("others") / 2
    return score_bins.withColumn("pairs", col("buyers") * negatives_below).agg(
        try_divide(F.sum("pairs"), F.sum("buyers") * F.sum("others")).alias(
            "area_under_roc"
        ),
        F.sum("expected").alias("expected_buyers"),
        F.sum("buyers").alias("buyers"),
    )
