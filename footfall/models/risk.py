"""Predict the probability that an event is an error from its client and prior session history."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, log, when

from footfall.functions.text import UNKNOWN, extract_client
from footfall.functions.times import micros_between
from footfall.models.training import fit_logistic, with_probability
from footfall.operators.events import is_type
from footfall.operators.sequences import Running, look_back, event_order_struct

FEATURES = (
    "platform",
    "client",
    "previous_type",
    "pause",
    "since_error",
    "error_share",
)


def build_event_features(
    events: DataFrame, sessions: DataFrame, users: DataFrame
) -> DataFrame:
    """Build each event's features and ``is_error`` label.

    The features use nothing from the event itself except its timestamp. All of them are coarse
    categories, so the training set aggregates into a few weighted rows.
    """
    history = look_back(
        events.select("session_id", "occurred_at", "event_id", "event_type"),
        previous=Running(F.max, event_order_struct("event_type")),
        last_error_at=Running(F.max, when(is_type("error"), col("occurred_at"))),
        events_before=Running(F.sum, lit(1)),
        errors_before=Running(F.sum, is_type("error").cast("int")),
    )
    clients = sessions.join(users, "user_id", "left").select(
        "session_id", "platform", extract_client("user_agent").alias("client")
    )
    events_per_error = (col("events_before") + 10) / (col("errors_before") + 0.5)
    features = history.join(clients, "session_id", "left").select(
        "event_id",
        "occurred_at",
        is_type("error").alias("is_error"),
        "platform",
        "client",
        col("previous.event_type").alias("previous_type"),
        _log_bucket(
            micros_between("previous.occurred_at", "occurred_at") / 1e6, 8
        ).alias("pause"),
        _log_bucket(micros_between("last_error_at", "occurred_at") / 1e6, 8).alias(
            "since_error"
        ),
        _log_bucket(events_per_error, 1.5).alias("error_share"),
    )
    return features.fillna(UNKNOWN, list(FEATURES))


def fit_risk(features: DataFrame, path: str) -> PipelineModel:
    """Fit and save a logistic regression. Feature hashing bounds its size at any client count."""
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=2**12
    )
    examples = features.select(*FEATURES, col("is_error").alias("label"))
    return fit_logistic(examples, hasher, path)


def score_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each event's predicted ``risk`` with the actual outcome."""
    scored = with_probability(model, features, "risk")
    return scored.select("event_id", "occurred_at", "risk", "is_error")


def compute_log_losses(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the mean log loss of the scores and of always predicting the training error rate."""
    base_rate = training.agg(avg(col("is_error").cast("double"))).scalar()

    def log_loss(prob_col: str) -> Column:
        return -avg(
            log(when(col("is_error"), col(prob_col)).otherwise(1 - col(prob_col)))
        )

    return scored.withColumn("share", base_rate).agg(
        count("*").alias("events"),
        log_loss("risk").alias("log_loss"),
        log_loss("share").alias("base_loss"),
    )


def _log_bucket(value: Column, base: float) -> Column:
    return floor(log(float(base), value + 1)).cast("string")
