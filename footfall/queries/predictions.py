"""Model training and scoring queries. Each saves its fitted model and holdout metrics, if any.

Artifacts are written under ``out_dir``, which must be new, or to scratch space if unset.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from footfall.models import anomalies, forecast, propensity, risk, segments, smoothing
from footfall.models.training import report_metrics
from footfall.operators.errors import compute_error_rates
from footfall.operators.events import filter_time_range
from footfall.queries.setting import utc
from footfall.sources.dataset import Dataset
from footfall.sources.scratch import Scratch

# Models are trained on events before these cutoffs and evaluated on later events.
FORECAST_CUTOFF = utc(2026, 4, 13)
TRAINING_CUTOFF = utc(2026, 4, 1)


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast a week of hourly traffic from historical seasonality and return it with actuals."""
    scratch, out_dir = _resolve_output_dirs(spark, out_dir)
    predictions = scratch.save(
        forecast.backtest(Dataset(spark, data_dir).packed_events, FORECAST_CUTOFF)
    )
    report_metrics(forecast.compute_mae(predictions), f"{out_dir}/quality")
    return predictions.select("hour", "forecast", "actual")


def smoothed_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each user's error rate toward the prior, more strongly for users with few events."""
    data = Dataset(spark, data_dir)
    counts = compute_error_rates(
        data.packed_events, data.sessions, data.users, by=("user_id",)
    )
    return smoothing.smooth_rates(Scratch(spark).save(counts.drop("error_rate_pct")))


def error_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the error risk model and score the events from the training cutoff onward."""
    data = Dataset(spark, data_dir)
    scratch, out_dir = _resolve_output_dirs(spark, out_dir)
    features = scratch.save(
        risk.build_event_features(data.packed_events, data.sessions, data.users)
    )
    training = filter_time_range(features, end=TRAINING_CUTOFF)
    model = risk.fit_risk(training, f"{out_dir}/model")
    scored = risk.score_risk(model, filter_time_range(features, start=TRAINING_CUTOFF))
    report_metrics(risk.compute_log_losses(scored, training), f"{out_dir}/quality")
    return scored


def purchase_propensity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each user's purchase probability and outcome for the three weeks after the cutoff."""
    data = Dataset(spark, data_dir)
    scratch, out_dir = _resolve_output_dirs(spark, out_dir)
    users, events = data.users, data.packed_events
    model = propensity.fit_propensity(
        users, events, TRAINING_CUTOFF, f"{out_dir}/model"
    )
    features = propensity.build_user_features(users, events, TRAINING_CUTOFF)
    scored = scratch.save(propensity.score_propensity(model, features))
    report_metrics(propensity.evaluate_ranking(scored), f"{out_dir}/quality")
    return scored


def user_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster users into five segments by their event type distribution."""
    scratch, out_dir = _resolve_output_dirs(spark, out_dir)
    shares = scratch.save(
        segments.compute_event_type_shares(Dataset(spark, data_dir).packed_events)
    )
    centroids = segments.fit_centroids(shares)
    centroids.write.parquet(f"{out_dir}/centres")
    return segments.assign_segments(shares, centroids)


def anomalous_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all users with events by anomaly score (event rate, navigation, errors and spend)."""
    data = Dataset(spark, data_dir)
    return _rank_by_anomaly_score(data, data.events, out_dir)


def anomalous_watched_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank users by anomaly score from the second collector, which has activity the store lacks."""
    data = Dataset(spark, data_dir)
    return _rank_by_anomaly_score(data, data.watched_events, out_dir)


def _rank_by_anomaly_score(
    data: Dataset, events: DataFrame, out_dir: str | None
) -> DataFrame:
    spark = data.spark
    scratch, out_dir = _resolve_output_dirs(spark, out_dir)
    features = scratch.save(
        anomalies.build_behaviour_features(events, data.sessions, data.users)
    )
    anomalies.fit_baseline(features).write.parquet(f"{out_dir}/normal")
    scored = anomalies.score_users(features, spark.read.parquet(f"{out_dir}/normal"))
    return scored.orderBy(desc("score"), "user_id")


def _resolve_output_dirs(
    spark: SparkSession, out_dir: str | None
) -> tuple[Scratch, str]:
    scratch = Scratch(spark)
    return scratch, out_dir or scratch / "output"
