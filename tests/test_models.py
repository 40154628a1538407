"""Tests that models outperform their baselines on held-out data without target leakage."""

from datetime import timedelta
from math import lgamma

import numpy as np
import pytest
from pyspark.sql.functions import col

from footfall import Dataset, schema
from footfall.models import anomalies, forecast, propensity, risk, segments, smoothing
from footfall.operators.events import filter_time_range
from footfall.operators.frames import create_literal_df
from footfall.queries import predictions
from footfall.queries.errors import ERROR_RATES_SQL
from footfall.queries.predictions import FORECAST_CUTOFF, TRAINING_CUTOFF
from tests.rows import (
    NOON,
    noon_plus,
    to_multiset,
    make_event,
    create_df,
    to_sorted_tuples,
    read_rows,
    run_sql,
    make_session,
    uid,
    user,
)


def read_quality_metrics(spark, folder):
    return spark.read.json(str(folder / "quality")).first()


def area_under_roc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / n_pos / n_neg


def mean_log_likelihood(counts, alpha, beta):
    def log_beta(x, y):
        return lgamma(x) + lgamma(y) - lgamma(x + y)

    total = sum(
        n_users * log_beta(k + alpha, n - k + beta)
        for (n, k), n_users in counts.items()
    )
    return total / counts.total() - log_beta(alpha, beta)


def assert_best_prior(counts, alpha, beta):
    means = 1 / (1 + np.exp(-np.linspace(-8, 8, 161)))
    grid = (
        (mean * strength, (1 - mean) * strength)
        for mean in means
        for strength in np.logspace(-3, 6, 28)
    )
    max_log_likelihood = max(mean_log_likelihood(counts, *prior) for prior in grid)
    assert mean_log_likelihood(counts, alpha, beta) >= max_log_likelihood - 1e-4


def squared_distances(points, centroids):
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def best_k_means_cost(points, n_init=30):
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(n_init):
        centroids = rng.choice(unique_points, 5, replace=False)
        for _ in range(40):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = [
                points[labels == segment].mean(axis=0) for segment in np.unique(labels)
            ]
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_forecast_beats_constant_baseline(spark, large_dir, tmp_path):
    forecast_rows = to_sorted_tuples(
        predictions.hourly_traffic_forecast(spark, large_dir, str(tmp_path))
    )
    times = (row["occurred_at"] for row in read_rows(large_dir, "web_events"))
    offsets = np.array([(time - FORECAST_CUTOFF) // forecast.HOUR for time in times])
    hours, predicted, actual = map(np.array, zip(*forecast_rows))
    assert list(hours) == [FORECAST_CUTOFF + n * forecast.HOUR for n in range(168)]
    assert list(actual) == [(offsets == n).sum() for n in range(168)]
    baseline_mae = abs(actual - (offsets < 0).sum() / -offsets.min()).mean()
    metrics = read_quality_metrics(spark, tmp_path)
    assert metrics.constant_error == pytest.approx(baseline_mae)
    assert metrics.mean_absolute_error == pytest.approx(abs(actual - predicted).mean())
    assert metrics.mean_absolute_error <= 0.85 * baseline_mae


def test_forecast_ignores_holdout_week_events(spark):
    past = [make_event(1, time=noon_plus(days=-day)) for day in range(1, 15)]
    future = [make_event(n, time=noon_plus(hours=3)) for n in range(50)]
    expected = [(noon_plus(hours=n), float(n % 24 == 0)) for n in range(168)]
    for events in (past, past + future):
        assert (
            to_sorted_tuples(
                forecast.backtest(create_df(spark, events), NOON), "hour", "forecast"
            )
            == expected
        )


def test_prior_maximises_likelihood(spark, data_dir):
    result = predictions.smoothed_error_rates(spark, data_dir)
    columns = ("user_id", "total_events", "error_count")
    assert to_multiset(result, *columns) == to_multiset(
        run_sql(data_dir, ERROR_RATES_SQL)[1], *columns
    )
    ((alpha, beta),) = to_multiset(result, "prior_alpha", "prior_beta")
    assert_best_prior(to_multiset(result, "total_events", "error_count"), alpha, beta)
    for total, errors, rate in to_multiset(
        result, "total_events", "error_count", "smoothed_rate"
    ):
        assert rate == pytest.approx((errors + alpha) / (total + alpha + beta))


@pytest.mark.parametrize(
    "pairs",
    [
        [(5, 0), (900, 0)],
        [(5, 5), (1, 1)],
        [(9, 9), (9, 0), (40, 0)],
        [(10**6, 50_000), (10**9, 50_000_000), (2, 1)],
    ],
    ids=["no errors", "only errors", "all or nothing", "one rate"],
)
def test_prior_is_finite_for_extreme_counts(spark, pairs):
    counts = create_literal_df(spark, pairs, "total_events long, error_count long")
    prior = smoothing.fit_prior(counts)
    assert all(0 < value < np.inf for value in prior)
    assert_best_prior(to_multiset(counts), *prior)


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_error_risk_beats_base_rate(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    result = predictions.error_risk_model(spark, data_dir, str(tmp_path))
    stored = read_rows(data_dir, "web_events")
    events = [row | {"is_error": row["event_type"] == "error"} for row in stored]
    holdout = [row for row in events if row["occurred_at"] >= TRAINING_CUTOFF]
    assert to_multiset(result.drop("risk")) == to_multiset(
        holdout, "event_id", "occurred_at", "is_error"
    )
    base_rate = np.mean(
        [row["is_error"] for row in events if row["occurred_at"] < TRAINING_CUTOFF]
    )
    scored = result.toPandas()
    metrics = read_quality_metrics(spark, tmp_path)
    loss, baseline_loss = (
        -np.log(np.where(scored.is_error, p, 1 - p)).mean()
        for p in (scored.risk, base_rate)
    )
    assert (metrics.log_loss, metrics.base_loss) == pytest.approx((loss, baseline_loss))
    assert loss <= 0.95 * baseline_loss


def test_risk_features_do_not_leak_label_or_future_events(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    history = [make_event(1, "error", noon_plus(days=-2)), make_event(2, "click")]

    def compute_features(*events):
        events_df = create_df(spark, [*history, *events])
        features = risk.build_event_features(events_df, dataset.sessions, dataset.users)
        return to_sorted_tuples(
            features.where(col("event_id") == uid(3)), *risk.FEATURES
        )

    assert compute_features(
        make_event(3, "error"), make_event(4, "error")
    ) == compute_features(make_event(3, "signup"))


def test_propensity_ranks_better_than_past_purchases(spark, large_dir, tmp_path):
    result = predictions.purchase_propensity(spark, large_dir, str(tmp_path))
    _, expected = run_sql(
        large_dir,
        f"""SELECT u.user_id, count(*) FILTER (occurred_at < '{TRAINING_CUTOFF}') AS past,
            count(*) FILTER (occurred_at < '{TRAINING_CUTOFF + timedelta(21)}') > past AS bought
        FROM app_users u LEFT JOIN web_events e ON e.user_id = u.user_id AND event_type = 'purchase'
        WHERE created_at < '{TRAINING_CUTOFF}' GROUP BY u.user_id""",
    )
    assert to_multiset(result.drop("score")) == to_multiset(expected)
    users = result.toPandas()
    auc = area_under_roc(users.score, users.bought)
    assert auc > area_under_roc(users.past_purchases, users.bought)
    assert 0.5 < users.score.mean() / users.bought.mean() < 2
    assert read_quality_metrics(spark, tmp_path).area_under_roc == pytest.approx(
        auc, abs=1e-3
    )


def test_propensity_uses_only_events_before_cutoff(spark, sample_dir, tmp_path):
    dataset, scores = Dataset(spark, sample_dir), []
    for events in (
        dataset.packed_events,
        filter_time_range(dataset.packed_events, end=TRAINING_CUTOFF),
    ):
        path = str(tmp_path / f"model-{len(scores)}")
        model = propensity.fit_propensity(dataset.users, events, TRAINING_CUTOFF, path)
        features = propensity.build_user_features(
            dataset.users, events, TRAINING_CUTOFF
        )
        scores.append(
            to_multiset(
                propensity.score_propensity(model, features), "user_id", "score"
            )
        )
    assert scores[0] == scores[1]


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_segments_converge_with_near_optimal_cost(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    users = predictions.user_segments(spark, data_dir, str(tmp_path)).toPandas()
    points = users[segments.SHARE_COLUMNS].to_numpy()
    centroids = users.groupby("segment")[segments.SHARE_COLUMNS].mean()
    assert list(centroids.index) == list(range(5)) and points.sum(
        axis=1
    ) == pytest.approx(1)
    distances = squared_distances(points, centroids)
    assigned_distances = distances[np.arange(len(users)), users.segment]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.99
    assert assigned_distances.sum() <= 1.1 * best_k_means_cost(points)
    saved_centroids = to_sorted_tuples(spark.read.parquet(str(tmp_path / "centres")))
    assert np.array(saved_centroids)[:, 1:] == pytest.approx(
        centroids.to_numpy(), abs=0.01
    )


def test_segment_count_is_limited_by_distinct_feature_vectors(spark):
    events = [
        make_event(1, "click", user=1),
        make_event(2, "click", user=2),
        make_event(3, "error", user=3),
    ]
    shares = segments.compute_event_type_shares(
        create_df(spark, [*events, make_event(4, "scroll", user=4)])
    )
    assigned = segments.assign_segments(shares, segments.fit_centroids(shares))
    assert to_sorted_tuples(assigned, "user_id", "segment") == [
        (uid(1), 1),
        (uid(2), 1),
        (uid(3), 0),
    ]


def test_injected_anomalies_are_detected_with_correct_signal(spark):
    def make_events(n, event_type="page_view", count=6, gap_seconds=90, **properties):
        times = (noon_plus(seconds=step * gap_seconds) for step in range(count))
        return [
            make_event(n, event_type, time, n, **{"url": f"/{n % 3}", **properties})
            for time in times
        ]

    events = [row for n in range(100) for row in make_events(n)]
    events += [
        row
        for n in range(100)
        for row in make_events(n, "purchase", 1, amount=10.0 + n)
    ]
    events += (
        make_events(0, count=50, gap_seconds=1)
        + make_events(2, "error", 30)
        + make_events(3, "purchase", amount=9e4)
    )
    events += [
        make_event(1, time=noon_plus(hours=n), session=1, url=f"/admin/{n}")
        for n in range(1, 30)
    ]
    sessions = create_df(
        spark, [make_session(n, owner=n) for n in range(100)], schema.SESSIONS
    )
    users = create_df(spark, map(user, range(100)), schema.USERS)
    features = anomalies.build_behaviour_features(
        create_df(spark, events), sessions, users
    )
    scored = anomalies.score_users(features, anomalies.fit_baseline(features))
    detected = to_sorted_tuples(scored.where("is_anomalous"), "user_id", "main_signal")
    assert detected == [(uid(n), signal) for n, signal in enumerate(anomalies.SIGNALS)]


def test_few_users_are_flagged_as_anomalous(spark, sample_dir):
    users = predictions.anomalous_users(spark, sample_dir).toPandas()
    assert len(users) == len(run_sql(sample_dir, ERROR_RATES_SQL)[1])
    assert users.score.is_monotonic_decreasing and 0 < users.is_anomalous.mean() < 0.05


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query",
    [
        predictions.hourly_traffic_forecast,
        predictions.smoothed_error_rates,
        predictions.error_risk_model,
        predictions.purchase_propensity,
        predictions.user_segments,
        predictions.anomalous_users,
    ],
)
def test_model_outputs_are_finite_on_edge_case_data(spark, request, query, folder):
    result = query(spark, request.getfixturevalue(folder)).toPandas()
    assert np.isfinite(result.select_dtypes("number").to_numpy(float)).all()
    assert len(result) > 0 or folder == "empty_dir"


def test_all_session_owners_of_watched_events_are_ranked(spark, sample_dir):
    user_by_session = {
        row["session_id"]: row["user_id"]
        for row in read_rows(sample_dir, "app_sessions")
    }
    watched_users = {
        user_by_session.get(row["session_id"])
        for row in read_rows(sample_dir, "watch_events")
    }
    ranked = predictions.anomalous_watched_users(spark, sample_dir).collect()
    assert sorted(row.user_id for row in ranked) == sorted(watched_users - {None})
    assert ranked[0].score > 2 * ranked[len(ranked) // 2].score
