"""Tests that sketches and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from math import sqrt

import pytest
from pyspark.sql.functions import col

from footfall import Dataset
from footfall.operators.events import sample_sessions
from footfall.queries import estimates
from footfall.queries import shared_sql as sql
from tests.rows import to_multiset, to_sorted_tuples, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""WITH {sql.EVENTS_CTE}
        SELECT grain, coalesce(start, min(occurred_at))::DATE AS first_day, count(*) AS events,
            count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
        FROM (SELECT *, date_trunc(nullif(grain, 'all'), occurred_at) AS start
            FROM logged, unnest(['day', 'week', 'month', 'all']) grains(grain))
        GROUP BY grain, start""",
    )
    rows = to_sorted_tuples(estimates.approx_active_users(spark, data_dir))
    for row, expected in zip(rows, to_sorted_tuples(exact), strict=True):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.03, abs=1)


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""WITH {sql.FLAT_EVENTS_CTE}
        SELECT platform, date_trunc('week', occurred_at)::DATE AS week,
            list(duration_ms ORDER BY duration_ms) AS durations
        FROM flat JOIN app_sessions s USING (session_id) JOIN app_users u ON u.user_id = s.user_id
        WHERE event_type = 'page_view' AND duration_ms IS NOT NULL GROUP BY ALL ORDER BY 1, 2""",
    )
    rows = to_sorted_tuples(estimates.approx_duration_percentiles(spark, data_dir))
    for (platform, week, count, *values), group in zip(rows, exact, strict=True):
        durations = group["durations"]
        assert (platform, week, count) == (
            group["platform"],
            group["week"],
            len(durations),
        )
        for quantile, value in zip((0.5, 0.95, 0.99), values):
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitters_include_frequent_items_and_exclude_rare_items(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""WITH {sql.FLAT_EVENTS_CTE}, items(dimension, item) AS (
            SELECT 'user', user_id FROM flat UNION ALL SELECT 'session', session_id FROM flat
            UNION ALL SELECT 'page', {sql.page("url")} FROM flat WHERE event_type = 'page_view')
        SELECT *, count(*) AS n, sum(n) OVER (PARTITION BY dimension) AS total
        FROM items WHERE item IS NOT NULL GROUP BY dimension, item""",
    )
    reported = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(estimates.approx_heavy_hitters(spark, data_dir))
    }
    for dimension, item, count, total in to_sorted_tuples(exact):
        if (dimension, item) in reported:
            estimate, reported_total = reported.pop((dimension, item))
            assert reported_total == total and count >= total / 200
            assert abs(estimate - count) <= total / 1000
        else:
            assert count < total / 100
    assert reported == {}


def test_session_samples_match_rate_and_are_nested(spark, large_dir):
    events = Dataset(spark, large_dir).packed_events
    population = to_multiset(events, "session_id")
    sample = to_multiset(sample_sessions(events, 0.1), "session_id")
    assert abs(len(sample) - len(population) / 10) <= sqrt(len(population))
    assert sample.items() <= population.items()
    assert (
        to_multiset(sample_sessions(events, 0.02), "session_id").items()
        < sample.items()
    )
    shifted_events = events.repartition(3).withColumn(
        "occurred_at", col("occurred_at") + timedelta(9)
    )
    assert to_multiset(sample_sessions(shifted_events, 0.1), "session_id") == sample
    assert to_multiset(sample_sessions(events, 0.1, seed=1), "session_id") != sample
    assert [sample_sessions(events, rate).count() for rate in (0, 1)] == [
        0,
        population.total(),
    ]
