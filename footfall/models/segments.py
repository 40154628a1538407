"""Cluster users by their event type shares into segments such as browsers, buyers and crawlers.

k-means needs many restarts to find a good clustering, and each restart needs many iterations. The
restarts therefore run on a histogram of the shares, whose size is independent of the user count,
and only the best result is refined over all users.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, count, floor, lit, struct

from footfall.operators.events import is_type
from footfall.operators.frames import create_literal_df
from footfall.schema import EVENT_TYPES

SHARE_COLUMNS = [f"{name}_share" for name in EVENT_TYPES]

# Shares sum to 1, so 16 bins per share give fewer than 20,000 histogram cells.
_HISTOGRAM_STEPS = 16

# Round means to this many decimals so that they do not depend on the summation order across tasks.
_ROUND_DIGITS = 9


def compute_event_type_shares(events: DataFrame) -> DataFrame:
    """Compute each user's ``event_count`` and the share of each event type."""
    share_aggs = (
        avg(is_type(name).cast("int")).alias(f"{name}_share") for name in EVENT_TYPES
    )
    known_events = events.filter(is_type(*EVENT_TYPES))
    return known_events.groupBy("user_id").agg(
        count("*").alias("event_count"), *share_aggs
    )


def fit_centroids(
    shares: DataFrame,
    k: int = 5,
    num_restarts: int = 20,
    seed: int = 0,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Fit k-means and return one row per ``segment`` with its mean shares.

    The fit converges once every centroid moves by less than ``tolerance``. There are fewer than
    ``k`` segments only if there are fewer distinct share vectors. ``shares`` is scanned on every
    iteration, so it should be a materialised table.
    """
    histogram = _compute_group_means(
        shares, *(floor(col(name) * _HISTOGRAM_STEPS) for name in SHARE_COLUMNS)
    )
    centroids = np.empty((0, len(SHARE_COLUMNS)))
    if len(histogram):
        rng = np.random.default_rng(seed)
        runs = (
            _run_weighted_kmeans(histogram[:, :-1], histogram[:, -1], k, rng)
            for _ in range(num_restarts)
        )
        _, centroids = min(runs, key=lambda cost_and_centroids: cost_and_centroids[0])
        centroids = _refine_centroids(shares, centroids, k, tolerance)
    schema = "segment int, " + ", ".join(f"{name} double" for name in SHARE_COLUMNS)
    rows = [
        (segment, *centroid)
        for segment, centroid in enumerate(sorted(centroids.tolist()))
    ]
    return create_literal_df(shares.sparkSession, rows, schema)


def assign_segments(shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each user's nearest ``segment``. The few centroids are inlined as literals."""
    centroid_rows = sorted(centroids.select("segment", *SHARE_COLUMNS).collect())
    return shares.withColumn(
        "segment", _nearest_centroid([row[1:] for row in centroid_rows]).segment
    )


def _refine_centroids(
    shares: DataFrame, centroids: np.ndarray, k: int, tolerance: float
) -> np.ndarray:
    """Run Lloyd's algorithm over all users, reseeding an empty cluster at the farthest user."""
    while True:
        updated = _compute_group_means(
            shares, _nearest_centroid(centroids.tolist()).segment
        )[:, :-1]
        if len(updated) < k:
            distance = _nearest_centroid(updated.tolist()).distance
            candidates = shares.filter(
                distance > 10.0 ** (2 - 2 * _ROUND_DIGITS)
            ).select(*SHARE_COLUMNS)
            updated = np.array(
                [*updated, *candidates.orderBy(distance.desc(), *SHARE_COLUMNS).take(1)]
            )
        if (
            updated.shape == centroids.shape
            and np.abs(updated - centroids).max() < tolerance
        ):
            return centroids
        centroids = updated


def _nearest_centroid(centroids: list) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``segment``)."""
    if not centroids:
        return lit(None).cast("struct<distance: double, segment: int>")
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance = sum(
            (col(name) - share) ** 2 for name, share in zip(SHARE_COLUMNS, centroid)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(segment).alias("segment"))
        )
    return array_min(array(*candidates))


def _compute_group_means(shares: DataFrame, *keys: Column) -> np.ndarray:
    """Collect each group's mean shares and size, sorted by key. The group count must be bounded."""
    means = array(
        *(F.round(avg(name), _ROUND_DIGITS) for name in SHARE_COLUMNS), count("*")
    )
    return np.array(
        [row[-1] for row in sorted(shares.groupBy(*keys).agg(means).collect())]
    )


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the histogram and return the cost and centroids."""

    def squared_distances(centroids: list) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids, sampling_weights = [], weights
    while len(centroids) < k and sampling_weights.any():
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    cost = np.inf
    while (
        new_cost := weights @ (distances := squared_distances(centroids)).min(axis=1)
    ) < cost:
        cost, labels = new_cost, distances.argmin(axis=1)
        centroids = [
            np.average(points, 0, weights * (labels == label))
            for label in np.unique(labels)
        ]
    return cost, np.array(centroids)
