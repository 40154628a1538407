"""Skew-resistant running aggregates over the preceding or following events of a session.

A window over ``session_id`` would sort all events of a crawler's session in a single task. Instead,
each session is split into time slices, and events are shuffled once, by slice. One window runs
within each slice. A second runs over one summary row per slice to carry over the aggregates of
preceding slices. A slice too large for one task is split further, within one timestamp if needed.
"""

import json
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.functions.times import to_micros
from footfall.operators.frames import prepare_shuffle_reuse

SLICE_WIDTH = timedelta(minutes=10)

# Events sampled per task. A slice with at least this many samples is split at each of them.
_SPLIT_POINTS_PER_TASK = 4

# Functions that merge two partial results of each aggregate. A null means no events.
_MERGE_FUNCTIONS = {
    F.min: least,
    F.max: greatest,
    F.sum: lambda a, b: coalesce(a + b, a, b),
}


@dataclass(frozen=True)
class Running:
    """An aggregate (``F.sum``, ``F.min`` or ``F.max``) of a value over other events of a session.

    ``ties`` controls how events with the same timestamp are handled: ordered ``by_id``, all
    ``counted`` (including the current event) or all ``ignored``.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column
    ties: Literal["by_id", "counted", "ignored"] = "by_id"


def event_order_struct(*values: Column | str) -> Column:
    """Wrap ``values`` in a struct that sorts in event order, for ``F.min`` and ``F.max``."""
    return struct("occurred_at", "event_id", *values)


def look_back(
    events: DataFrame, width: timedelta = SLICE_WIDTH, **measures: Running
) -> DataFrame:
    """Add each measure over the session's preceding events, or null if there are none."""
    return _accumulate(events, 1, width, measures)


def look_ahead(
    events: DataFrame, width: timedelta = SLICE_WIDTH, **measures: Running
) -> DataFrame:
    """Add each measure over the session's following events, or null if there are none."""
    return _accumulate(events, -1, width, measures)


def _accumulate(
    events: DataFrame, direction: int, width: timedelta, measures: dict[str, Running]
) -> DataFrame:
    keys = ["session_id", "_slice", "_piece"]
    start = Window.unboundedPreceding
    # The join below would otherwise add this filter to only one branch, preventing shuffle reuse.
    events = events.filter(col("session_id").isNotNull())
    with_sort_key = events.withColumn("_clock", direction * unix_micros("occurred_at"))
    partitioned = prepare_shuffle_reuse(
        _assign_slices(with_sort_key, width).repartition(*keys), *keys
    )

    session_window = Window.partitionBy("session_id")
    slice_window = Window.partitionBy(*keys)
    tiebreaker = asc("event_id") if direction > 0 else desc("event_id")
    is_subslice = col("_piece") > 0

    def aggregate_across_slices(name: str, measure: Running) -> Column:
        agg_expr = measure.aggregate(name)
        by_time = session_window.orderBy("_slice")
        if measure.ties == "by_id":
            by_subslice = session_window.orderBy("_slice", direction * col("_piece"))
            return agg_expr.over(by_subslice.rowsBetween(start, -1))
        preceding = agg_expr.over(by_time.rangeBetween(start, -1))
        if measure.ties == "ignored":
            return preceding
        return when(
            is_subslice, agg_expr.over(by_time.rangeBetween(start, 0))
        ).otherwise(preceding)

    def aggregate_within_slice(measure: Running) -> Column:
        agg_expr = measure.aggregate(measure.value)
        by_time = slice_window.orderBy("_clock")
        if measure.ties == "by_id":
            return agg_expr.over(
                slice_window.orderBy("_clock", tiebreaker).rowsBetween(start, -1)
            )
        if measure.ties == "ignored":
            return agg_expr.over(by_time.rangeBetween(start, -1))
        return when(~is_subslice, agg_expr.over(by_time.rangeBetween(start, 0)))

    carryover_measures = {
        f"_carried_{name}": measure for name, measure in measures.items()
    }
    carryovers = (
        partitioned.groupBy(*keys)
        .agg(
            *(
                m.aggregate(m.value).alias(name)
                for name, m in carryover_measures.items()
            )
        )
        .withColumns(
            {
                name: aggregate_across_slices(name, m)
                for name, m in carryover_measures.items()
            }
        )
        .dropna(how="all", subset=list(carryover_measures))
    )
    merged_columns = {
        name: _MERGE_FUNCTIONS[m.aggregate](col(name), col(f"_carried_{name}"))
        for name, m in measures.items()
    }
    return (
        partitioned.withColumns(
            {name: aggregate_within_slice(m) for name, m in measures.items()}
        )
        .join(carryovers, keys, "left")
        .withColumns(merged_columns)
        .drop("_clock", "_slice", "_piece", *carryover_measures)
    )


def _assign_slices(events: DataFrame, width: timedelta) -> DataFrame:
    """Add ``_slice`` (the slice's starting ``_clock``) and ``_piece`` (the subslice index).

    A timestamp with a split point forms its own slice. Only such slices have a ``_piece`` above 0.
    """
    event_time = col("_clock")
    sort_cols = ("session_id", "_clock", "event_id")
    split_points = _find_split_points(events.select(*sort_cols).dropna(), width)
    split_schema = "array<struct<session_id: string, _clock: long, event_id: string>>"
    split_array = from_json(
        lit(json.dumps([dict(zip(sort_cols, point)) for point in split_points])),
        split_schema,
    )

    # Binary search for the number of split points at or before each event.
    rank = col("_rank")
    events = events.withColumn("_rank", lit(0))
    for step in (1 << bit for bit in reversed(range(len(split_points).bit_length()))):
        at_or_after_split = get(split_array, rank + step - 1) <= struct(*sort_cols)
        events = events.withColumn(
            "_rank", rank + when(at_or_after_split, step).otherwise(0)
        )
    prev_split_time, next_split_time = (
        when(point["session_id"] == col("session_id"), point["_clock"])
        for point in (get(split_array, rank - 1), get(split_array, rank))
    )
    is_split_time = event_time.eqNullSafe(prev_split_time) | event_time.eqNullSafe(
        next_split_time
    )
    slice_start = greatest(
        event_time - pmod(event_time, lit(to_micros(width))), prev_split_time + 1
    )
    slice_start = when(is_split_time, event_time).otherwise(slice_start)
    subslice = when(is_split_time, rank + 1).otherwise(0)
    return events.withColumns(
        {"_slice": zeroifnull(slice_start), "_piece": subslice}
    ).drop("_rank")


def _find_split_points(event_keys: DataFrame, width: timedelta) -> list[tuple]:
    """Return sorted event keys at which to split oversized slices, at most a few per task."""
    num_partitions = int(
        event_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_interval = (
        event_keys.count() // (num_partitions * _SPLIT_POINTS_PER_TASK) + 1
    )
    sample = (
        event_keys.filter(xxhash64(*event_keys.columns) % sample_interval == 0)
        .distinct()
        .collect()
    )
    slice_keys = [
        (session_id, event_time // to_micros(width))
        for session_id, event_time, _ in sample
    ]
    sample_counts = Counter(slice_keys)
    return sorted(
        tuple(point)
        for point, slice_key in zip(sample, slice_keys)
        if sample_counts[slice_key] >= _SPLIT_POINTS_PER_TASK
    )
