"""Forecast hourly traffic as its recent level multiplied by daily and weekly seasonal factors."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    hour,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from footfall.functions.times import truncate_to_hour, instant
from footfall.operators.events import filter_time_range
from footfall.operators.frames import union_by_name

HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)

# Weight of the hour-of-week factor when blended with the product of the hour and weekday factors.
# The product is less noisy but cannot distinguish weekday evenings from weekend evenings.
_OWN_WEIGHT = 0.3


def build_hourly_series(
    events: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Return the zero-filled hourly ``total`` from ``start`` (or the first event) to ``end``."""
    counts = (
        filter_time_range(events, start, end)
        .groupBy(truncate_to_hour().alias("hour"))
        .count()
    )
    first_hour = F.min("hour") if start is None else instant(start)
    hours = sequence(first_hour, instant(end - timedelta.resolution), lit(HOUR))
    calendar = counts.agg(hours.alias("hours")).select(explode("hours").alias("hour"))
    total = zeroifnull(F.sum("count")).alias("total")
    return union_by_name([counts, calendar]).groupBy("hour").agg(total)


def fit_seasonal_model(
    events: DataFrame, cutoff: datetime, level_window: timedelta = 4 * WEEK
) -> DataFrame:
    """Fit a ``forecast`` for each ``weekday`` and ``hour_of_day`` on events before the cutoff.

    ``constant`` is the baseline forecast, the mean of all hours. Windows cover at most 168 rows.
    """
    future_hours = sequence(instant(cutoff), instant(cutoff + WEEK - HOUR), lit(HOUR))
    week_calendar = events.sparkSession.range(1).select(
        explode(future_hours).alias("hour")
    )
    recent_total = when(col("hour") >= instant(cutoff - level_window), col("total"))
    hour_of_week_totals = (
        union_by_name([build_hourly_series(events, None, cutoff), week_calendar])
        .groupBy(*_seasonal_keys())
        .agg(
            F.sum("total").alias("events"),
            count("total").alias("hours"),
            F.sum(recent_total).alias("recent_events"),
            count(recent_total).alias("recent_hours"),
        )
    )

    def hourly_mean(*keys: str, prefix: str = "") -> Column:
        window = Window.partitionBy(*keys)
        return try_divide(
            *(F.sum(prefix + name).over(window) for name in ("events", "hours"))
        )

    def seasonal_factor(*keys: str) -> Column:
        return coalesce(try_divide(hourly_mean(*keys), hourly_mean()), lit(1.0))

    marginal_factor = seasonal_factor("weekday") * seasonal_factor("hour_of_day")
    joint_factor = when(
        col("hours") > 0, seasonal_factor("weekday", "hour_of_day")
    ).otherwise(marginal_factor)
    seasonality = joint_factor * _OWN_WEIGHT + marginal_factor * (1 - _OWN_WEIGHT)
    return hour_of_week_totals.select(
        "weekday",
        "hour_of_day",
        zeroifnull(hourly_mean(prefix="recent_") * seasonality).alias("forecast"),
        zeroifnull(hourly_mean()).alias("constant"),
    )


def backtest(
    events: DataFrame, cutoff: datetime, horizon: timedelta = WEEK
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` counts after a cutoff, which must be on the hour."""
    return (
        build_hourly_series(events, cutoff, cutoff + horizon)
        .select("hour", *_seasonal_keys(), col("total").alias("actual"))
        .join(fit_seasonal_model(events, cutoff), ["weekday", "hour_of_day"])
        .select("hour", "forecast", "actual", "constant")
    )


def compute_mae(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of a backtest and of the constant baseline."""
    return forecasts.agg(
        avg(F.abs(col("forecast") - col("actual"))).alias("mean_absolute_error"),
        avg(F.abs(col("constant") - col("actual"))).alias("constant_error"),
    )


def _seasonal_keys() -> list[Column]:
    return [weekday("hour").alias("weekday"), hour("hour").alias("hour_of_day")]
