"""Active user, retention, conversion and revenue metrics, based on each event's own ``user_id``."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from footfall.functions.numbers import percentage, integer_divide
from footfall.functions.times import (
    truncate_to_day,
    to_micros,
    micros_between,
    truncate_to_month,
    truncate_to_week,
)
from footfall.operators.events import select_events_of_type, is_type
from footfall.operators.frames import (
    skew_join,
    prepare_shuffle_reuse,
    union_by_name,
    with_group_total,
)
from footfall.operators.sequences import event_order_struct
from footfall.schema import DEFAULT_CURRENCY, DEFAULT_SIGNUP_METHOD


def count_active_users(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Return the exact active user count in each trailing window, for every calendar day.

    Each active day represents its user until their next active day. Aggregating active days by
    that gap gives a small table, which avoids exploding each user into 30 overlapping windows.
    """
    max_days = max(window_days)
    user_window = Window.partitionBy("user_id").orderBy("day")
    gap = least(datediff(lead("day").over(user_window), "day"), lit(max_days))
    gap_counts = prepare_shuffle_reuse(
        events.select("user_id", truncate_to_day().alias("day"))
        .distinct()
        .select(
            "day",
            gap.alias("gap"),
            lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "gap", "is_first")
        .count()
    )
    covered_days = gap_counts.withColumn(
        "age", explode(sequence(lit(0), col("gap") - 1))
    )
    calendar = gap_counts.agg(
        sequence(F.min("day"), F.max("day")).alias("days")
    ).select(explode("days").alias("day"), lit(True).alias("in_calendar"))

    age = col("age")
    conditions = {f"active_{days}d": age < days for days in window_days}
    conditions["first_time_users"] = (age == 0) & col("is_first")
    count_aggs = (
        F.sum(when(c, col("count")).otherwise(0)).alias(n)
        for n, c in conditions.items()
    )
    return (
        union_by_name([covered_days.withColumn("day", date_add("day", age)), calendar])
        .groupBy("day")
        .agg(*count_aggs, bool_or("in_calendar").alias("in_calendar"))
        .filter("in_calendar")
        .drop("in_calendar")
    )


def compute_retention_cohorts(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users created in the same week."""
    user_cohorts = users.select(
        "user_id", truncate_to_week("created_at").alias("cohort_week")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        count("*").alias("cohort_users")
    )
    week_offset = integer_divide(datediff("week", "cohort_week"), 7).cast("int")
    return (
        events.select("user_id", truncate_to_week().alias("week"))
        .distinct()
        .join(user_cohorts, "user_id")
        .filter(col("week") >= col("cohort_week"))
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .select("cohort_week", "week_offset", "cohort_users", "active_users")
        .withColumn("retention_pct", percentage("active_users", "cohort_users"))
    )


def compute_signup_conversion(
    events: DataFrame, conversion_window: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Compute purchase conversion within ``conversion_window``, by first signup month and method."""
    method = coalesce("properties.method", lit(DEFAULT_SIGNUP_METHOD)).alias("method")
    signups = prepare_shuffle_reuse(
        events.filter(is_type("signup"))
        .groupBy("user_id")
        .agg(F.min(event_order_struct(method)).alias("signup"))
    )
    purchases = events.filter(is_type("purchase")).select("user_id", "occurred_at")
    elapsed_micros = micros_between("signup.occurred_at", "occurred_at")
    conversions = (
        skew_join(purchases, signups, ["user_id"])
        .filter((elapsed_micros >= 0) & (elapsed_micros < to_micros(conversion_window)))
        .groupBy("user_id")
        .agg((F.min(elapsed_micros) / to_micros(timedelta(hours=1))).alias("hours"))
    )
    month = truncate_to_month("signup.occurred_at").alias("signup_month")
    return (
        signups.join(conversions, "user_id", "left")
        .groupBy(month, col("signup.method").alias("method"))
        .agg(
            count("*").alias("signups"),
            count("hours").alias("buyers"),
            percentage(count("hours"), count("*")).alias("conversion_pct"),
            avg("hours").alias("mean_hours_to_buy"),
        )
    )


def compute_product_revenue(events: DataFrame) -> DataFrame:
    """Compute each product's revenue and revenue share per month and currency."""
    purchases = select_events_of_type(
        events,
        "purchase",
        product_id=col("properties.product_id"),
        amount=col("properties.amount"),
        currency=coalesce("properties.currency", lit(DEFAULT_CURRENCY)),
    )
    product_revenue = purchases.groupBy(
        truncate_to_month().alias("event_month"), "currency", "product_id"
    ).agg(
        count("*").alias("purchases"),
        count_distinct("user_id").alias("buyers"),
        F.sum("amount").alias("revenue"),
    )
    with_totals = with_group_total(
        product_revenue, ["event_month", "currency"], "revenue", "market"
    )
    return with_totals.withColumn("revenue_share", col("revenue") / col("market")).drop(
        "market"
    )
