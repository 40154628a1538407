"""Session-level analytics: summaries, purchase funnel, attribution and page transitions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from footfall.functions.numbers import percentage
from footfall.functions.text import strip_query_and_fragment
from footfall.functions.times import to_micros, micros_between
from footfall.operators.events import is_type, get_page_views, join_session_owner
from footfall.operators.frames import (
    with_columns_no_inline,
    skew_join,
    prepare_shuffle_reuse,
    union_by_name,
    with_group_total,
)
from footfall.operators.sequences import (
    Running,
    look_ahead,
    look_back,
    event_order_struct,
)

# Sentinel path steps. They cannot collide with real pages, which never contain "#".
START, END, PURCHASE = "#start", "#end", "#purchase"

_EVENT_ORDER_COLUMNS = ["session_id", "occurred_at", "event_id"]


def summarize_sessions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return event counts, time span, and entry and exit pages for each session.

    Sessions without events are included. ``guest_events`` counts events whose user differs from
    the session's user, and ``early_events`` counts events that precede the session start.
    """
    page = when(is_type("page_view"), strip_query_and_fragment("properties.url"))
    session_events = with_columns_no_inline(events, page=page).select(
        *_EVENT_ORDER_COLUMNS, "event_type", "page", col("user_id").alias("actor")
    )
    counts = {
        "event_count": F.count("*"),
        "view_count": count_if(is_type("page_view")),
        "click_count": count_if(is_type("click")),
        "purchase_count": count_if(is_type("purchase")),
        "error_count": count_if(is_type("error")),
        "guest_events": count_if(col("actor") != col("user_id")),
        "early_events": count_if(col("occurred_at") < col("started_at")),
    }
    view = when(col("page").isNotNull(), event_order_struct("page"))
    # Spark can split a skewed session in an inner join, but not on an outer join's nullable side.
    activity = (
        session_events.join(sessions, "session_id")
        .groupBy("session_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
            F.min(view).page.alias("entry_page"),
            F.max(view).page.alias("exit_page"),
        )
    )
    all_sessions = sessions.select("session_id", "user_id")
    return all_sessions.join(activity, "session_id", "left").fillna(0, list(counts))


def compute_purchase_funnel(
    events: DataFrame, sessions: DataFrame, users: DataFrame
) -> DataFrame:
    """Count sessions per platform that viewed, clicked and purchased, strictly in that order.

    A session converts if a click falls between its first view and its last purchase, so two
    aggregations are enough and its events never need sorting.
    """

    def timestamp_if_type(event_type: str) -> Column:
        return when(is_type(event_type), col("occurred_at"))

    first_view = F.min(timestamp_if_type("page_view")).alias("first_view")
    last_purchase = F.max(timestamp_if_type("purchase")).alias("last_purchase")
    session_bounds = prepare_shuffle_reuse(
        events.groupBy("session_id").agg(first_view, last_purchase)
    )
    clicks = events.filter(is_type("click")).select("session_id", "occurred_at")
    first_clicks = (
        skew_join(clicks, session_bounds, ["session_id"])
        .filter(col("occurred_at") > col("first_view"))
        .groupBy("session_id")
        .agg(F.min("occurred_at").alias("first_click"))
    )
    return (
        join_session_owner(
            session_bounds.join(first_clicks, "session_id", "left"), sessions, users
        )
        .groupBy("platform")
        .agg(
            F.count("*").alias("session_count"),
            F.count("first_view").alias("viewed"),
            F.count("first_click").alias("clicked"),
            count_if(col("last_purchase") > col("first_click")).alias("purchased"),
        )
        .withColumn("conversion_pct", percentage("purchased", "viewed"))
    )


def attribute_to_last_click(
    events: DataFrame, lookback: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Attribute each purchase to the latest click in its session within ``lookback``, if any.

    A click with the same timestamp as the purchase is eligible. Ties go to the highest event ID.
    """
    click = event_order_struct(
        col("properties.element_id").alias("element_id"),
        strip_query_and_fragment("properties.page_url").alias("page"),
    )
    clicks = events.filter(is_type("click")).select(
        *_EVENT_ORDER_COLUMNS, "event_type", click.alias("click")
    )
    purchases = events.filter(is_type("purchase")).select(
        *_EVENT_ORDER_COLUMNS, "event_type"
    )
    last_click = Running(F.max, col("click"), "counted")
    attributed = look_back(union_by_name([clicks, purchases]), click=last_click)
    within_lookback = micros_between("click.occurred_at", "occurred_at") <= to_micros(
        lookback
    )
    return (
        attributed.filter(is_type("purchase"))
        .withColumn("click", when(within_lookback, col("click")))
        .select(
            "event_id",
            "occurred_at",
            "session_id",
            col("click.event_id").alias("click_event_id"),
            col("click.occurred_at").alias("click_at"),
            "click.element_id",
            "click.page",
        )
    )


def count_page_transitions(
    events: DataFrame, with_purchases: bool = False
) -> DataFrame:
    """Count how often a view of ``from_page`` is followed by ``to_page`` or ``#end``.

    If ``with_purchases`` is set, purchases are included as the destination ``#purchase``.
    """
    steps = get_page_views(events).select(*_EVENT_ORDER_COLUMNS, "page")
    if with_purchases:
        purchases = events.filter(is_type("purchase")).select(*_EVENT_ORDER_COLUMNS)
        steps = steps.unionByName(purchases.withColumn("page", lit(PURCHASE)))
    steps_with_next = look_ahead(
        steps, following=Running(F.min, event_order_struct("page"))
    )
    to_page = coalesce("following.page", lit(END))
    return (
        steps_with_next.filter(col("page") != PURCHASE)
        .groupBy(col("page").alias("from_page"), to_page.alias("to_page"))
        .agg(F.count("*").alias("moves"))
    )


def compute_transition_shares(events: DataFrame) -> DataFrame:
    """Compute each transition's share of all transitions from its source page.

    Extends :func:`count_page_transitions` with entries from ``#start``. Every view has exactly one
    outgoing transition, so a page's entry count is its outgoing minus its incoming transitions.
    """

    def build_transition(
        from_page: Column, to_page_col: str, transition_count: Column
    ) -> Column:
        return struct(
            from_page.alias("from_page"),
            col(to_page_col).alias("to_page"),
            transition_count.alias("moves"),
        )

    transition_count = col("moves")
    contributions = array(
        build_transition(col("from_page"), "to_page", transition_count),
        build_transition(lit(START), "from_page", transition_count),
        build_transition(lit(START), "to_page", -transition_count),
    )
    transitions = (
        count_page_transitions(events)
        .select(inline(contributions))
        .groupBy("from_page", "to_page")
        .agg(F.sum("moves").alias("moves"))
        .filter(transition_count > 0)
    )
    return with_group_total(transitions, ["from_page"], "moves", "leaving").select(
        "from_page", "to_page", "moves", percentage("moves", "leaving").alias("pct")
    )
