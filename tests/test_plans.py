"""Physical plan tests: scan pruning, predicate pushdown, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lit,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    when,
)

from footfall import Dataset, configure
from footfall.functions.properties import properties_contain
from footfall.operators import (
    admission,
    errors,
    events,
    journeys,
    pages,
    traffic,
    validation,
)
from footfall.operators.constraints import EVENT_RULES, validate_rows
from footfall.operators.frames import skew_join, unique_row_id, with_index
from footfall.operators.sequences import Running, look_ahead, look_back
from footfall.operators.synthetic import generate_accounts, generate_events
from footfall.queries import behaviour, estimates, records
from footfall.queries import errors as error_queries
from footfall.queries.setting import NOW, utc, create_working_store
from footfall.queries.traffic import LOOKBACKS
from footfall.sources.scratch import Scratch
from footfall.sources.store import (
    add_storage_columns,
    filter_events_by_hours,
    collect_event_hours,
)
from tests.rows import to_multiset, uid

REPORTS = [
    query
    for module in (behaviour, error_queries, estimates, records)
    for name, query in vars(module).items()
    if getattr(query, "__module__", "") == module.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def filled(spark, sample_dir):
    return create_working_store(Dataset(spark, sample_dir), "events")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return events, sessions and users, with a third of the events in one session.

    The Spark session disables automatic broadcast joins and scales the AQE size
    thresholds down to match the test data.
    """
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16KB")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16KB"
    )
    accounts = Scratch(session).save(
        generate_accounts(session, 3000, NOW, sessions_per_user=1)
    )
    hot_account = accounts.first()
    is_hot = col("event_no") % 3 == 0
    skewed_columns = {
        n: when(is_hot, hot_account[n]).otherwise(col(n))
        for n in ("session_id", "user_id")
    }
    events_df = Scratch(session).save(
        generate_events(accounts, 60_000, NOW).withColumns(skewed_columns)
    )
    sessions_df = accounts.select("session_id", "user_id", "started_at", "user_agent")
    return events_df, sessions_df, accounts.select("user_id", "country", "platform")


def get_executed_plan(rows):
    """Execute the DataFrame and return its final physical plan as a string."""
    rows.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    execution = rows._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("\n+- == Initial Plan ==")[0]


def get_scan_attribute(plan, name):
    return re.search(rf"{name}: (.*?)(, \w+: |$)", plan, re.MULTILINE)[1]


def largest_task_share(rows):
    """Return the largest fraction of rows output by a single task in the final stage."""
    partition_ids = (
        rows.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_time_bounded_count_prunes_partitions_and_columns(filled):
    plan = get_executed_plan(
        traffic.count_by_type(filled.events.read(), *LOOKBACKS["24h"])
    )
    assert re.findall(
        r"[<>]= [\d-]+", get_scan_attribute(plan, "PartitionFilters")
    ) == [
        ">= 2026-04-01",
        "<= 2026-04-01",
    ]
    assert "GreaterThanOrEqual(occurred_at" in get_scan_attribute(plan, "PushedFilters")
    assert (
        get_scan_attribute(plan, "ReadSchema")
        == "struct<event_type:string,occurred_at:timestamp>"
    )


def test_type_share_uses_one_shuffle(filled):
    assert (
        get_executed_plan(traffic.compute_type_share(filled.events.read())).count(
            "Exchange"
        )
        == 1
    )


def test_range_ending_on_month_boundary_prunes_next_partition(filled):
    plan = get_executed_plan(filled.scan_events(end=utc(2026, 3, 1)))
    assert "<= 2026-02-01" in get_scan_attribute(plan, "PartitionFilters")


def test_small_batch_key_lookup_pushes_down_selective_hour_filter(filled):
    stored = filled.events.read()
    batch = stored.orderBy("event_id").limit(30)
    candidates = filter_events_by_hours(
        filled.events, batch.agg(collect_event_hours()).first()[0]
    )
    assert (
        batch.exceptAll(candidates).isEmpty()
        and candidates.count() < 0.05 * stored.count()
    )
    assert "Or(" in get_scan_attribute(get_executed_plan(candidates), "PushedFilters")


def test_nested_properties_support_predicate_pushdown_and_schema_pruning(filled):
    home_events = (
        filled.events.read()
        .where(properties_contain('{"url": "/home"}'))
        .select("event_id")
    )
    assert "(properties.url,/home)" in get_scan_attribute(
        get_executed_plan(home_events), "PushedFilters"
    )
    read_schema = get_scan_attribute(
        get_executed_plan(pages.get_top_elements(filled.events.read())), "ReadSchema"
    )
    assert (
        read_schema
        == "struct<event_type:string,properties:struct<element_id:string,page_url:string>>"
    )


def test_validation_avoids_shuffle_and_filter_does_not_reparse_json(spark, awkward_dir):
    validated = validation.validate(Dataset(spark, awkward_dir).feed)
    plan = get_executed_plan(validated)
    filtered_plan = get_executed_plan(validated.where("reasons IS NULL"))
    assert "Exchange" not in plan
    assert filtered_plan.count("parseJson") == plan.count("parseJson") > 0


@pytest.mark.parametrize(
    "query",
    [
        behaviour.page_transitions,
        behaviour.product_revenue,
        behaviour.top_elements,
        behaviour.active_users,
        error_queries.error_aftermath,
        estimates.approx_heavy_hitters,
    ],
)
def test_branches_share_one_scan(spark, awkward_dir, query):
    assert get_executed_plan(query(spark, awkward_dir)).count("FileScan") == 1


def test_reports_avoid_python_udfs_and_cross_joins(spark, awkward_dir):
    for query in REPORTS:
        plan = query(spark, awkward_dir)._jdf.queryExecution().executedPlan().toString()
        assert not re.search(
            "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan
        ), query


def test_joins_split_skewed_session_across_tasks(skewed):
    events_df, sessions_df, users_df = skewed
    joined_dfs = [
        events.enrich(events_df, sessions_df, users_df),
        skew_join(events_df, events_df.groupBy("session_id").count(), ["session_id"]),
        validate_rows(
            events_df, EVENT_RULES, NOW, session_id=sessions_df, user_id=users_df
        ),
    ]
    assert max(map(largest_task_share, joined_dfs)) < 0.1
    assert "skew=true" in get_executed_plan(
        journeys.summarize_sessions(events_df, sessions_df)
    )
    assert "skew=true" in get_executed_plan(
        journeys.compute_purchase_funnel(events_df, sessions_df, users_df)
    )


def test_duplicate_event_keys_do_not_cause_task_skew(skewed):
    events_df, _, _ = skewed
    first_event = events_df.first()
    is_duplicate = col("event_no") % 3 == 0
    key_columns = {
        n: when(is_duplicate, first_event[n]).otherwise(col(n)) for n in EVENT_RULES.key
    }
    duplicated_df = validate_rows(events_df.withColumns(key_columns), EVENT_RULES, NOW)
    assert (
        largest_task_share(
            admission.with_conflicts(duplicated_df, add_storage_columns(events_df))
        )
        < 0.1
    )
    assert "Partial" in get_executed_plan(
        admission.deduplicate_by_key(duplicated_df, EVENT_RULES.key, "event_no")
    )


def test_error_rates_aggregate_skewed_session_before_join(skewed):
    plan = get_executed_plan(errors.compute_error_rates(*skewed))
    assert "SortMergeJoin" in plan and "skew=true" not in plan


def test_sliced_windows_split_skewed_session_and_shuffle_events_once(skewed):
    running_counts = look_back(skewed[0], before=Running(F.sum, lit(1)))
    assert largest_task_share(running_counts) < 0.1
    shuffles = re.findall(
        r"- (\w*Exchange) .*(ENSURE|REPARTITION)", get_executed_plan(running_counts)
    )
    event_shuffles = [("Exchange", "REPARTITION"), ("ReusedExchange", "REPARTITION")]
    summary_shuffles = [("Exchange", "ENSURE")] * 2
    assert sorted(shuffles) == summary_shuffles + event_shuffles


def test_sliced_windows_split_session_with_identical_timestamps(skewed):
    event_time = when(col("event_no") % 3 == 0, NOW).otherwise(col("occurred_at"))
    running_counts = look_back(
        skewed[0].withColumn("occurred_at", event_time), before=Running(F.sum, lit(1))
    )
    assert largest_task_share(running_counts) < 0.15


@pytest.mark.parametrize(
    "burst", [0, 1, 200], ids=["spread", "one instant", "a few instants"]
)
def test_sliced_windows_match_native_windows(spark, awkward_dir, burst):
    events_df = Dataset(spark, awkward_dir).packed_events.drop("properties")
    if burst:
        burst_time = timestamp_micros(F.hash("event_id") % burst)
        event_time = when(col("session_id") == uid(0), burst_time).otherwise(
            col("occurred_at")
        )
        burst_df = events_df.withColumn("occurred_at", event_time).dropDuplicates(
            EVENT_RULES.key
        )
        events_df = Scratch(spark).save(burst_df)
    value = when(events.is_type("click"), F.hash("event_id"))
    session_window = Window.partitionBy("session_id")
    start = Window.unboundedPreceding
    for window_fn, direction in ((look_back, asc), (look_ahead, desc)):
        time_order = direction(unix_micros("occurred_at"))
        frames = {
            "by_id": session_window.orderBy(
                time_order, direction("event_id")
            ).rowsBetween(start, -1),
            "counted": session_window.orderBy(time_order).rangeBetween(start, 0),
            "ignored": session_window.orderBy(time_order).rangeBetween(start, -1),
        }
        aggregates = (F.sum, F.min, F.max)
        cases = {
            f"{f.__name__}_{ties}": (f, ties) for f in aggregates for ties in frames
        }
        sliced_df = window_fn(
            events_df,
            **{name: Running(f, value, ties) for name, (f, ties) in cases.items()},
        )
        expected_columns = {
            name: f(value).over(frames[ties]) for name, (f, ties) in cases.items()
        }
        assert to_multiset(sliced_df, *events_df.columns, *cases) == to_multiset(
            events_df.withColumns(expected_columns)
        )


def test_row_numbering_avoids_single_partition(skewed):
    indexed = with_index(skewed[0], "event_id", "index")
    numbered = indexed.withColumn("id", unique_row_id("event_id"))
    assert sorted(to_multiset(numbered, "index")) == [
        (index,) for index in range(60_000)
    ]
    assert (
        len(to_multiset(numbered, "id")) == 60_000
        and largest_task_share(numbered) < 0.1
    )
