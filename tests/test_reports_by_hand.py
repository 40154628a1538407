"""Report tests on small datasets with hand-calculated expected values."""

import json
from datetime import date, timedelta

from footfall.queries import behaviour, errors, traffic
from footfall.queries.setting import NOW, utc
from tests.rows import (
    NOON,
    noon_plus,
    make_event,
    to_sorted_tuples,
    make_session,
    uid,
    user,
    write_dataset,
)

TICK = timedelta.resolution
APRIL = date(2026, 4, 1)


def write_report_dataset(folder, events, **second_user_overrides):
    return write_dataset(
        folder,
        app_users=[user(1), user(2, **second_user_overrides)],
        app_sessions=[make_session(1), make_session(2, owner=2)],
        web_events=[
            row | {"properties": json.dumps(row["properties"])} for row in events
        ],
    )


def test_shares_round_half_up(spark, tmp_path):
    folder = write_report_dataset(
        tmp_path, [make_event(n, "click" if n else "error") for n in range(16)]
    )
    shares = to_sorted_tuples(
        traffic.type_share(spark, folder), "event_type", "total", "pct"
    )
    assert shares == [("click", 15, 93.8), ("error", 1, 6.3)]


def test_high_error_flag_uses_rounded_rate_per_session_owner(spark, tmp_path):
    events = [
        make_event(n, "error" if n < 249 else "click", user=2) for n in range(2500)
    ]
    events += [
        make_event(2500 + n, "error" if n < 248 else "click", session=2)
        for n in range(2500)
    ]
    flagged = errors.top_error_users_flagged(
        spark, write_report_dataset(tmp_path, events)
    )
    rates = to_sorted_tuples(flagged, "user_id", "error_rate_pct", "is_high")
    assert rates == [(uid(1), 10.0, True), (uid(2), 9.9, False)]


def test_lookback_start_is_inclusive_and_only_trend_includes_future_events(
    spark, tmp_path
):
    day = timedelta(days=1)
    times = [NOW - day - TICK, NOW - day, NOW - TICK, NOW, NOW + day]
    folder = write_report_dataset(
        tmp_path, [make_event(n, time=time) for n, time in enumerate(times)]
    )
    assert to_sorted_tuples(traffic.type_counts_24h(spark, folder), "total") == [(2,)]
    hour = NOW.replace(minute=0)
    trend = to_sorted_tuples(traffic.hourly_recent(spark, folder), "hour", "total")
    assert trend == [(hour - day, 1), (hour, 2), (hour + day, 1)]


def test_page_transitions_order_by_time_then_id_and_ignore_query_strings(
    spark, tmp_path
):
    events = [
        make_event(2, url="/b?q"),
        make_event(1, url="/a"),
        make_event(0, time=noon_plus(hours=5), url="/a#top"),
    ]
    folder = write_report_dataset(tmp_path, events)
    transitions = to_sorted_tuples(
        behaviour.page_transitions(spark, folder), "from_page", "to_page"
    )
    assert len(transitions) == 4 and {("/a", "/b"), ("/b", "/a")} < set(transitions)


def test_unknown_event_type_adds_all_zero_row_to_hourly_pivot(spark, tmp_path):
    events = [make_event(1, "click"), make_event(2, "error", noon_plus(hours=1) - TICK)]
    folder = write_report_dataset(
        tmp_path, [*events, make_event(3, "Click", noon_plus(hours=3))]
    )
    assert to_sorted_tuples(traffic.hourly_pivot(spark, folder)) == [
        (NOON, "04/20 12:00", 1, 1, 0, 0, 0),
        (noon_plus(hours=3), "04/20 15:00", 0, 0, 0, 0, 0),
    ]
    hourly_counts = to_sorted_tuples(traffic.hourly_all(spark, folder))
    assert hourly_counts == [
        (NOON, "click", 1),
        (NOON, "error", 1),
        (noon_plus(hours=3), "Click", 1),
    ]


def test_month_counts_include_start_boundary_and_empty_declared_months(spark, tmp_path):
    times = [
        utc(2026, month, 1) - offset
        for month in (1, 6)
        for offset in (TICK, timedelta())
    ]
    folder = write_report_dataset(
        tmp_path, [make_event(n, time=time) for n, time in enumerate(times)]
    )
    assert to_sorted_tuples(traffic.month_counts(spark, folder)) == [
        (date(2025, 12, 1), False, 1),
        (date(2026, 1, 1), True, 1),
        (date(2026, 2, 1), True, 0),
        (date(2026, 3, 1), True, 0),
        (date(2026, 4, 1), True, 0),
        (date(2026, 5, 1), True, 1),
        (date(2026, 6, 1), False, 1),
    ]


def test_drift_is_flagged_at_five_percentage_points_in_either_direction(
    spark, tmp_path
):
    totals = {
        "page_view": 550,
        "click": 299,
        "purchase": 100,
        "signup": 51,
        "unknown": 40,
    }
    event_types = [
        event_type for event_type, total in totals.items() for _ in range(total)
    ]
    folder = write_report_dataset(
        tmp_path,
        [make_event(n, event_type) for n, event_type in enumerate(event_types)],
    )
    assert to_sorted_tuples(
        traffic.type_mix_drift(spark, folder), "event_type", "pct", "drifted"
    ) == [
        ("click", 29.9, False),
        ("error", 0.0, True),
        ("page_view", 55.0, True),
        ("purchase", 10.0, True),
        ("signup", 5.1, False),
    ]


def test_peak_load_uses_tumbling_windows_and_breaks_ties_by_earliest_hour(
    spark, tmp_path
):
    times = [
        noon_plus(hours=-12),
        *(noon_plus(seconds=second) for second in (59.9, 60, 60.5)),
    ]
    times += [noon_plus(hours=3, seconds=second) for second in (0, 20, 59)]
    folder = write_report_dataset(
        tmp_path, [make_event(n, time=time) for n, time in enumerate(times)]
    )
    assert to_sorted_tuples(traffic.peak_load(spark, folder)) == [
        (NOON.date(), 7, 12, 3, 1, 0, 3, 2)
    ]


def test_top_error_users_breaks_rate_ties_by_volume(spark, tmp_path):
    events = [
        make_event(n, "error" if n % 2 else "click", session=1 if n < 2 else 2)
        for n in range(6)
    ]
    assert to_sorted_tuples(
        errors.top_error_users(spark, write_report_dataset(tmp_path, events))
    ) == [
        (uid(1), "KR", "web", 2, 1, 50.0, 2),
        (uid(2), "KR", "web", 4, 2, 50.0, 1),
    ]


def test_segments_are_case_sensitive_and_exclude_unknown_sessions(spark, tmp_path):
    events = [
        make_event(1, "error"),
        make_event(2),
        make_event(3),
        make_event(4, session=2),
    ]
    folder = write_report_dataset(
        tmp_path, [*events, make_event(5, "error", session=3)], country="kr"
    )
    assert to_sorted_tuples(errors.error_rates_by_segment(spark, folder)) == [
        ("all", "*", "*", 4, 1, 25.0, 2, 1),
        ("both", "web", "KR", 3, 1, 33.3, 1, 1),
        ("both", "web", "kr", 1, 0, 0.0, 1, 0),
        ("country", "*", "KR", 3, 1, 33.3, 1, 1),
        ("country", "*", "kr", 1, 0, 0.0, 1, 0),
        ("platform", "web", "*", 4, 1, 25.0, 2, 1),
    ]


def test_spike_alert_fires_at_three_times_trailing_week_error_rate(spark, tmp_path):
    error_counts_by_hour = {-168: 1, 0: 3, 1: 8, 400: 10}
    events = [
        make_event(n, "error" if n < count else "click", noon_plus(hours=hour))
        for hour, count in error_counts_by_hour.items()
        for n in range(10)
    ]
    alerts = errors.error_spike_alerts(spark, write_report_dataset(tmp_path, events))
    assert to_sorted_tuples(
        alerts, "hour", "baseline_events", "baseline_errors", "alert"
    ) == [
        (noon_plus(hours=-168), 0, 0, False),
        (NOON, 10, 1, True),
        (noon_plus(hours=1), 10, 3, False),
        (noon_plus(hours=400), 0, 0, False),
    ]


def test_error_hotspots_allow_more_errors_than_views_and_zero_views(spark, tmp_path):
    events = [
        make_event(1, url="/a?q"),
        make_event(2, "error", page_url="/a#top", error_code="E"),
        make_event(
            3, "error", noon_plus(minutes=1), user=2, page_url="/a", error_code="E"
        ),
        make_event(4, "error", page_url="/b", error_code="E"),
        make_event(5, "error", page_url="/a"),
    ]
    assert to_sorted_tuples(
        errors.error_hotspots(spark, write_report_dataset(tmp_path, events))
    ) == [
        ("/a", "E", 2, 2, noon_plus(minutes=1), 1, 200.0),
        ("/b", "E", 1, 1, NOON, 0, None),
    ]


def test_error_signature_uses_first_line_and_masks_tokens_with_digits(spark, tmp_path):
    messages = ["Order 17 \tFAILED\nat line 3", "order a9f failed", "ÉCART", None]
    events = [
        make_event(n, "error", error_code="E", message=text)
        for n, text in enumerate(messages)
    ]
    signatures = to_sorted_tuples(
        errors.error_signatures(spark, write_report_dataset(tmp_path, events)),
        "signature",
        "errors",
    )
    assert signatures == [("", 1), ("order # failed", 2), ("Écart", 1)]


def test_error_aftermath_spans_thirty_minutes_and_counts_only_later_purchases(
    spark, tmp_path
):
    events = [
        make_event(1, "error", error_code="A"),
        make_event(2, "error", noon_plus(minutes=30), error_code="B"),
        make_event(3, "purchase", noon_plus(minutes=60)),
        make_event(4, "error", session=2, error_code="C"),
        make_event(5, "purchase", noon_plus(minutes=30) + TICK, session=2),
        make_event(6, "error", noon_plus(hours=5), session=2, error_code="D"),
        make_event(7, "purchase", noon_plus(hours=5), session=2),
    ]
    assert to_sorted_tuples(
        errors.error_aftermath(spark, write_report_dataset(tmp_path, events))
    ) == [
        ("A", 1, 1, 0, 0, 0),
        ("B", 1, 0, 1, 0, 1),
        ("C", 1, 0, 0, 1, 0),
        ("D", 1, 0, 1, 0, 0),
    ]


def test_session_summary_counts_non_owner_and_early_events_and_keeps_empty_sessions(
    spark, tmp_path
):
    events = [
        make_event(1, "click", NOON - TICK),
        make_event(3, url="/b"),
        make_event(2, user=2, url="/a?q"),
        make_event(4, time=noon_plus(minutes=1)),
        make_event(5, session=3),
    ]
    assert to_sorted_tuples(
        behaviour.session_summary(spark, write_report_dataset(tmp_path, events))
    ) == [
        (
            uid(1),
            uid(1),
            4,
            3,
            1,
            0,
            0,
            1,
            1,
            NOON - TICK,
            noon_plus(minutes=1),
            "/a",
            "/b",
        ),
        (uid(2), uid(2), 0, 0, 0, 0, 0, 0, 0, None, None, None, None),
    ]


def test_events_with_same_timestamp_do_not_advance_funnel(spark, tmp_path):
    steps = [(1, "page_view", 0), (1, "click", 1), (1, "purchase", 2)]
    steps += [(2, "page_view", 0), (2, "click", 0), (2, "click", 1), (2, "purchase", 1)]
    events = [
        make_event(n, event_type, noon_plus(minutes=m), session)
        for n, (session, event_type, m) in enumerate(steps)
    ]
    funnel = behaviour.purchase_funnel(
        spark, write_report_dataset(tmp_path, events, platform="api")
    )
    assert to_sorted_tuples(funnel) == [
        ("api", 1, 1, 1, 0, 0.0),
        ("web", 1, 1, 1, 1, 100.0),
    ]


def test_thirty_minute_attribution_window_includes_both_bounds(spark, tmp_path):
    events = [
        make_event(1, "click"),
        make_event(2, "click"),
        make_event(3, "purchase", noon_plus(minutes=30)),
        make_event(4, "purchase", noon_plus(minutes=30) + TICK),
        make_event(5, "purchase", noon_plus(hours=2)),
        make_event(6, "click", noon_plus(hours=2)),
        make_event(7, "purchase", session=2),
    ]
    attributions = behaviour.purchase_attribution(
        spark, write_report_dataset(tmp_path, events)
    )
    clicks = to_sorted_tuples(attributions, "event_id", "click_event_id")
    assert clicks == [
        (uid(3), uid(2)),
        (uid(4), None),
        (uid(5), uid(6)),
        (uid(7), None),
    ]


def test_page_engagement_includes_zero_and_large_durations_but_ignores_nulls(
    spark, tmp_path
):
    durations = [0, 10, 20, 10**10 - 30, None]
    events = [
        make_event(n, user=1 + n % 2, url="/a", duration_ms=ms)
        for n, ms in enumerate(durations)
    ]
    events += [
        make_event(5, "click", page_url="/a?q"),
        make_event(6, "click", page_url="/b"),
    ]
    assert to_sorted_tuples(
        behaviour.page_engagement(spark, write_report_dataset(tmp_path, events))
    ) == [
        ("/a", 5, 2, 1, 20.0, 2.5e9, 15.0),
        ("/b", 0, 0, 1, None, None, None),
    ]


def test_top_elements_breaks_ties_by_code_point_and_computes_share_of_all_clicks(
    spark, tmp_path
):
    events = [
        make_event(n, "click", page_url="/a", element_id=name)
        for n, name in enumerate("zzaBc")
    ]
    assert to_sorted_tuples(
        behaviour.top_elements(spark, write_report_dataset(tmp_path, events))
    ) == [
        ("/a", 1, "z", 2, 40.0),
        ("/a", 2, "B", 1, 20.0),
        ("/a", 3, "a", 1, 20.0),
    ]


def test_revenue_applies_default_currency_and_excludes_zero_amounts(spark, tmp_path):
    events = [
        make_event(1, "purchase", product_id="p", amount=30),
        make_event(2, "purchase", product_id="p", amount=45, currency="KRW"),
        make_event(3, "purchase", product_id="q", amount=25, currency="KRW"),
        make_event(4, "purchase", product_id="q", amount=0, currency="KRW"),
        make_event(5, "purchase", product_id="p", amount=7, currency="krw"),
    ]
    assert to_sorted_tuples(
        behaviour.product_revenue(spark, write_report_dataset(tmp_path, events))
    ) == [
        (APRIL, "KRW", "p", 2, 1, 75.0, 0.75),
        (APRIL, "KRW", "q", 1, 1, 25.0, 0.25),
        (APRIL, "krw", "p", 1, 1, 7.0, 1.0),
    ]


def test_conversion_requires_purchase_less_than_a_week_after_first_signup(
    spark, tmp_path
):
    events = [
        make_event(1, "signup"),
        make_event(2, "signup", noon_plus(hours=1), method="google"),
        make_event(3, "purchase", noon_plus(minutes=90), session=2),
        make_event(4, "signup", user=2, method="email"),
        make_event(5, "purchase", NOON - TICK, user=2),
        make_event(6, "purchase", noon_plus(hours=168), user=2),
    ]
    channels = behaviour.signup_channels(spark, write_report_dataset(tmp_path, events))
    assert to_sorted_tuples(channels) == [(APRIL, "email", 2, 1, 50.0, 1.5)]


def test_user_counts_as_active_for_exact_length_of_each_rolling_window(spark, tmp_path):
    folder = write_report_dataset(
        tmp_path, [make_event(1), make_event(2, time=noon_plus(days=30), user=2)]
    )
    daily_counts = [
        row[1:] for row in to_sorted_tuples(behaviour.active_users(spark, folder))
    ]
    assert daily_counts == [
        (1, 1, 1, 1),
        *[(0, 1, 1, 0)] * 6,
        *[(0, 0, 1, 0)] * 23,
        (1, 1, 1, 1),
    ]


def test_cohort_weeks_start_on_monday_and_ignore_earlier_activity(spark, tmp_path):
    monday = utc(2026, 4, 27)
    events = [
        make_event(1, time=monday - TICK),
        make_event(2, time=monday),
        make_event(3, user=2),
    ]
    folder = write_report_dataset(
        tmp_path, [*events, make_event(4, user=9)], created_at=monday
    )
    assert to_sorted_tuples(behaviour.retention_cohorts(spark, folder)) == [
        (date(2026, 4, 20), 0, 1, 1, 100.0),
        (date(2026, 4, 20), 1, 1, 1, 100.0),
    ]
