"""Tests for graph jobs, using dense linear algebra references and slow-converging graphs."""

from itertools import groupby, pairwise

import numpy as np
import pytest

from footfall import schema
from footfall.operators import graphs
from footfall.queries import graphs as queries
from tests import plain
from tests.rows import (
    noon_plus,
    make_event,
    create_df,
    to_sorted_tuples,
    read_rows,
    make_session,
    uid,
)


def read_parsed_events(data_dir):
    rows = read_rows(data_dir, "web_events")
    return [
        row | {"properties": plain.parse_stored_properties(row["properties"])}
        for row in rows
    ]


def is_page_view(row):
    return row["event_type"] == "page_view" and "url" in row["properties"]


def assert_ranks(result, events):
    views = [row["properties"] for row in events if is_page_view(row)]
    urls = (view[key] for view in views for key in view.keys() & {"url", "referrer"})
    pages = sorted(set(map(plain.page, urls)))
    adjacency = np.zeros((len(pages), len(pages)))
    for view in views:
        if "referrer" in view:
            adjacency[
                tuple(pages.index(plain.page(view[key])) for key in ("referrer", "url"))
            ] += 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(pages)
    )
    teleport = np.full(len(pages), 0.15 / len(pages))
    scores = np.linalg.solve(np.eye(len(pages)) - 0.85 * transition_matrix.T, teleport)
    rows = to_sorted_tuples(result)
    assert [row[:3] for row in rows] == list(
        zip(pages, adjacency.sum(axis=0), adjacency.sum(axis=1))
    )
    assert [row[3] for row in rows] == pytest.approx(scores, rel=1e-8)


def assert_conversion_probabilities(result, events):
    pages = sorted(
        {plain.page(row["properties"]["url"]) for row in events if is_page_view(row)}
    )
    success, failure = len(pages), len(pages) + 1
    transitions = np.zeros((failure + 1, failure + 1))
    steps = [
        row for row in events if is_page_view(row) or row["event_type"] == "purchase"
    ]
    steps.sort(key=lambda row: (row["session_id"], row["occurred_at"], row["event_id"]))
    for _, rows in groupby(steps, lambda row: row["session_id"]):
        path = [
            (
                pages.index(plain.page(row["properties"]["url"]))
                if is_page_view(row)
                else success
            )
            for row in rows
        ]
        for source, target in pairwise([*path, failure]):
            transitions[source, target] += 1
    views = transitions[:success].sum(axis=1)
    probabilities = np.linalg.solve(
        np.diag(views) - transitions[:success, :success], transitions[:success, success]
    )
    rows = to_sorted_tuples(result)
    assert [row[:2] for row in rows] == list(zip(pages, views))
    assert [row[2] for row in rows] == pytest.approx(probabilities, abs=1e-8)
    assert [row[2] == 0 for row in rows] == list(abs(probabilities) < 1e-14)


def make_session_events(session_number, *urls):
    """Build a session's events with one page view per URL. ``None`` produces a purchase."""
    return [
        make_event(
            n,
            "page_view" if url else "purchase",
            noon_plus(seconds=n),
            session_number,
            url=url,
        )
        for n, url in enumerate(urls)
    ]


def test_page_rank_converges_to_exact_solution(spark, data_dir):
    assert_ranks(queries.page_rank(spark, data_dir), read_parsed_events(data_dir))


def test_page_rank_handles_chains_cycles_and_dangling_nodes(spark):
    edges = [
        *pairwise(f"/{n}" for n in range(40)),
        ("/a", "/b"),
        ("/b", "/a"),
        ("/5", "/a"),
    ]
    events = [
        make_event(1, referrer=source, url=target)
        for source, target in [*edges, ("/me", "/me")]
    ]
    events.append(make_event(2, url="/alone"))
    assert_ranks(graphs.compute_page_rank(create_df(spark, events)), events)


def test_purchase_probability_converges_to_exact_solution(spark, data_dir):
    assert_conversion_probabilities(
        queries.purchase_chance_by_page(spark, data_dir), read_parsed_events(data_dir)
    )


def test_purchase_probability_handles_long_crawler_sessions(spark):
    events = [
        *make_session_events(1, *(f"/chain/{n}" for n in range(300)), None),
        *make_session_events(2, *[f"/ring/{n}" for n in range(30)] * 50, None),
        *make_session_events(3, "/ring/4", "/dead-end", "/dead-end"),
        *make_session_events(4, *["/poll"] * 2000, "/chain/7"),
    ]
    assert_conversion_probabilities(
        graphs.compute_purchase_probability(create_df(spark, events)), events
    )


def test_purchase_probability_handles_long_bidirectional_chain(spark):
    pages = [f"/page/{n}" for n in range(1000)]
    events = make_session_events(
        1, *pages, *reversed(pages), None
    ) + make_session_events(2, pages[-1])
    assert_conversion_probabilities(
        graphs.compute_purchase_probability(create_df(spark, events)), events
    )


def test_page_depth_is_unbounded_and_null_without_root_page(spark):
    chain = ["/", *(f"/{n:02}" for n in range(1, 25))]
    events = create_df(
        spark, [make_event(1, referrer=a, url=b) for a, b in pairwise(chain)]
    )
    assert to_sorted_tuples(graphs.compute_page_depth(events)) == list(
        zip(chain, range(25), [None, *chain])
    )
    assert to_sorted_tuples(graphs.compute_page_depth(events, "/nowhere")) == [
        (page, None, None) for page in chain
    ]


def test_long_account_chain_forms_one_connected_component(spark):
    sessions = create_df(
        spark, [make_session(n, owner=n) for n in range(1002)], schema.SESSIONS
    )
    events = [make_event(n, session=n, user=n + 1) for n in [*range(999), 1000]]
    components = graphs.find_linked_accounts(create_df(spark, events), sessions)
    expected = [(uid(0), 1000)] * 1000 + [(uid(1000), 2)] * 2
    assert to_sorted_tuples(components, "group_id", "group_size") == expected


def test_graph_queries_return_no_rows_for_empty_input(spark, empty_dir):
    assert to_sorted_tuples(queries.page_rank(spark, empty_dir)) == []
    assert to_sorted_tuples(queries.purchase_chance_by_page(spark, empty_dir)) == []
