"""Graph analytics on the event log: page referrals, page transitions and session-linked accounts.

Duplicate edges are merged before iterating. Each algorithm runs to convergence and checkpoints
every iteration to shared storage, so query plans stay small and losing an executor costs at most
one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.functions.text import strip_query_and_fragment
from footfall.operators.events import get_page_views
from footfall.operators.frames import (
    create_literal_df,
    skew_join,
    union_by_name,
    with_group_total,
)
from footfall.operators.journeys import END, PURCHASE, count_page_transitions
from footfall.operators.propagation import propagate
from footfall.sources.scratch import Scratch, checkpoint, observe_metrics


def count_referrer_links(events: DataFrame) -> DataFrame:
    """Count the ``links`` from each referring page to each viewed page.

    Views without a referrer have a null ``source``.
    """
    views = get_page_views(
        events.withColumn("source", strip_query_and_fragment("properties.referrer"))
    )
    return views.groupBy("source", col("page").alias("target")).agg(
        F.count("*").alias("links")
    )


def compute_page_rank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each page's PageRank ``score`` over referrer links, to relative error ``tolerance``.

    Random jumps, including those from dangling nodes, are uniform over all pages. They only scale
    the scores, so it is enough to seed every page with 1 and normalise at the end.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"the damping must be at least 0 and below 1: {damping}")
    links = checkpoint(count_referrer_links(events))
    pages = _compute_page_degrees(links)
    edges = with_group_total(links, ["source"], "links", "leaving").withColumn(
        "weight", col("links") / col("leaving") * damping
    )
    seeds = pages.select(col("page").alias("node"), lit(1.0).alias("value"))
    raw_scores = propagate(edges, seeds, tolerance / 2)
    score = col("value") / raw_scores.agg(F.sum("value")).scalar()
    return pages.join(
        raw_scores.select(col("node").alias("page"), score.alias("score")), "page"
    )


def compute_page_depth(events: DataFrame, root_page: str = "/") -> DataFrame:
    """Compute each page's minimum link ``depth`` from ``root_page`` using breadth-first search.

    ``via`` is the lexicographically smallest predecessor on a shortest path. Both columns are null
    for unreachable pages. Each level writes only its newly visited pages.
    """
    spark = events.sparkSession
    scratch = Scratch(events.sparkSession)
    links = scratch.save(count_referrer_links(events))
    pages = _compute_page_degrees(links).select("page")
    frontier = pages.filter(col("page") == root_page).selectExpr(
        "page", "string(NULL) AS via"
    )
    for depth in count():
        observed, metrics = observe_metrics(
            frontier.withColumn("depth", lit(depth)), pages=F.count("*")
        )
        observed.write.mode("append").parquet(scratch / "reached")
        visited = spark.read.schema(observed.schema).parquet(scratch / "reached")
        if not metrics.get["pages"]:
            return pages.join(visited.select("page", "depth", "via"), "page", "left")
        sources = visited.filter(col("depth") == depth).select(
            col("page").alias("source")
        )
        links_by_target = links.join(sources, "source").groupBy(
            col("target").alias("page")
        )
        frontier = links_by_target.agg(F.min("source").alias("via")).join(
            visited, "page", "left_anti"
        )


def compute_purchase_probability(
    events: DataFrame, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the probability that a random walk from each viewed page ends in a purchase.

    The walk follows observed page transitions and treats the end of a session as no purchase.
    The probability is returned in the ``chance`` column.
    """
    transitions = checkpoint(count_page_transitions(events, with_purchases=True))
    view_counts = transitions.groupBy("from_page").agg(
        F.sum("moves").alias("view_count")
    )
    # Reverse the edges, because a page's probability depends on those of its successors.
    edges = skew_join(
        transitions.filter(col("to_page") != END), view_counts, ["from_page"]
    ).select(
        col("to_page").alias("source"),
        col("from_page").alias("target"),
        (col("moves") / col("view_count")).alias("weight"),
    )
    purchase_seed = create_literal_df(
        events.sparkSession, [(PURCHASE, 1.0)], "node string, value double"
    )
    probabilities = propagate(edges, purchase_seed, tolerance).withColumnRenamed(
        "node", "from_page"
    )
    return view_counts.join(probabilities, "from_page", "left").select(
        col("from_page").alias("page"),
        "view_count",
        least(greatest("value", lit(0.0)), lit(1.0)).alias("chance"),
    )


def find_linked_accounts(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Group users who are linked, directly or transitively, by events in each other's sessions.

    ``group_id`` is the smallest user id in the group. Users with no links are excluded.
    """
    session_users = events.select("session_id", col("user_id").alias("node")).distinct()
    session_owners = sessions.select("session_id", col("user_id").alias("neighbour"))
    edges = checkpoint(to_undirected(session_users.join(session_owners, "session_id")))
    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    degrees = edges.groupBy("node").agg(F.count("*").alias("direct_links"))
    return skew_join(members.join(degrees, "node"), groups, ["component"]).select(
        col("node").alias("user_id"), "group_id", "group_size", "direct_links"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``.

    ``edges`` must contain every (``node``, ``neighbour``) pair in both directions.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    node with the lowest hash among itself and its neighbours. The graph shrinks by a constant
    factor per iteration, so the number of iterations is logarithmic even for one long chain.
    """
    label_stack = []
    with Scratch(edges.sparkSession) as scratch:
        for iteration in count():
            endpoints = (col("node"), col("neighbour"))
            hashed_endpoints = (
                struct(xxhash64(e, lit(iteration)), e.alias("component"))
                for e in endpoints
            )
            representative = F.min(least(*hashed_endpoints)).component.alias(
                "component"
            )
            label_stack.append(scratch.save(edges.groupBy("node").agg(representative)))
            for endpoint_col in ("node", "neighbour"):
                edges = _relabel_nodes(edges, endpoint_col, label_stack[-1])
            edges, metrics = scratch.save_and_measure(
                to_undirected(edges), edges=F.count("*")
            )
            if not metrics["edges"]:
                break
        labels = label_stack.pop()
        while label_stack:
            labels = _relabel_nodes(label_stack.pop(), "component", labels)
        return checkpoint(labels)


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label, if it has one."""
    joined = df.join(labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(df.columns)


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return distinct (``node``, ``neighbour``) edges in both directions, without self-loops."""
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    both_directions = inline(array(struct("node", "neighbour"), reversed_edge))
    return (
        edges.filter(col("node") != col("neighbour")).select(both_directions).distinct()
    )


def _compute_page_degrees(links: DataFrame) -> DataFrame:
    """Compute ``in_links`` and ``out_links`` for every source or target page."""
    referral_count = when(col("source").isNotNull(), col("links"))
    inbound = links.select(
        col("target").alias("page"), referral_count.alias("in_links")
    )
    outbound = links.select(
        col("source").alias("page"), col("links").alias("out_links")
    )
    degree_aggs = (
        zeroifnull(F.sum(name)).alias(name) for name in ("in_links", "out_links")
    )
    return union_by_name([inbound, outbound.dropna()]).groupBy("page").agg(*degree_aggs)
