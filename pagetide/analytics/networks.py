"""Graph analytics on domains connected by shared creators.

Events are aggregated to one row per domain pair before any graph algorithm runs, so graph size scales
with the number of domains rather than the number of events or users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    first,
    lit,
    posexplode,
    sort_array,
    try_divide,
)

from pagetide.operators.components import find_component_roots
from pagetide.operators.joins import join_lookup
from pagetide.operators.ordered import with_ordered_window_columns, time_bucket
from pagetide.operators.pagerank import pagerank
from pagetide.operators.ranking import most_frequent
from pagetide.workspace import materialize


def compute_creator_overlap(page_events: DataFrame) -> DataFrame:
    """Compute the shared creator count and Jaccard similarity for each pair of overlapping domains.

    Creators with the same set of domains are grouped, so pairs are generated once per set rather than
    once per creator. Domains are deduplicated first, so set size is independent of a creator's event count.
    """
    domain_sets = (
        page_events.select("user_id", "domain")
        .dropna()
        .distinct()
        .groupBy("user_id")
        .agg(sort_array(collect_list("domain")).alias("domains"))
        .groupBy("domains")
        .count()
        .select("*", posexplode("domains").alias("index", "domain_a"))
    )
    creator_counts = domain_sets.groupBy("domain_a").agg(
        F.sum("count").alias("creators_a")
    )
    return (
        domain_sets.select(
            "domain_a",
            "count",
            expr("explode(slice(domains, index + 2, size(domains))) AS domain_b"),
        )
        .groupBy("domain_a", "domain_b")
        .agg(F.sum("count").alias("shared_creators"))
        .join(creator_counts, "domain_a")
        .join(creator_counts.toDF("domain_b", "creators_b"), "domain_b")
        .withColumn(
            "jaccard",
            expr("shared_creators / (creators_a + creators_b - shared_creators)"),
        )
        .select(
            "domain_a",
            "domain_b",
            "shared_creators",
            "creators_a",
            "creators_b",
            "jaccard",
        )
    )


def compute_domain_pagerank(page_events: DataFrame) -> DataFrame:
    """Compute each domain's inbound and outbound transition counts and its PageRank on the transition graph.

    A transition occurs when a creator's consecutive pages are on different domains.
    """
    transitions = with_ordered_window_columns(
        page_events.select("user_id", "domain", "created_ts", "arrival_seq").dropna(),
        keys=["user_id"],
        order=["created_ts", "arrival_seq"],
        block=time_bucket("created_ts"),
        previous={"domain_before": "domain"},
    )
    # Zero-weight self-loops keep domains with no transitions in the graph.
    edges = materialize(
        transitions.selectExpr(
            "coalesce(domain_before, domain) AS source", "domain AS target"
        )
        .groupBy("source", "target")
        .agg(expr("count_if(source <> target) AS weight")),
        "domain-moves",
    )
    transition_counts = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (domain, moves_in, moves_out)"
        )
        .groupBy("domain")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    return transition_counts.join(
        pagerank(edges).withColumnRenamed("node", "domain"), "domain"
    )


def communities(page_events: DataFrame) -> DataFrame:
    """Detect domain communities and return one row per member: a domain or a multi-domain creator.

    Each community is named after its most active domain. Creators get one row per community they are
    active in: ``domain_count`` is the number of its domains they contribute to, and ``community_count``
    above 1 marks creators who bridge communities. ``page_count`` counts the member's pages in the community.
    """
    activity = materialize(_aggregate_creator_activity(page_events), "work")
    roots = find_component_roots(
        _find_best_merge_candidates(activity), "domain", "closest"
    )
    community_window = Window.partitionBy(coalesce("root", "domain")).orderBy(
        desc("page_count"), "domain"
    )
    domains = materialize(
        activity.groupBy("domain")
        .agg(F.sum("pages").alias("page_count"))
        .join(roots, col("domain") == col("node"), "left")
        .select(
            first("domain").over(community_window).alias("community"),
            "domain",
            "page_count",
        ),
        "communities",
    )
    creators = (
        join_lookup(
            activity.filter("share < 1"),
            domains.select("domain", "community"),
            ["domain"],
        )
        .repartition("user_id")
        .groupBy(
            "community",
            lit("creator").alias("member_kind"),
            col("user_id").alias("member"),
        )
        .agg(F.sum("pages").alias("page_count"), count("*").alias("domain_count"))
        .withColumn("community_count", count("*").over(Window.partitionBy("member")))
    )
    return creators.union(
        domains.selectExpr("community", "'domain'", "domain", "page_count", "1L", "1L")
    )


def _aggregate_creator_activity(page_events: DataFrame) -> DataFrame:
    """Count ``pages`` per creator and domain, with the ``share`` of their total and their main (``home``) domain."""
    # Each creator's window partition has one row per domain.
    rank_window = Window.partitionBy("user_id").orderBy(desc("pages"), "domain")
    user_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        page_events.dropna(subset=["user_id", "domain"])
        .groupBy("user_id", "domain")
        .agg(count("*").alias("pages"))
        .withColumns(
            {
                "share": col("pages") / F.sum("pages").over(user_window),
                "home": first("domain").over(user_window),
            }
        )
    )


def _find_best_merge_candidates(activity: DataFrame) -> DataFrame:
    """Find each domain's neighbour with the highest positive modularity gain, if any.

    Each creator adds an edge from their main domain to each of their other domains, weighted by their
    share of pages there. This gives one edge per domain rather than per pair, and a high-volume bot has
    no more weight than a human. Modularity compares an edge's weight with the weight expected from the
    two domains' weighted degrees, which prevents the largest domains from absorbing all others.
    """
    # Decimal sums are order-independent, so equal edge weights stay exactly equal.
    edges = materialize(
        activity.filter("domain <> home")
        .selectExpr(
            "stack(2, domain, home, home, domain) AS (domain, other)",
            "CAST(share AS decimal(8, 7)) AS share",
        )
        .groupBy("domain", "other")
        .agg(F.sum("share").alias("tie")),
        "domain-ties",
    )
    weight_sum = F.sum("tie").cast("double")
    weighted_degrees = edges.groupBy("domain").agg(weight_sum.alias("strength"))
    expected_weight = try_divide(
        col("strength") * col("other_strength"), edges.agg(weight_sum).scalar()
    )
    return (
        edges.join(weighted_degrees, "domain")
        .join(weighted_degrees.toDF("other", "other_strength"), "other")
        .withColumn("gain", col("tie") - expected_weight)
        .filter("gain > 0")
        .groupBy("domain")
        .agg(most_frequent("other", "gain").alias("closest"))
    )
