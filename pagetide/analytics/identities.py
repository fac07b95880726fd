"""Identity resolution: user name history, accounts linked by shared names, and anonymous creators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from pagetide.functions.addresses import normalize_ip_address, get_network_prefix
from pagetide.operators.components import find_component_roots
from pagetide.operators.joins import join_lookup
from pagetide.operators.ordered import (
    sequence_bucket,
    with_ordered_window_columns,
    running_row_number,
    time_bucket,
)
from pagetide.workspace import materialize


def build_name_history(page_events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history, with one row per run of a user's consecutive events under one name.

    Events are reduced to name-change boundaries, plus a sentinel after each user's last event.
    Each pair of adjacent boundaries defines one name version and its validity period.
    """
    events = page_events.select(
        "user_id", "user_name", "created_ts", "arrival_seq"
    ).dropna()
    timeline = with_ordered_window_columns(
        events,
        keys=["user_id"],
        order=["created_ts", "arrival_seq"],
        block=time_bucket("created_ts"),
        previous={"name_before": "user_name"},
        running={"position": running_row_number()},
    )
    name_changes = timeline.filter("user_name IS DISTINCT FROM name_before")
    end_sentinels = events.groupBy("user_id").agg((count("*") + 1).alias("position"))
    boundaries = name_changes.selectExpr(
        "user_id", "position", "user_name AS next_name", "created_ts AS valid_to"
    )
    name_versions = with_ordered_window_columns(
        materialize(
            boundaries.unionByName(end_sentinels, allowMissingColumns=True),
            "name-boundaries",
        ),
        keys=["user_id"],
        order=["position"],
        block=sequence_bucket("position"),
        previous={
            "user_name": "next_name",
            "valid_from": "valid_to",
            "first_position": "position",
        },
        running={"boundary": running_row_number()},
    )
    return name_versions.filter("boundary > 1").selectExpr(
        "user_id",
        "boundary - 1 AS name_version",
        "user_name",
        "valid_from",
        "valid_to",
        "position - first_position AS event_count",
    )


def group_linked_accounts(page_events: DataFrame) -> DataFrame:
    """Group user ids into connected components linked by shared, non-empty names.

    Each user is linked to the smallest user id with the same name, so a name adds one edge per user
    rather than one per pair of users.
    """
    user_names = materialize(
        page_events.filter("user_id IS NOT NULL")
        .groupBy("user_id", "user_name")
        .count(),
        "names",
    )
    min_id_per_name = (
        user_names.filter("user_name <> ''")
        .groupBy("user_name")
        .agg(F.min("user_id").alias("first_holder"))
    )
    roots = find_component_roots(
        join_lookup(user_names, min_id_per_name, ["user_name"]),
        "user_id",
        "first_holder",
    )
    members = (
        user_names.groupBy("user_id")
        .agg(F.sum("count").alias("pages"))
        .join(roots, col("user_id") == col("node"), "left")
        .select("user_id", "pages", coalesce("root", "user_id").alias("group_id"))
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("pages").alias("group_pages")
    )
    return join_lookup(members, groups, ["group_id"]).select(
        "user_id", "group_id", "group_size", "group_pages"
    )


def aggregate_anonymous_networks(page_events: DataFrame) -> DataFrame:
    """Aggregate anonymous activity, which user reports exclude, by IPv4 /24 or IPv6 /64 subnet.

    A person's IP address often changes within a subnet. Pages whose user name is missing or is not an
    IP address are grouped into a single row with a null network.
    """
    return (
        page_events.filter("user_id IS NULL")
        .groupBy("user_name", "domain")
        .agg(
            count("*").alias("pages"),
            F.min("created_ts").alias("first"),
            F.max("created_ts").alias("last"),
        )
        .withColumn("address", normalize_ip_address(col("user_name")))
        .groupBy(get_network_prefix(col("address")).alias("network"))
        .agg(
            F.sum("pages").alias("page_count"),
            count_distinct("address").alias("address_count"),
            count_distinct("domain").alias("domain_count"),
            F.min("first").alias("first_created"),
            F.max("last").alias("last_created"),
        )
    )
