"""Audit event coverage in the serving tables and reconcile their totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from pagetide.functions.times import to_utc_date
from pagetide.operators.joins import join_lookup
from pagetide.operators.ranking import first_per_key
from pagetide.plans.views import (
    ALL_VIEWS,
    REQUIREMENT_COLUMNS,
    PAGE_BY_ID,
    PAGES_BY_USER,
    View,
    meets_requirements,
)
from pagetide.workspace import materialize

_PAGE_KEY = ["page_id", "domain"]


def count_exclusions(page_events: DataFrame) -> DataFrame:
    """Count each table's included (``taken``) events, and its excluded events by first failed requirement.

    A single pass groups events by the requirements they meet; results for all eight tables derive from those counts.
    """

    def build_outcome(view: View) -> Column:
        first_failure = coalesce(
            *(when(~col(req), f"no_{req}") for req in view.needs), lit("taken")
        )
        return struct(
            lit(view.name).alias("table_name"), first_failure.alias("outcome")
        )

    return (
        page_events.groupBy(
            *(meets_requirements([req]).alias(req) for req in REQUIREMENT_COLUMNS)
        )
        .count()
        .select(inline(array(*map(build_outcome, ALL_VIEWS))), "count")
        .groupBy("table_name", "outcome")
        .agg(F.sum("count").alias("event_count"))
    )


def reconcile_totals(page_events: DataFrame) -> DataFrame:
    """Compare four tables' totals per domain, counting the events that make hourly and all-time totals differ."""
    has_time = meets_requirements(["time"])
    has_page = meets_requirements(["page"])
    counts = (
        page_events.filter(meets_requirements(["domain"]))
        .groupBy("domain")
        .agg(
            count_if(has_time).alias("hourly_total"),
            count_if(has_page).alias("all_time_total"),
            count_if(has_page & ~has_time).alias("without_time"),
            count_if(has_time & ~has_page).alias("without_page"),
        )
    )
    return (
        counts.join(
            _count_rows_per_domain(page_events, PAGE_BY_ID, "directory_pages"),
            "domain",
            "left",
        )
        .join(
            _count_rows_per_domain(page_events, PAGES_BY_USER, "user_pages"),
            "domain",
            "left",
        )
        .fillna(0)
    )


def count_duplicate_deliveries(page_events: DataFrame) -> DataFrame:
    """Count first deliveries, exact duplicates and changed redeliveries per domain and arrival day.

    Few pages are delivered more than once. They are identified from the key columns alone, and only
    their deliveries are compared in full.
    """
    content = struct("created_ts", "user_id", "user_name", "is_bot", "page_title")
    deliveries = page_events.dropna(subset=_PAGE_KEY).withColumn(
        "arrival_day", to_utc_date("arrived_at")
    )
    page_stats = deliveries.groupBy(*_PAGE_KEY).agg(
        F.min("arrival_seq").alias("first_seq"), count("*").alias("times")
    )
    versions = materialize(
        join_lookup(
            deliveries,
            materialize(page_stats.filter("times > 1"), "repeated-pages"),
            _PAGE_KEY,
        )
        .groupBy(
            *_PAGE_KEY,
            "arrival_day",
            content.alias("content"),
            expr("arrival_seq = first_seq AS is_first"),
        )
        .count(),
        "page-versions",
    )
    first_versions = versions.filter("is_first").select(
        *_PAGE_KEY, col("content").alias("original")
    )
    duplicate_counts = (
        join_lookup(versions.filter("NOT is_first"), first_versions, _PAGE_KEY)
        .groupBy("domain", "arrival_day")
        .agg(
            expr("sum(IF(content = original, count, 0)) AS same_repeats"),
            expr("sum(IF(content = original, 0, count)) AS changed_repeats"),
        )
    )
    return (
        deliveries.groupBy("domain", "arrival_day")
        .agg(count("*").alias("deliveries"))
        .join(duplicate_counts, ["domain", "arrival_day"], "left")
        .fillna(0)
        .selectExpr(
            "domain",
            "arrival_day",
            "deliveries",
            "deliveries - same_repeats - changed_repeats AS first_deliveries",
            "same_repeats",
            "changed_repeats",
            "(same_repeats + changed_repeats) / deliveries AS repeat_share",
        )
    )


def find_page_id_collisions(page_events: DataFrame) -> DataFrame:
    """Find pages whose ID is also used on another domain. A lookup by ID returns only the ``served`` one."""
    pages = first_per_key(
        page_events.filter(meets_requirements(["page"])),
        _PAGE_KEY,
        "arrival_seq",
        ["page_title"],
    )
    # After deduplication each ID has at most one row per domain, so window partitions are small.
    page_id_window = Window.partitionBy("page_id")
    return pages.select(
        "page_id",
        "domain",
        "page_title",
        count("domain").over(page_id_window).alias("domain_count"),
        (col("arrival_seq") == F.min("arrival_seq").over(page_id_window)).alias(
            "served"
        ),
    ).filter("domain IS NOT NULL AND domain_count > 1")


def find_bot_flag_conflicts(page_events: DataFrame) -> DataFrame:
    """Find accounts flagged as bots in only some events, whose pages the bot report therefore undercounts.

    Each domain sets the flag independently. ``unflagged_domains`` never flagged the account, while on
    ``mixed_domains`` the flag changed or was sometimes null.
    """
    return (
        page_events.filter(meets_requirements(["user", "domain"]))
        .groupBy("user_id", "domain")
        .agg(
            count_if(meets_requirements(["bot"])).alias("flagged"),
            count_if(~meets_requirements(["bot"])).alias("unflagged"),
        )
        .groupBy("user_id")
        .agg(
            expr("sum(flagged) AS flagged_pages"),
            expr("sum(unflagged) AS unflagged_pages"),
            expr("count_if(unflagged = 0) AS flagged_domains"),
            expr("count_if(flagged = 0) AS unflagged_domains"),
            expr("count_if(flagged > 0 AND unflagged > 0) AS mixed_domains"),
        )
        .filter("flagged_pages > 0 AND unflagged_pages > 0")
    )


def _count_rows_per_domain(
    page_events: DataFrame, view: View, output_column: str
) -> DataFrame:
    agg_func = min_by if view.table.keep == "first" else max_by
    return (
        page_events.filter(meets_requirements(view.needs))
        .groupBy(*view.table.key)
        .agg(agg_func("domain", "arrival_seq").alias("domain"))
        .groupBy("domain")
        .agg(count("*").alias(output_column))
    )
