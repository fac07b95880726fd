"""Merge a load of landed events into rows stored by a previous run and report the changes.

Each job bootstraps a keyed table under ``root`` from the stored rows, then merges the events into
it. Loads are idempotent: reapplying the same ``load_id`` is a no-op.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from pagetide.operators.joins import join_lookup
from pagetide.plans import views
from pagetide.sinks.commits import WriteId
from pagetide.sinks.keyed import KeyedTable
from pagetide.sinks.spec import TableSpec
from pagetide.sources.messages import min_arrival_sentinel, normalize_landed_events

_BOOTSTRAP_WRITE_ID = WriteId("stored-rows")

COMPACTED_COUNTS = TableSpec(
    "compacted_hourly_counts",
    {
        "hour_window_start": "timestamp",
        "domain": "string",
        "page_count": "bigint",
        "batch_id": "bigint",
        "versions": "bigint",
    },
    key=("hour_window_start", "domain"),
    summed=("versions",),
    keep="last",
    order="batch_id",
    time="hour_window_start",
)

# The page-by-id view, extended with each page's event count from the load that inserted it.
COUNTED_DIRECTORY = views.View(
    replace(
        views.PAGE_BY_ID.table,
        columns={**views.PAGE_BY_ID.table.columns, "deliveries": "bigint"},
        summed=("deliveries",),
    ),
    needs=views.PAGE_BY_ID.needs,
)


def bootstrap_table(stored: DataFrame, view: views.View, root: str) -> KeyedTable:
    """Seed the view's table with ``stored`` rows, ordered before any event. No-op if already bootstrapped."""
    table = KeyedTable(stored.sparkSession, root, view.table)
    table.load(
        stored.withColumn("arrival", min_arrival_sentinel()), _BOOTSTRAP_WRITE_ID
    )
    return table


def merge_user_pages(
    stored: DataFrame, page_events: DataFrame, root: str, load_id: str
) -> DataFrame:
    """Upsert user pages (last write wins). ``outcome`` is inserted, updated or unchanged."""
    view = views.PAGES_BY_USER
    table = bootstrap_table(stored, view, root)
    table.load(
        view.entries(normalize_landed_events(page_events)), _make_load_write_id(load_id)
    )

    values = struct("page_title", "domain", "is_bot")
    previous_values = stored.select(*view.table.key, values.alias("before"))
    outcome = when(col("before").isNull(), "inserted").when(
        col("before") == values, "unchanged"
    )
    merged = table.read().join(previous_values, list(view.table.key), "left")
    return merged.select(*view.columns, outcome.otherwise("updated").alias("outcome"))


def merge_pages(
    stored: DataFrame, page_events: DataFrame, root: str, load_id: str
) -> DataFrame:
    """Insert new page ids (first write wins). Return each page with an ``inserted`` flag and ``ignored_events`` count."""
    table = bootstrap_table(
        stored.withColumn("deliveries", lit(0)), COUNTED_DIRECTORY, root
    )
    table.insert_absent(
        COUNTED_DIRECTORY.entries(normalize_landed_events(page_events)),
        _make_load_write_id(load_id),
    )

    # Inserted rows already have their event count, so only pre-existing rows need a join.
    pages = table.read()
    columns = views.PAGE_BY_ID.columns
    event_counts = page_events.groupBy("page_id").count()
    existing = pages.filter("deliveries = 0").join(event_counts, "page_id", "left")
    inserted = pages.filter("deliveries > 0")
    return existing.selectExpr(
        *columns, "false AS inserted", "coalesce(count, 0) AS ignored_events"
    ).unionByName(
        inserted.selectExpr(
            *columns, "true AS inserted", "deliveries - 1 AS ignored_events"
        )
    )


def merge_domains(
    stored: DataFrame, page_events: DataFrame, root: str, load_id: str
) -> DataFrame:
    """Insert new domains. ``status`` is new, active, or silent (no events in this load)."""
    view = views.DOMAINS
    table = bootstrap_table(stored, view, root)
    # Nearly all events belong to existing domains; exclude them before sorting for each domain's first event.
    new_domain_events = join_lookup(
        page_events, stored.select("domain"), ["domain"], "left_anti"
    )
    table.insert_absent(
        view.entries(normalize_landed_events(new_domain_events)),
        _make_load_write_id(load_id),
    )

    valid_events = page_events.filter(views.meets_requirements(view.needs))
    last_arrivals = valid_events.groupBy("domain").agg(
        F.max("arrived_at").alias("last_arrived_at")
    )
    status = (
        when(col("last_arrived_at").isNull(), "silent")
        .when(col("arrival") == min_arrival_sentinel(), "active")
        .otherwise("new")
    )
    return (
        table.read()
        .join(last_arrivals, "domain", "left")
        .select(*view.columns, status.alias("status"), "last_arrived_at")
    )


def merge_counts(
    count_writes: DataFrame, page_events: DataFrame, root: str, load_id: str
) -> DataFrame:
    """Add events to the latest hourly counts in ``count_writes``, regardless of how late they arrived."""
    view = views.PAGES_PER_DOMAIN_BY_HOUR
    latest_counts = count_writes.groupBy(*view.table.key).agg(
        max_by("page_count", "batch_id").alias("page_count")
    )
    table = bootstrap_table(latest_counts, view, root)
    table.load(
        view.entries(normalize_landed_events(page_events)), _make_load_write_id(load_id)
    )

    counts = with_previous_count(table.read(), latest_counts, "stored_count")
    return counts.selectExpr(
        *view.table.key,
        "stored_count",
        "page_count - stored_count AS added_count",
        "page_count",
    )


def compact_writes(count_writes: DataFrame, root: str) -> KeyedTable:
    """Compact per-batch totals to the latest total per key. A retried batch counts as one version."""
    table = KeyedTable(count_writes.sparkSession, root, COMPACTED_COUNTS)
    table.replace(count_writes.distinct().withColumn("versions", lit(1)))
    return table


def with_previous_count(
    counts: DataFrame, previous_counts: DataFrame, output_col: str
) -> DataFrame:
    """Add each key's hourly count from ``previous_counts`` as ``output_col``, defaulting to 0."""
    join_keys = list(views.PAGES_PER_DOMAIN_BY_HOUR.table.key)
    joined = counts.join(
        previous_counts.select(
            *join_keys, col("page_count").cast("bigint").alias(output_col)
        ),
        join_keys,
        "left",
    )
    return joined.fillna({output_col: 0}).select(*join_keys, output_col, "page_count")


def _make_load_write_id(load_id: str) -> WriteId:
    return WriteId(f"load-{load_id}")
