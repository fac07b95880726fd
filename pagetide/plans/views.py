"""Serving table definitions: the event filter, schema and aggregation for each table.

Counts are of deliveries, not distinct pages. "First" and "last" refer to arrival order, never to
creation time.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from pagetide.functions.times import HOUR, TimeRange, truncate_to_hour, add_duration
from pagetide.operators.joins import join_lookup
from pagetide.sinks.spec import TableSpec
from pagetide.sources.messages import (
    ARRIVAL_TYPE,
    EVENT_COLUMNS,
    normalize_landed_events,
)

# Maps each requirement a table can declare to the event column it checks.
REQUIREMENT_COLUMNS = {
    "domain": "domain",
    "time": "created_ts",
    "user": "user_id",
    "page": "page_id",
    "bot": "is_bot",
}


def meets_requirements(requirements: Iterable[str]) -> Column:
    """Build a predicate for all ``requirements``: ``bot`` requires a true flag, the others a non-null column."""
    conditions = [
        f"{REQUIREMENT_COLUMNS[req]} IS {'TRUE' if req == 'bot' else 'NOT NULL'}"
        for req in requirements
    ]
    return expr(" AND ".join(conditions))


@dataclass(frozen=True)
class View:
    """A serving table and the requirements (``needs``) an event must meet to be included.

    ``key_need`` is a requirement that exists only because a key cannot be null. Events that fail only
    this check are otherwise valid, so the stored table counts them in quarantined rows.
    """

    table: TableSpec
    needs: tuple[str, ...]
    key_need: str | None = None

    @property
    def name(self) -> str:
        """The name of the table."""
        return self.table.name

    @property
    def is_hourly(self) -> bool:
        """Whether the table is keyed by creation hour."""
        return self.table.time is not None

    @property
    def columns(self) -> list[str]:
        """The output columns, excluding the internal ``arrival`` column used to order deliveries."""
        return [name for name in self.table.columns if name != "arrival"]

    @property
    def event_columns(self) -> list[str]:
        """The event columns required to compute the table."""
        required_columns = {
            *self.table.columns,
            *(REQUIREMENT_COLUMNS[req] for req in self.needs),
        }
        if "created_at" in required_columns:
            required_columns.add("created_ts")
        return [name for name in EVENT_COLUMNS if name in required_columns]

    def entries(self, events: DataFrame) -> DataFrame:
        """Project each included or quarantined event to a table row, ready to be merged by key."""
        hour_start = truncate_to_hour("created_ts")
        derived = {
            "hour_window_start": hour_start,
            "time_window_start": hour_start,
            "time_window_end": add_duration(hour_start, HOUR),
            "created_at": col("created_ts"),
            **dict.fromkeys(self.table.summed, lit(1).cast("bigint")),
        }
        columns = [
            derived[name].alias(name) if name in derived else name
            for name in self.table.columns
        ]
        return events.filter(
            meets_requirements(req for req in self.needs if req != self.key_need)
        ).select(*columns)

    def keyed_entries(self, events: DataFrame) -> DataFrame:
        """Return :meth:`entries` without the quarantined rows."""
        return self.entries(events.filter(meets_requirements(self.needs)))

    def compute(self, events: DataFrame) -> DataFrame:
        """Compute the table from ``events`` without writing it."""
        return self.table.merge(self.keyed_entries(events)).select(*self.columns)


_WINDOW_COLUMNS = {"time_window_start": "timestamp", "time_window_end": "timestamp"}

PAGES_PER_DOMAIN_BY_HOUR = View(
    TableSpec(
        "pages_per_domain_by_hour",
        {"hour_window_start": "timestamp", "domain": "string", "page_count": "bigint"},
        key=("hour_window_start", "domain"),
        summed=("page_count",),
        time="hour_window_start",
    ),
    needs=("domain", "time"),
)

BOT_PAGES_PER_DOMAIN = View(
    TableSpec(
        "bot_pages_per_domain_summary",
        {**_WINDOW_COLUMNS, "domain": "string", "pages_by_bots": "bigint"},
        key=("time_window_start", "domain"),
        summed=("pages_by_bots",),
        time="time_window_start",
    ),
    needs=("domain", "time", "bot"),
)

TOP_USERS_HOURLY = View(
    TableSpec(
        "top_users_page_creation",
        {
            **_WINDOW_COLUMNS,
            "user_id": "string",
            "user_name": "string",
            "page_count": "bigint",
            "arrival": ARRIVAL_TYPE,
        },
        key=("time_window_start", "user_id"),
        summed=("page_count",),
        keep="first",
        time="time_window_start",
        folder_per="day",
        required="user_id",
    ),
    needs=("domain", "time", "user"),
    key_need="user",
)

DOMAINS = View(
    TableSpec(
        "domains",
        {
            "domain": "string",
            "created_at": "timestamp",
            "page_id": "string",
            "arrival": ARRIVAL_TYPE,
        },
        key=("domain",),
        keep="first",
    ),
    needs=("domain", "page"),
)

PAGES_BY_USER = View(
    TableSpec(
        "pages_by_user",
        {
            "user_id": "string",
            "page_id": "string",
            "page_title": "string",
            "domain": "string",
            "is_bot": "boolean",
            "arrival": ARRIVAL_TYPE,
        },
        key=("user_id", "page_id"),
        keep="last",
    ),
    needs=("user", "page"),
)

PAGE_COUNT_BY_DOMAIN = View(
    TableSpec(
        "page_count_by_domain",
        {"domain": "string", "page_count": "bigint"},
        key=("domain",),
        summed=("page_count",),
    ),
    needs=("domain", "page"),
)

# Page IDs are only unique within a domain, so this key drops a page whose ID another domain used first.
PAGE_BY_ID = View(
    TableSpec(
        "page_by_id",
        {
            "page_id": "string",
            "domain": "string",
            "page_title": "string",
            "arrival": ARRIVAL_TYPE,
        },
        key=("page_id",),
        keep="first",
    ),
    needs=("page",),
)

# The user name is part of the key so that no counts are lost when a user is renamed within an hour.
USER_ACTIVITY = View(
    TableSpec(
        "user_activity",
        {
            **_WINDOW_COLUMNS,
            "user_id": "string",
            "user_name": "string",
            "page_count": "bigint",
        },
        key=("time_window_start", "user_id", "user_name"),
        summed=("page_count",),
        time="time_window_start",
        folder_per="day",
        required="time_window_start",
    ),
    needs=("user", "page", "time"),
    key_need="time",
)

ALL_VIEWS = (
    PAGES_PER_DOMAIN_BY_HOUR,
    BOT_PAGES_PER_DOMAIN,
    TOP_USERS_HOURLY,
    DOMAINS,
    PAGES_BY_USER,
    PAGE_COUNT_BY_DOMAIN,
    PAGE_BY_ID,
    USER_ACTIVITY,
)

# Page lookup table without cross-domain ID collisions. Only maintained when requested by name.
PAGE_BY_DOMAIN_AND_ID = View(
    replace(PAGE_BY_ID.table, name="page_by_domain_and_id", key=("page_id", "domain")),
    needs=("domain", "page"),
)

# User activity for stores that reject null keys: one row per hour and user, with the latest user name.
USER_ACTIVITY_BY_ID = replace(
    USER_ACTIVITY,
    table=replace(
        USER_ACTIVITY.table,
        columns=TOP_USERS_HOURLY.table.columns,
        key=TOP_USERS_HOURLY.table.key,
        keep="last",
    ),
)

VIEWS_BY_NAME = {view.name: view for view in (*ALL_VIEWS, PAGE_BY_DOMAIN_AND_ID)}


def prefilter_events(events: DataFrame, view: View) -> DataFrame:
    """Filter a batch of ``events`` to a subset that produces the same result for ``view``.

    Finding the first row per key sorts the events, which is wasteful for the small domains table. For that view,
    a hash aggregation finds each domain's minimum landed offset and log append time, and only those events are kept.
    """
    if view is not DOMAINS:
        return events
    eligible = events.filter(meets_requirements(view.needs))
    offset = expr("IF(arrival.appended_at IS NULL, arrival.log_offset, NULL)")
    appended_at = col("arrival.appended_at")
    first_arrivals = eligible.groupBy("domain").agg(
        F.min(offset).alias("first_place"), F.min(appended_at).alias("first_time")
    )
    is_first = (offset == col("first_place")) | (appended_at == col("first_time"))
    return (
        join_lookup(eligible, first_arrivals, ["domain"])
        .filter(is_first)
        .select(*events.columns)
    )


def compute_view(
    page_events: DataFrame, view: View, period: TimeRange | None = None
) -> DataFrame:
    """Compute ``view`` from landed events, pushing the ``period`` filter down to the scan for hourly views."""
    if view is DOMAINS:
        return view.compute(
            prefilter_events(normalize_landed_events(page_events), view)
        )
    events = (
        page_events.filter(period.holds("created_ts"))
        if period and view.is_hourly
        else page_events
    )
    return view.compute(events.withColumnRenamed("arrival_seq", "arrival"))
