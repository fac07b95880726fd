"""Query interface for the serving tables written by the aggregation job or a backfill."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from pagetide.functions.times import TimeRange, timestamp_literal
from pagetide.plans import views
from pagetide.plans.stored import read_stored_view
from pagetide.serving import answers, lookups, reports, responses
from pagetide.serving.lookback import (
    REPORT_HOURS,
    get_covering_period,
    get_settled_period,
)
from pagetide.sinks.keyed import KeyedTable

LOOKUP_VIEWS = (views.PAGE_BY_ID, views.PAGE_COUNT_BY_DOMAIN, views.PAGES_BY_USER)


class ServingTables:
    """The serving tables under ``root``. Each query reads only the dates or key it needs."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def table(self, view: views.View, period: TimeRange | None = None) -> DataFrame:
        """Read a table's current snapshot, filtered to ``period`` if the table is hourly."""
        if not KeyedTable(self._spark, self._root, view.table).exists():
            raise FileNotFoundError(f"{self._root} has no table {view.name}")
        return read_stored_view(self._spark, self._root, view, period)

    def pages_by_hour(self, as_of: datetime, hours: int = REPORT_HOURS) -> DataFrame:
        """Return page creation counts per domain for each hour of the lookback period."""
        period = get_settled_period(as_of, hours)
        return reports.pages_by_hour(
            self.table(views.PAGES_PER_DOMAIN_BY_HOUR, period), period
        )

    def bot_pages_by_domain(
        self, as_of: datetime, hours: int = REPORT_HOURS
    ) -> DataFrame:
        """Count bot-created pages per known domain in the lookback period."""
        period = get_settled_period(as_of, hours)
        bot_pages = self.table(views.BOT_PAGES_PER_DOMAIN, period)
        return reports.bot_pages_by_domain(bot_pages, self.table(views.DOMAINS), period)

    def top_users(
        self, as_of: datetime, hours: int = REPORT_HOURS, places: int = 20
    ) -> DataFrame:
        """Return the users who created the most pages in the lookback period."""
        period = get_settled_period(as_of, hours)
        return reports.top_users(
            self.table(views.TOP_USERS_HOURLY, period), period, places
        )

    def active_users(self, as_of: datetime, hours: int = REPORT_HOURS) -> DataFrame:
        """Return the users who created pages in each hour of the lookback period."""
        period = get_settled_period(as_of, hours)
        return reports.active_users(self.table(views.USER_ACTIVITY, period), period)

    def active_users_total(
        self, as_of: datetime, hours: int = REPORT_HOURS
    ) -> DataFrame:
        """Return the total page count per active user in the lookback period."""
        period = get_settled_period(as_of, hours)
        return reports.active_users_total(
            self.table(views.USER_ACTIVITY, period), period
        )

    def report_documents(
        self, as_of: datetime, hours: int = REPORT_HOURS, places: int = 20
    ) -> DataFrame:
        """Render the three hourly reports and the domain list as one JSON document each."""
        period = get_settled_period(as_of, hours)
        endpoints = explode(lit(list(responses.REPORT_ENDPOINTS)))
        requested_reports = self._question(
            endpoint=endpoints, range_end=timestamp_literal(period.end)
        )
        return responses.report_documents(
            requested_reports, lambda view: self.table(view, period), hours, places
        )

    def domains(self) -> DataFrame:
        """Return all domains with created pages, in sorted order."""
        return lookups.build_domain_list(self.table(views.PAGE_COUNT_BY_DOMAIN))

    def pages_by_user(self, user_id: str) -> DataFrame:
        """Return all pages created by a user, or an empty DataFrame for an unknown user."""
        return self.table(views.PAGES_BY_USER).filter(col("user_id") == user_id)

    def articles_count(self, domain: str) -> DataFrame:
        """Return one row with the domain's page count, which is 0 for an unknown domain."""
        counts = self.table(views.PAGE_COUNT_BY_DOMAIN).filter(col("domain") == domain)
        return lookups.lookup_article_counts(counts, self._question(domain=lit(domain)))

    def page(self, page_id: str) -> DataFrame:
        """Return one row with the page's domain and title, and a ``found`` flag."""
        pages = self.table(views.PAGE_BY_ID).filter(col("page_id") == page_id)
        return lookups.lookup_pages_by_id(pages, self._question(page_id=lit(page_id)))

    def lookup_answers(self, requests: DataFrame) -> DataFrame:
        """The JSON answers to a whole log of page, articles-count and pages-by-user requests."""
        return answers.lookup_answers(requests, self.table)

    def activity_answers(self, requests: DataFrame) -> DataFrame:
        """The JSON answers to a whole log of active-users requests."""
        ranges = lookups.get_requested_ranges(requests)
        period = get_covering_period(ranges, col("lookback_hours"))
        return answers.activity_answers(self.table(views.USER_ACTIVITY, period), ranges)

    def _question(self, **columns: Column) -> DataFrame:
        return self._spark.range(1, numPartitions=1).select(
            *(value.alias(name) for name, value in columns.items())
        )
