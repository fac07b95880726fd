"""The JSON answers to lookups and active-users requests, misses and empty answers included.

A list of any length is cut into numbered parts, each a whole document, so no answer has to fit one row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    explode_outer,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from pagetide.functions.json_text import to_compact_json
from pagetide.functions.times import floor_div
from pagetide.operators.joins import join_lookup, semi_join
from pagetide.operators.numbering import numbered
from pagetide.plans import views
from pagetide.serving import lookups
from pagetide.serving.reports import to_activity_entries
from pagetide.serving.responses import render_page_list_documents
from pagetide.workspace import materialize

PART_SIZE = 100

_NOT_FOUND_BODY = '{"error":"Page not found"}'
_RANGE_KEY = ["range_end", "lookback_hours"]


def lookup_answers(
    requests: DataFrame,
    load_view: Callable[[views.View], DataFrame],
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Build a ``response`` per ``part_number`` for each distinct lookup ``endpoint`` and ``path_key`` in ``requests``.

    ``load_view`` returns the rows of a serving table.
    """

    def get_requested_keys(endpoint: str, key_column: str) -> DataFrame:
        keys = requests.filter(col("endpoint") == endpoint).select(
            col("path_key").alias(key_column)
        )
        return keys.dropna().distinct()

    part_number = lit(1).cast("bigint")
    page_response = when(
        col("found"), to_compact_json(struct("page_id", "domain", "page_title"))
    ).otherwise(_NOT_FOUND_BODY)
    pages = lookups.lookup_pages_by_id(
        load_view(views.PAGE_BY_ID), get_requested_keys("page", "page_id")
    )
    counts = lookups.lookup_article_counts(
        load_view(views.PAGE_COUNT_BY_DOMAIN),
        get_requested_keys("articles-count", "domain"),
    )
    responses = {
        "page": pages.select("page_id", part_number, page_response),
        "articles-count": counts.select(
            "domain", part_number, to_compact_json(struct("domain", "article_count"))
        ),
        "pages-by-user": _render_page_lists(
            load_view(views.PAGES_BY_USER),
            get_requested_keys("pages-by-user", "user_id"),
            part_size,
        ),
    }
    endpoint_dfs = [df.select(lit(endpoint), "*") for endpoint, df in responses.items()]
    return reduce(DataFrame.union, endpoint_dfs).toDF(
        "endpoint", "path_key", "part_number", "response"
    )


def activity_answers(
    user_activity: DataFrame, ranges: DataFrame, part_size: int = PART_SIZE
) -> DataFrame:
    """Build a paginated ``response`` for each ``range_end`` and ``lookback_hours``, ordered by hour, ID and name.

    Ranges overlap heavily, so entries are sorted, numbered and serialized once for all of them. Each range
    then maps to consecutive row numbers, and each of its parts is a slice of two adjacent chunks.
    """
    entries = numbered(
        to_activity_entries(user_activity),
        ["hour_start", "id", asc_nulls_last("name")],
        "number",
    )
    hour_bounds = entries.groupBy("hour_start").agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    )
    range_bounds = (
        lookups.join_hours_to_ranges(hour_bounds, ranges)
        .groupBy(*_RANGE_KEY)
        .agg(F.min("first"), F.max("last"))
    )
    part_start = col("start")
    parts = (
        ranges.join(range_bounds.toDF(*_RANGE_KEY, "first", "last"), _RANGE_KEY, "left")
        .withColumn("start", explode_outer(sequence("first", "last", lit(part_size))))
        .withColumn("chunk", floor_div(part_start, part_size))
    )
    part_length = least(col("last") - part_start + 1, lit(part_size))
    part_entries = F.slice(
        "texts", (part_start % part_size + 1).cast("int"), part_length.cast("int")
    )
    return join_lookup(
        parts.hint("rebalance"),
        _build_overlapping_chunks(entries, part_size),
        ["chunk"],
        "left",
    ).select(
        *_RANGE_KEY,
        coalesce(floor_div(part_start - col("first"), part_size) + 1, lit(1)).alias(
            "part_number"
        ),
        concat(lit("["), concat_ws(",", part_entries), lit("]")).alias("response"),
    )


def _build_overlapping_chunks(entries: DataFrame, chunk_size: int) -> DataFrame:
    """Collect the JSON ``texts`` of each ``chunk`` of ``chunk_size`` numbered entries, followed by the next chunk's."""
    chunk_index = floor_div(col("number"), chunk_size)
    entry_json = to_compact_json(struct("id", "name", "page_count"))
    return (
        entries.select("number", entry_json.alias("text"))
        .withColumn("chunk", explode(array(chunk_index - 1, chunk_index)))
        .groupBy("chunk")
        .agg(sort_array(collect_list(struct("number", "text")))["text"].alias("texts"))
    )


def _render_page_lists(
    pages_by_user: DataFrame, users: DataFrame, part_size: int
) -> DataFrame:
    pages = materialize(semi_join(pages_by_user, users), "wanted-pages")
    empty_body = to_compact_json(
        struct("user_id", array().cast("array<string>").alias("pages"))
    )
    empty_responses = lookups.find_users_without_pages(pages, users).select(
        "user_id", lit(1), empty_body
    )
    return (
        render_page_list_documents(pages, part_size)
        .drop("page_count")
        .union(empty_responses)
    )
