"""Page analytics: title prefixes, cross-domain titles and stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    sha2,
    sort_array,
    struct,
    when,
)

from pagetide.functions.times import seconds_between
from pagetide.operators.ranking import first_per_key, top_n_per_group
from pagetide.workspace import materialize

_PAGE_KEYS = ["page_id", "domain"]


def compute_prefix_shares(page_events: DataFrame) -> DataFrame:
    """Break down each domain's distinct pages by title prefix (text before the first colon, empty if none)."""
    prefix = expr("left(page_title, instr(page_title, ':') - 1)")
    events = page_events.dropna(subset=_PAGE_KEYS).withColumn("title_prefix", prefix)
    counts = materialize(
        first_per_key(events, _PAGE_KEYS, "arrival_seq", ["title_prefix", "is_bot"])
        .groupBy("domain", "title_prefix")
        .agg(count("*").alias("page_count"), count_if("is_bot").alias("bot_pages")),
        "prefix-counts",
    )
    totals = counts.groupBy("domain").agg(F.sum("page_count").alias("total"))
    return counts.join(totals, "domain").selectExpr(
        *counts.columns, "page_count / total AS domain_share"
    )


def find_shared_titles(page_events: DataFrame) -> DataFrame:
    """Find titles that occur on multiple domains, listing the domains in order of first creation."""
    # The first aggregation leaves at most one row per title and domain, which bounds the collect_list size.
    return (
        page_events.dropna(subset=["domain", "page_title", "created_ts"])
        .groupBy("page_title", "domain")
        .agg(F.min("created_ts").alias("started"))
        .withColumn("domain_count", count("*").over(Window.partitionBy("page_title")))
        .filter("domain_count > 1")
        .groupBy("page_title", "domain_count")
        .agg(
            sort_array(collect_list(struct("started", "domain")))["domain"].alias(
                "domains"
            ),
            F.min("started").alias("first_created"),
            seconds_between(F.min("started"), F.max("started")).alias("spread_seconds"),
        )
    )


def stratified_sample(page_events: DataFrame, size: int = 10) -> DataFrame:
    """Sample up to ``size`` bot pages and ``size`` non-bot pages per domain, using each page's first delivery.

    Pages are ranked by a hash of their domain and id, so the sample is deterministic and is not biased
    by duplicate deliveries. Titles are joined only for the sampled pages.
    """
    first_seq = F.min("arrival_seq")
    is_bot_page = first_seq.eqNullSafe(F.min(when(col("is_bot"), col("arrival_seq"))))
    pages = (
        page_events.dropna(subset=_PAGE_KEYS)
        .groupBy(*_PAGE_KEYS)
        .agg(first_seq.alias("arrival_seq"), is_bot_page.alias("by_bot"))
    )
    stratum_keys = ["domain", "by_bot"]
    sampled_pages = top_n_per_group(
        pages,
        stratum_keys,
        [sha2(concat_ws("|", "domain", "page_id"), 256)],
        size,
        place="slot",
    )
    stratum_sizes = pages.groupBy(*stratum_keys).agg(count("*").alias("stratum_pages"))
    return (
        materialize(sampled_pages.join(stratum_sizes, stratum_keys), "sample")
        .join(page_events.select("arrival_seq", "page_title", "user_id"), "arrival_seq")
        .select(
            *stratum_keys, "slot", "page_id", "page_title", "user_id", "stratum_pages"
        )
    )
