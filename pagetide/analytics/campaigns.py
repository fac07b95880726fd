"""Detect campaigns: groups of pages created from the same title template in quick succession.

A template is a title with its numbers replaced by ``#``. If many such titles differ by a single word,
that word is replaced by the wildcard ``*``. A campaign may span accounts and domains. Templates with fewer
than three letters, such as a site's numbering scheme, are too generic to indicate coordination, so their
campaigns are detected per account. Anonymous creators are treated as accounts, identified by IP address.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    md5,
    posexplode,
    regexp_count,
    regexp_replace,
    split,
    struct,
    substring_index,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from pagetide.functions.times import MINUTE, to_time_bucket
from pagetide.operators.joins import join_lookup
from pagetide.operators.ranking import most_frequent
from pagetide.operators.sessions import with_session_start
from pagetide.workspace import materialize

_SERIES_KEYS = ["template", "sole_account"]
_CAMPAIGN_KEYS = [*_SERIES_KEYS, "started_at"]

# Match the boundaries between words and adjacent punctuation or separators in a title.
_WORD_CHARACTER = r"[\p{L}\p{M}]"
_WORD_BOUNDARY = rf"(?<={_WORD_CHARACTER})(?=[\p{{P}}\p{{Z}}])|(?<=[\p{{P}}\p{{Z}}])(?={_WORD_CHARACTER})"


def find_campaigns(
    page_events: DataFrame, gap: timedelta = 5 * MINUTE, min_pages: int = 10
) -> DataFrame:
    """Return one row per campaign of at least ``min_pages`` distinct pages with no pause longer than ``gap``.

    Each row includes the time range, the number of bot-flagged pages, the account and domain counts,
    and the most active account and domain.
    """
    activity = materialize(
        _aggregate_template_activity(page_events, gap, min_pages), "templated-work"
    )
    spans = activity.groupBy(*_SERIES_KEYS, "slot").agg(
        F.min("first").alias("span_start"),
        F.max("last").alias("span_end"),
        F.sum("pages").alias("pages"),
    )
    # Each series has one row per time bucket here, regardless of how many accounts are involved.
    session_pages = expr(
        "sum(pages) OVER (PARTITION BY template, sole_account, session_start)"
    )
    buckets = with_session_start(spans, _SERIES_KEYS, gap).withColumn(
        "run_pages", session_pages
    )
    campaign_buckets = buckets.filter(col("run_pages") >= min_pages).selectExpr(
        *_SERIES_KEYS, "slot", "session_start AS started_at"
    )
    return _summarize_campaigns(
        join_lookup(
            activity,
            materialize(campaign_buckets, "campaign-slots"),
            [*_SERIES_KEYS, "slot"],
        )
    )


def _infer_word_templates(normalized_titles: DataFrame, min_titles: int) -> DataFrame:
    """Map each normalized title (``form``) to its most common ``template`` with one wildcard word.

    A title needs at least three words or numbers, and a template must match at least ``min_titles`` distinct
    normalized titles. Candidate templates are generated per title and counted to avoid pairwise comparisons.
    """
    is_word = col("piece").rlike(_WORD_CHARACTER)
    template = expr(
        "concat_ws('', slice(pieces, 1, free), '*', slice(pieces, free + 2, size(pieces)))"
    )
    candidates = (
        normalized_titles.filter(
            regexp_count("form", lit(f"{_WORD_CHARACTER}+|#")) >= 3
        )
        .distinct()
        .withColumn("pieces", split("form", _WORD_BOUNDARY))
        .select("*", posexplode("pieces").alias("free", "piece"))
        .filter(is_word)
        .select("form", "free", xxhash64(template).alias("digest"))
    )
    frequent_templates = (
        candidates.groupBy("digest").count().filter(col("count") >= min_titles)
    )
    best_candidates = (
        join_lookup(candidates, frequent_templates, ["digest"])
        .groupBy("form")
        .agg(most_frequent("free", "count").alias("free"))
    )
    return best_candidates.withColumn("pieces", split("form", _WORD_BOUNDARY)).select(
        "form", template.alias("template")
    )


def _aggregate_template_activity(
    page_events: DataFrame, gap: timedelta, min_pages: int
) -> DataFrame:
    """Aggregate distinct pages by template, time bucket, account and domain."""
    is_distinctive = substring_index("template", ":", -1).rlike(r"(?:\p{L}\P{L}*+){3}")
    events = page_events.dropna(
        subset=["domain", "page_id", "page_title", "created_ts"]
    )
    events = events.withColumn("form", regexp_replace("page_title", r"\d+", "#"))
    return (
        join_lookup(
            events,
            _infer_word_templates(events.select("form"), min_pages),
            ["form"],
            "left",
        )
        .groupBy(
            coalesce("template", "form").alias("template"),
            coalesce("user_id", "user_name").alias("account"),
            "domain",
            "page_id",
        )
        .agg(F.min("created_ts").alias("created_ts"), bool_or("is_bot").alias("is_bot"))
        .groupBy(
            "template",
            "account",
            "domain",
            to_time_bucket("created_ts", gap).alias("slot"),
        )
        .agg(
            F.min("created_ts").alias("first"),
            F.max("created_ts").alias("last"),
            count("*").alias("pages"),
            count_if("is_bot").alias("bot_pages"),
        )
        .withColumn("sole_account", when(~is_distinctive, col("account")))
    )


def _summarize_campaigns(activity: DataFrame) -> DataFrame:
    """Aggregate activity per campaign, counting accounts and domains in a single pass."""
    member_stats = (
        activity.selectExpr(
            "*", "stack(2, account, NULL, NULL, domain) AS (by_account, on_domain)"
        )
        .groupBy(*_CAMPAIGN_KEYS, "by_account", "on_domain")
        .agg(
            F.max("last").alias("last"),
            F.sum("pages").alias("pages"),
            F.sum("bot_pages").alias("bot_pages"),
        )
    )
    campaigns = member_stats.groupBy(*_CAMPAIGN_KEYS).agg(
        F.max("last").alias("ended_at"),
        expr("sum(pages) FILTER (WHERE on_domain IS NOT NULL) AS page_count"),
        expr("sum(bot_pages) FILTER (WHERE on_domain IS NOT NULL) AS bot_pages"),
        count("by_account").alias("account_count"),
        most_frequent("by_account", "pages").alias("main_account"),
        count("on_domain").alias("domain_count"),
        most_frequent("on_domain", "pages").alias("main_domain"),
    )
    campaign_key = to_json(struct(*_SERIES_KEYS, unix_micros("started_at")))
    return campaigns.select(md5(campaign_key).alias("campaign_id"), "*").drop(
        "sole_account"
    )
