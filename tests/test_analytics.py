"""Test analytics with no SQL equivalent against brute-force results or small datasets with known patterns."""

from __future__ import annotations

import json
import random
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from pagetide.analytics import networks
from pagetide.analytics.campaigns import find_campaigns
from pagetide.analytics.creators import find_unflagged_bursts
from pagetide.analytics.identities import aggregate_anonymous_networks
from pagetide.functions.times import MINUTE
from pagetide.quality.log_health import profile_fields
from pagetide.sources.tables import page_events
from tests.damaged_json import generate_mutated_json, parse_json_type
from tests.support import NOON, AppendableLog, at, as_multiset, events, collect_rows

NULL_EVENT = dict.fromkeys(
    ["created_ts", "domain", "user_id", "user_name", "is_bot", "page_id", "page_title"]
)


def test_pagerank_matches_random_walk_stationary_distribution(spark, awkward):
    events_df = page_events(spark, str(awkward))
    rows = sorted(
        collect_rows(
            events_df.select("user_id", "created_ts", "arrival_seq", "domain").dropna()
        )
    )
    domains = sorted({row[3] for row in rows})
    transition_counts = np.zeros((len(domains), len(domains)))
    for previous, current in pairwise(rows):
        if previous[0] == current[0] and previous[3] != current[3]:
            transition_counts[
                domains.index(previous[3]), domains.index(current[3])
            ] += 1
    uniform = np.full(len(domains), 1 / len(domains))
    transition_matrix = np.array(
        [
            0.85 * row / row.sum() + 0.15 * uniform if row.any() else uniform
            for row in transition_counts
        ]
    )

    ranks = sorted(collect_rows(networks.compute_domain_pagerank(events_df)))
    assert [row[:3] for row in ranks] == list(
        zip(domains, transition_counts.sum(axis=0), transition_counts.sum(axis=1))
    )
    assert [row[3] for row in ranks] == pytest.approx(
        uniform @ np.linalg.matrix_power(transition_matrix, 500), abs=1e-9
    )


def test_pagerank_is_uniform_without_domain_transitions(spark):
    events_df = events(
        spark,
        [{"domain": "a", "user_id": "1"}, {"domain": "b", "user_id": "2"}, NULL_EVENT],
    )
    assert as_multiset(networks.compute_domain_pagerank(events_df)) == as_multiset(
        [("a", 0, 0, 0.5), ("b", 0, 0, 0.5)]
    )


def test_bot_active_across_communities_does_not_merge_them(spark):
    clusters = {
        "north": ["north", "north", "north-books", "north-words"],
        "south": ["south", "south", "south-words"],
    }
    edges = [
        (f"{cluster}-{n}", domain)
        for cluster, domains in clusters.items()
        for n in range(6)
        for domain in domains
    ]
    edges += [
        ("bot", domain) for domains in clusters.values() for domain in domains
    ] * 50
    edges += [
        ("hermit", "island"),
        ("homebody", "north"),
        (None, "south"),
        ("bot", None),
    ]
    members_df = networks.communities(
        events(spark, [{"user_id": user, "domain": domain} for user, domain in edges])
    )

    domains_df = members_df.filter("member_kind = 'domain'").select(
        "member", "community"
    )
    expected = {
        domain: cluster for cluster, domains in clusters.items() for domain in domains
    }
    assert dict(collect_rows(domains_df)) == {**expected, "island": "island"}
    human_rows = [("north", f"north-{n}", 4, 3, 1) for n in range(6)] + [
        ("south", f"south-{n}", 3, 2, 1) for n in range(6)
    ]
    bot_rows = [("north", "bot", 200, 3, 2), ("south", "bot", 150, 2, 2)]
    assert as_multiset(
        members_df.filter("member_kind = 'creator'").drop("member_kind")
    ) == as_multiset(human_rows + bot_rows)


def test_campaigns_span_accounts_and_domains_but_split_on_gaps_and_ignore_duplicates(
    spark,
):
    def make_page(title, seconds, **fields):
        return {"page_title": title, "created_ts": at(seconds=seconds), **fields}

    multi_account = [make_page(f"Village_{n}", 60 * n, is_bot=True) for n in range(8)]
    multi_account += [
        make_page(
            f"Village_{n}", 60 * n, user_id=None, user_name="192.0.2.1", domain="b"
        )
        for n in range(8, 12)
    ]
    after_gap = [make_page(f"Village_{n}", 3_600 + n) for n in range(9)]
    redelivered = [make_page("Lake_1", n, page_id="same") for n in range(20)]
    auto_numbered = [make_page(f"Q{n}", n, user_id=f"person-{n}") for n in range(20)]
    bulk_import = [make_page(f"Q{n}", n, user_id="importer") for n in range(100, 110)]
    rows = [
        *multi_account,
        *after_gap,
        *redelivered,
        *auto_numbered,
        *bulk_import,
        NULL_EVENT,
    ]

    campaigns_df = find_campaigns(events(spark, rows))
    assert campaigns_df.select("campaign_id").distinct().count() == 2
    assert as_multiset(campaigns_df.drop("campaign_id")) == as_multiset(
        [
            ("Village_#", NOON, at(minutes=11), 12, 8, 2, "1", 2, "a"),
            ("Q#", at(seconds=100), at(seconds=109), 10, 0, 1, "importer", 1, "a"),
        ]
    )


def test_campaign_templates_support_word_wildcards(spark):
    names = [
        f"{first}{second}land" for first in "ABCÉ" for second in string.ascii_lowercase
    ]
    rivers = [
        {"page_title": f"List_of_rivers_of_{name}", "created_ts": at(seconds=n)}
        for n, name in enumerate(names)
    ]
    seasons = [
        {"page_title": f"{1990 + n} {name} season"} for n, name in enumerate(names[:10])
    ]
    unrelated = [
        {"page_title": title}
        for name in names
        for title in (name, f"{name} and {name[::-1]}")
    ]
    campaigns_df = find_campaigns(
        events(spark, [*rivers, *seasons, *unrelated])
    ).select("template", "ended_at", "page_count")
    assert as_multiset(campaigns_df) == as_multiset(
        [("List_of_rivers_of_*", at(seconds=103), 104), ("# * season", NOON, 10)]
    )


def test_burst_counts_are_exact_across_time_bucket_boundaries(spark):
    rng = random.Random(6)
    timestamps_by_user = {
        str(user): [
            at(seconds=10 * rng.randrange(-70, 70), microseconds=rng.choice([-1, 0, 0]))
            for _ in range(size)
        ]
        for user, size in enumerate([5, 60, 100, 100, 400])
    }
    expected = []
    for user, timestamps in timestamps_by_user.items():
        window_counts = {
            start: sum(start <= ts < start + MINUTE for ts in timestamps)
            for start in sorted(timestamps)
        }
        peak_start = max(window_counts, key=window_counts.get)
        if window_counts[peak_start] >= 10:
            expected.append(
                (user, window_counts[peak_start], peak_start, len(timestamps))
            )

    rows = [
        {"user_id": user, "created_ts": ts}
        for user, timestamps in timestamps_by_user.items()
        for ts in timestamps
    ]
    assert 0 < len(expected) < len(timestamps_by_user)
    assert as_multiset(
        find_unflagged_bursts(events(spark, [*rows, NULL_EVENT]))
    ) == as_multiset(expected)


def test_anonymous_ip_addresses_are_grouped_by_subnet(spark):
    # These IP addresses are synthetic test data.
    names = [
        "192.0.2.1",
        "192.0.2.1",
        "192.0.2.100",
        "2001:db8:0:1:0:0:0:a",
        "2001:0DB8:0:1::A",
        "2001:db8::1:F:0:0:1",
    ]
    names += [
        "2001:db8::1",
        "::",
        "fe80::",
        "SomeBot",
        "192.0.2.256",
        "1::2::3",
        "1:2:3:4::5:6:7:8",
        "",
        None,
    ]
    events_df = events(
        spark,
        [
            *({"user_id": None, "user_name": name} for name in names),
            {"user_name": "192.0.2.9"},
        ],
    )
    assert as_multiset(
        aggregate_anonymous_networks(events_df).select(
            "network", "page_count", "address_count"
        )
    ) == as_multiset(
        [
            ("192.0.2.0/24", 3, 2),
            ("2001:DB8:0:1::/64", 3, 2),
            ("2001:DB8:0:0::/64", 1, 1),
            ("0:0:0:0::/64", 1, 1),
            ("FE80:0:0:0::/64", 1, 1),
            (None, 6, 0),
        ]
    )


def test_field_profile_matches_reference_json_parser(spark, tmp_path):
    # These edge-case and malformed messages are synthetic test data.
    edge_cases = [
        '{"a":1,"a":{"b":1,"b":"x"}}',
        '{"1":-1.5e3,"\\u0061":" 0","q\\":":"{"}',
        '{"a":01}',
        '{"a":1.}',
        "[{}]",
    ]
    edge_cases.append('{"meta.domain":"x","meta":{"domain":"y"}}')
    texts = [
        *edge_cases,
        json.dumps({"comment": 'long \\"' * 20_000}),
        *generate_mutated_json(500),
    ]
    type_names = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    expected = Counter()
    for fields in (json.loads(text) for text in texts if parse_json_type(text) is dict):
        nested_fields = [
            (f"{name}.{k}", v)
            for name, value in fields.items()
            if type(value) is dict
            for k, v in value.items()
        ]
        expected.update(
            {
                (path, type_names.get(type(value), "null"))
                for path, value in [*fields.items(), *nested_fields]
            }
        )

    log = AppendableLog(spark, tmp_path / "log")
    log.append(*(text.encode() for text in texts))
    assert {
        (path, json_type): count
        for path, json_type, count, *_ in collect_rows(profile_fields(log.read()))
    } == expected
