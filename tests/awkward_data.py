"""A small edge-case dataset with many ties, nulls, boundary timestamps and malformed messages.

All of it, including the corrupt JSON, is synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from pagetide.sources.tables import SCHEMAS
from tests.support import make_arrow_table

DOMAINS = [
    "a.example",
    "a.example",
    "a.example",
    "A.example",
    "a.example ",
    "",
    "\uff5e",
    "\U0001f600",
    None,
]
USERS = ["7", "7", "7", "9", "10", "007", "", "person", "visitor", None]
TITLES = [
    "Plain",
    "File:Pic 1",
    "File:a:b",
    ":lead",
    "",
    'q"\\\t/',
    "e\u0301",
    "\u00e9",
    "\U0001f600:x",
    None,
]
FLAGS = [True, False, False, None]

_BASE_TIMESTAMPS = [
    *(datetime(2024, 1, 15, hour, tzinfo=UTC) for hour in (0, 5, 5, 6, 10, 11)),
    datetime(2024, 1, 14, 5, tzinfo=UTC),
    datetime(2024, 1, 8, tzinfo=UTC),
    datetime(2024, 1, 8, 18, tzinfo=UTC),
    datetime(2024, 1, 5, 6, tzinfo=UTC),
    datetime(2023, 12, 19, tzinfo=UTC),
    datetime(2023, 12, 18, 1, tzinfo=UTC),
    datetime(2024, 1, 16, tzinfo=UTC),
]
_OUTLIER_TIMESTAMPS = [
    datetime(*parts, tzinfo=UTC)
    for parts in [(1970, 1, 1), (1969, 12, 31, 23, 30), (2034, 1, 1)]
]
_TIME_OFFSETS = [0, 0, 0, 0, 1, 30, 60, 300, 1800, 3600, 7200, 28800]
_MALFORMED_MESSAGES = [
    None,
    "",
    " \t\n",
    "null",
    "[1]",
    "42",
    '"text"',
    '{"domain":"cut',
    '{"page_id":1}{"page_id":2}',
    "{}",
    "no",
]


def write_tables(data_dir: Path, tables: dict[str, list], files: int = 1) -> Path:
    """Write each table under ``data_dir`` as ``files`` Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir()
        for index in range(files):
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])[index::files]),
                table_dir / f"{index}.parquet",
            )
    return data_dir


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate the rows for every table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    requests = [generator.request(request_id) for request_id in range(150)]
    written_keys = [
        (
            generator.randrange(5),
            generator.choice(_BASE_TIMESTAMPS),
            generator.choice(DOMAINS[:-1]),
        )
        for _ in range(90)
    ]
    writes = {key: generator.randrange(9) for key in written_keys}
    return {
        "feed_frames": [
            (
                n,
                generator.moment(),
                generator.frame_type(),
                generator.text(generator.raw()),
            )
            for n in range(400)
        ],
        "input_log": generator.log(
            [generator.text(generator.raw()) for _ in range(300)]
        ),
        "processed_log": generator.log(
            [generator.text(generator.flat()) for _ in range(700)]
        ),
        "page_events": [
            generator.event(seq)
            for seq in generator.sample(range(-5_000, 5_000), 1_500)
        ],
        "api_requests": requests + requests[:30],
        "stored_user_pages": [
            (
                user_id,
                str(page_id),
                generator.choice(TITLES),
                generator.choice(DOMAINS),
                generator.choice(FLAGS),
            )
            for user_id in ("7", "", "gone")
            for page_id in range(30)
        ],
        "stored_pages": [
            (str(page_id), generator.choice(DOMAINS), generator.choice(TITLES))
            for page_id in range(-5, 20)
        ],
        "stored_domains": [
            ("a.example", None, None),
            ("closed.example", _BASE_TIMESTAMPS[0], "1"),
            ("", _BASE_TIMESTAMPS[1], "2"),
        ],
        "hourly_count_writes": [
            (*key, count)
            for key, count in writes.items()
            for _ in range(generator.randint(1, 2))
        ],
    }


class _RandomDataGenerator(random.Random):
    def moment(self) -> datetime:
        offset = timedelta(
            seconds=self.choice(_TIME_OFFSETS),
            microseconds=self.choice([0, 0, 0, -1, 1]),
        )
        return self.choice(_BASE_TIMESTAMPS) + offset

    def created(self) -> datetime | None:
        return (
            self.choice([*_OUTLIER_TIMESTAMPS, None, None])
            if self.random() < 0.1
            else self.moment()
        )

    def time_text(self) -> str | None:
        timestamp = self.created()
        if timestamp is None:
            return self.choice(
                [None, "", "soon", "15/01/2024 10h", "2024-02-30T10:00:00Z"]
            )
        tz = timezone(timedelta(minutes=self.choice([0, 0, 345, -480])))
        return (
            timestamp.astimezone(tz)
            .isoformat()
            .replace("+00:00", self.choice(["Z", "", "+00:00"]))
        )

    def page_id(self) -> str | None:
        return (
            self.choice([None, "", "007"])
            if self.random() < 0.15
            else str(self.randrange(120))
        )

    def user(self) -> tuple[str | None, str | None, bool | None]:
        if self.random() < 0.2:
            numeric_id = self.randrange(100, 160)
            return (
                str(numeric_id),
                self.choice([f"n{numeric_id}", f"n{numeric_id + 1}", "", None]),
                self.choice([False, None]),
            )
        user_id = self.choice(USERS)
        user_name = self.choice(
            [f"N{user_id}", f"N{user_id}", f"n{user_id} ", "", None]
        )
        return user_id, user_name, self.choice(FLAGS) and user_id != "person"

    def event(self, seq: int) -> tuple:
        domain = self.choice(DOMAINS)
        title = self.choice(TITLES)
        return (
            seq,
            self.moment(),
            self.created(),
            domain,
            *self.user(),
            self.page_id(),
            title,
        )

    def flat(self) -> dict:
        user_id, user_name, is_bot = self.user()
        fields = {
            "domain": self.choice(DOMAINS),
            "created_at": self.time_text(),
            "created_ts": "ignored",
            "user_id": 7 if user_id == "7" and self.random() < 0.5 else user_id,
            "user_name": user_name,
            "is_bot": self.choice([is_bot, is_bot, is_bot, "true", 1]),
            "page_title": self.choice(TITLES),
            "page_id": self.choice([self.page_id(), self.randrange(120)]),
        }
        return {
            name: value
            for name, value in fields.items()
            if value is not None or self.random() < 0.5
        }

    def raw(self) -> dict:
        get_field = self.flat().get
        meta = {
            "domain": get_field("domain"),
            "dt": get_field("created_at"),
            "id": self.choice(["m", 5, None]),
        }
        performer = {
            "user_is_bot": get_field("is_bot"),
            "user_id": get_field("user_id"),
            "user_text": get_field("user_name"),
        }
        return {
            "origin": {"domain": "elsewhere.example", "hops": [{"domain": 1.5}]},
            "meta": (
                meta if self.random() < 0.9 else self.choice([None, "text", [meta]])
            ),
            "performer": performer if self.random() < 0.9 else "someone",
            "page_title": get_field("page_title"),
            "page_id": get_field("page_id"),
        }

    def text(self, message: dict) -> str | None:
        return (
            self.choice(_MALFORMED_MESSAGES)
            if self.random() < 0.1
            else json.dumps(message, ensure_ascii=self.random() < 0.5)
        )

    def frame_type(self) -> str | None:
        return (
            "message" if self.random() < 0.9 else self.choice(["Message", "ping", None])
        )

    def log(self, messages: list[str | None]) -> list[tuple]:
        values = [message and message.encode() for message in messages] + [
            b'{"domain":"\xff","page_id":1}'
        ]
        positions = self.sample(
            [
                (partition, offset)
                for partition in range(3)
                for offset in range(len(values) // 2)
            ],
            len(values),
        )
        return [
            (*position, self.moment(), value)
            for position, value in zip(positions, values)
        ]

    def request(self, request_id: int) -> tuple:
        endpoint = self.choice(
            ["page", "pages-by-user", "articles-count", "active-users", "other", None]
        )
        keys = {"page": [self.page_id(), "7 "], "pages-by-user": USERS}.get(
            endpoint, DOMAINS
        )
        hours = self.choice([None, -3, 0, 1, 6, 24, 100_000, 2**31 - 1])
        now_text = self.choice([None, self.time_text()])
        return (
            request_id,
            self.moment(),
            endpoint,
            self.choice([*keys, "unknown"]),
            hours,
            now_text,
        )
