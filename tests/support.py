"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagetide.sources.logs import ParquetLog
from pagetide.sources.tables import SCHEMAS

NOON = datetime(2024, 1, 15, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(**offset)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with a flat schema from dicts or tuples."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [
            r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r))
            for r in rows
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame with a flat schema from dicts or tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_event_rows(rows: Iterable[Mapping]) -> list[dict]:
    """Build landed event rows in the given order. Missing fields get defaults, including a unique page ID."""
    defaults = {
        "arrived_at": NOON,
        "created_ts": NOON,
        "domain": "a",
        "user_id": "1",
        "user_name": "Ann",
    }
    return [
        {
            **defaults,
            "arrival_seq": n,
            "is_bot": False,
            "page_id": f"p{n}",
            "page_title": "Title",
            **row,
        }
        for n, row in enumerate(rows)
    ]


def events(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a ``page_events`` DataFrame using :func:`make_event_rows`."""
    return make_df(spark, SCHEMAS["page_events"], make_event_rows(rows))


def message(**overrides: object) -> dict:
    """Build a processed message from defaults and ``overrides``. Pass ``None`` to omit a field."""
    defaults = {
        "domain": "a",
        "created_at": NOON,
        "user_id": "1",
        "user_name": "Ann",
        "is_bot": False,
    }
    fields = {**defaults, "page_id": "p", "page_title": "Title", **overrides}
    return {name: value for name, value in fields.items() if value is not None}


def make_raw_message(
    domain: str = "a", created_at: datetime = NOON, page_id: int = 1
) -> dict:
    """Build a typical raw message in the feed's nested format."""
    return {
        "meta": {"domain": domain, "dt": created_at.isoformat()},
        "performer": {"user_id": 1, "user_text": "Ann", "user_is_bot": False},
        "page_id": page_id,
        "page_title": "Title",
    }


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to UTC and rounding floats."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts without normalizing their values."""
    return df.toArrow().to_pylist()


def as_multiset(result: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(
        collect_rows(result) if isinstance(result, (DataFrame, pa.Table)) else result
    )


def run_sql(data_dir: Path, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = data_dir / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_result(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, non-nested column types and rows match, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    flat_columns = [
        field.name for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    assert [actual[name].type for name in flat_columns] == [
        expected[name].type for name in flat_columns
    ]
    actual_rows = as_multiset(actual)
    expected_rows = as_multiset(expected)
    unexpected = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert (unexpected, missing) == ([], [])


def compute_in_parallel(
    request: pytest.FixtureRequest, compute: Callable[[str], object]
) -> dict[str, Future]:
    """Compute a result for the ``name`` parameter of every selected test that uses the requesting fixture.

    Small Spark jobs spend most of their time waiting, so they finish much sooner concurrently than sequentially.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in dependent_tests)
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(compute, name) for name in names}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plans of all Parquet writes within a ``with`` block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans


def failing(df: DataFrame) -> DataFrame:
    """Add a filter that raises when ``df`` is evaluated, simulating a mid-job failure."""
    return df.filter(
        f"assert_true(xxhash64({', '.join(df.columns)}) = 0, 'interrupted') IS NULL"
    )


def drain(query: StreamingQuery) -> None:
    """Block until all input is processed. Waits twice, as the first wait can return on a stale source poll."""
    query.processAllAvailable()
    query.processAllAvailable()


def uncommit_last_batch(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Override a Spark session config for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


class AppendableLog:
    """A Parquet log directory that tests can append files to between streaming runs."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        folder.mkdir()
        self.path = str(folder)
        self._spark = spark
        self._next_offset = 0

    def append(
        self, *messages: Mapping | bytes | None, appended_at: datetime = NOON
    ) -> None:
        """Append a Parquet file with one record per message."""
        values = [
            (
                json.dumps(m, default=datetime.isoformat).encode()
                if isinstance(m, Mapping)
                else m
            )
            for m in messages
        ]
        records = [
            (0, offset, appended_at, value)
            for offset, value in enumerate(values, self._next_offset)
        ]
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        temp_file = Path(self.path, "_draft")
        pq.write_table(make_arrow_table(SCHEMAS["processed_log"], records), temp_file)
        temp_file.rename(temp_file.with_name(f"{self._next_offset}.parquet"))
        self._next_offset += len(records)

    def stream(self) -> DataFrame:
        """Read the log as a streaming DataFrame."""
        return ParquetLog(self.path).stream(self._spark)

    def read(self) -> DataFrame:
        """Read the log as a batch DataFrame."""
        return ParquetLog(self.path).read(self._spark)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value
