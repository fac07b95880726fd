"""Range joins implemented as equi-joins on grid cells to avoid a Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from pagetide.functions.times import (
    DAY,
    MICROSECOND,
    to_utc_date,
    micros_between,
    add_duration,
    to_time_bucket,
    time_bucket_start,
)
from pagetide.operators.joins import join_lookup

# Target shard size when a key's rows are split for the self-join.
ROWS_PER_SHARD = 1_000


def join_points_to_ranges(
    points: DataFrame, point: Column, ranges: DataFrame, low: Column, high: Column
) -> DataFrame:
    """Join ``points`` to ``ranges`` on ``low <= point < high``, where all three are integers.

    Each range is assigned to the grid whose cell width is the next power of two above its length.
    It overlaps at most two cells there, so the cost does not depend on its length. Each point is
    looked up once per grid in use, of which there are at most 63.
    """
    gridded_ranges = (
        ranges.withColumns({"_low": low.cast("bigint"), "_high": high.cast("bigint")})
        .filter("_low < _high")
        .withColumn("_grid", expr("length(bin(_high - _low))"))
    )
    range_cells = expr(
        "sequence(shiftright(_low, _grid), shiftright(_high - 1, _grid))"
    )
    gridded_points = (
        points.withColumns(
            {
                "_point": point.cast("bigint"),
                "_grids": gridded_ranges.agg(collect_set("_grid")).scalar(),
            }
        )
        .withColumn("_grid", explode("_grids"))
        .withColumn("_cell", expr("shiftright(_point, _grid)"))
    )
    return (
        gridded_ranges.withColumn("_cell", explode(range_cells))
        .join(gridded_points, ["_grid", "_cell"])
        .filter("_low <= _point AND _point < _high")
        .select(*ranges.columns, *points.columns)
    )


def build_day_overlap_filter(
    rows: DataFrame, time: str, reach: timedelta, start: str, end: str, end_date: str
) -> Column:
    """Build a predicate matching ``start`` to ``end`` intervals within ``reach`` of any day in ``rows[time]``.

    The bounds are literals, which enables file skipping, and partition pruning if the table is partitioned
    by ``end_date``. An outlier timestamp that is years off does not cause a scan of the years in between.
    """
    # Collects at most one row per calendar day.
    days = {
        day
        for (day,) in rows.select(to_time_bucket(time, DAY))
        .dropna()
        .distinct()
        .collect()
    }
    range_starts, range_ends = (
        sorted(day for day in days if day + step not in days) for step in (-1, 1)
    )

    def overlaps_days(first_day: int, last_day: int) -> Column:
        low = add_duration(time_bucket_start(lit(first_day), DAY), -reach)
        high = add_duration(time_bucket_start(lit(last_day + 1), DAY), reach)
        overlaps = (
            (col(end) >= low)
            & (col(start) < high)
            & (col(end_date) >= to_utc_date(low))
        )
        return (
            overlaps & (col(end_date) <= to_utc_date(high))
            if start == end
            else overlaps
        )

    return _any_of([lit(False), *map(overlaps_days, range_starts, range_ends)])


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree. A chain of thousands would overflow the planner's stack."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


def self_join_within_interval(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    reach: timedelta,
    unlike: str,
    is_new: str = "true",
) -> DataFrame:
    """Pair rows with the same key that differ in ``unlike`` and have distinct timestamps at most ``reach`` apart.

    At least one row in each pair satisfies ``is_new``. Returns the keys and the structs ``earlier`` and
    ``later``. The cost scales with the number of output pairs: a row is compared only with rows in its own
    and the previous time bucket, skipping pairs that share the key's dominant timestamp or ``unlike``
    value and pairs in which neither row is new. Hot keys are sharded (salted) across tasks.
    """
    candidates = _with_pivot_flags(rows, keys, time, unlike, is_new)
    # Wrapping the keys in a struct makes the join null-safe.
    key_struct = struct(*keys).alias("_key")
    payload = struct(*(name for name in rows.columns if name not in keys))
    bucket = to_time_bucket(time, reach)
    earlier = candidates.select(
        key_struct,
        payload.alias("earlier"),
        bucket.alias("_slot"),
        "_traits",
        pmod(xxhash64(payload), "_shards").alias("_shard"),
    )
    later = (
        candidates.withColumn("_slot", explode(array(bucket - 1, bucket)))
        .select(key_struct, payload.alias("later"), "_slot", "_traits", "_shards")
        .withColumn(
            "_traits",
            explode(expr("filter(sequence(0, 7), other -> (other & _traits) = 0)")),
        )
        .withColumn("_shard", explode(expr("sequence(0, _shards - 1)")))
    )
    return (
        earlier.join(later, ["_key", "_slot", "_traits", "_shard"])
        .filter(
            micros_between(f"earlier.{time}", f"later.{time}").between(
                1, reach // MICROSECOND
            )
        )
        .filter(col(f"earlier.{unlike}") != col(f"later.{unlike}"))
        .select("_key.*", "earlier", "later")
    )


def _with_pivot_flags(
    rows: DataFrame, keys: Sequence[str], time: str, unlike: str, is_new: str
) -> DataFrame:
    """Keep keys that vary in both ``time`` and ``unlike``, adding a ``_shards`` count and a ``_traits`` bitmask.

    Two bits record which of the two columns match a pivot row chosen pseudo-randomly for each key, so a
    value shared by nearly all of the key's rows is very likely to be flagged. The third bit marks old rows.
    """
    max_shards = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_stats = rows.groupBy(*keys).agg(
        ((F.min(time) < F.max(time)) & (F.min(unlike) < F.max(unlike))).alias(
            "_varies"
        ),
        least(ceil(count("*") / ROWS_PER_SHARD), lit(max_shards)).alias("_shards"),
        min_by(struct(time, unlike), xxhash64(time, unlike)).alias("_drawn"),
    )
    bitmask = expr(
        f"int({time} = _drawn.{time}) + 2 * int({unlike} = _drawn.{unlike}) + 4 * int(NOT ({is_new}))"
    )
    return join_lookup(rows, key_stats.filter("_varies"), keys).withColumn(
        "_traits", bitmask
    )
