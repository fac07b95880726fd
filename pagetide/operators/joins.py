"""Skew-tolerant joins between a large table and a lookup table of any size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with one row per key.

    The join is null-safe, and the join keys must have the same types on both sides.

    Adaptive query execution (AQE) broadcasts a small lookup table and otherwise splits skewed
    partitions. It does not split them when the join shares its partitioning with an upstream or
    downstream aggregation, which is the usual case. Joining on a hash of the keys prevents that sharing.
    """
    key_hash = xxhash64(*keys)
    key_struct = struct(*keys)
    hashed_lookup = lookup.withColumns({"_digest": key_hash, "_key": key_struct}).drop(
        *keys
    )
    # BETWEEN keeps the exact comparison out of the join keys, so rows are shuffled and sorted by the hash alone.
    join_condition = (key_hash == col("_digest")) & key_struct.between(
        col("_key"), col("_key")
    )
    return df.join(hashed_lookup, join_condition, how).drop("_digest", "_key")


def semi_join(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``lookup``, joining on all of the lookup's columns."""
    return join_lookup(df, lookup.distinct(), lookup.columns, "left_semi")
