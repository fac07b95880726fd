"""Forecast each domain's hourly page count from its mean level and its daily and weekly seasonality.

The model is a per-domain ridge regression on two daily harmonics and a weekend term. The terms are
orthogonal over whole days, so each coefficient is computed from one sum and all domains are fitted in
a single aggregation, without zero-filling empty hours. Shrinkage increases with a domain's relative
variance, so a domain with only occasional bursts gets a nearly flat forecast.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    sequence,
)

from pagetide.functions.times import (
    EPOCH,
    HOUR,
    TimeRange,
    to_time_bucket,
    time_bucket_start,
)

_HOURS_PER_WEEK = 168


class _SeasonalTerm(NamedTuple):
    """A regressor's value for each hour of the week, and the prior variance of its level-normalised coefficient."""

    values: list[float]
    prior: float

    def at(self, bucket_col: str) -> Column:
        weekly_values = expr(
            f"array({', '.join(f'{value!r}D' for value in self.values)})"
        )
        return get(weekly_values, pmod(bucket_col, lit(_HOURS_PER_WEEK)).cast("int"))


def _build_seasonal_terms() -> list[_SeasonalTerm]:
    week_hours = range(_HOURS_PER_WEEK)
    daily_terms = [
        _SeasonalTerm(
            [trig_fn(math.tau * harmonic * hour / 24) for hour in week_hours], prior
        )
        for harmonic, prior in ((1, 0.2), (2, 0.01))
        for trig_fn in (math.cos, math.sin)
    ]
    return [
        *daily_terms,
        _SeasonalTerm(
            [float((EPOCH + hour * HOUR).weekday() >= 5) for hour in week_hours], 0.01
        ),
    ]


def hourly_counts(page_events: DataFrame, period: TimeRange) -> DataFrame:
    """Count the events in ``period`` by ``domain`` and hourly bucket (``slot``), omitting empty hours."""
    events = page_events.filter(col("domain").isNotNull() & period.holds("created_ts"))
    return events.groupBy(
        "domain", to_time_bucket("created_ts", HOUR).alias("slot")
    ).count()


def forecast(
    page_events: DataFrame, training: TimeRange, horizon: TimeRange
) -> DataFrame:
    """Return ``forecast`` and ``actual`` counts for each hour in ``horizon`` and each domain active in ``training``."""
    num_hours = len(training.hour_slots)
    if num_hours == 0 or num_hours % 24 or not horizon.hour_slots:
        raise ValueError(
            "training must cover whole days and the horizon at least one hour"
        )
    terms = [_centre_term(term, training) for term in _build_seasonal_terms()]

    count = col("count").cast("double")
    moments = (
        hourly_counts(page_events, training)
        .groupBy("domain")
        .agg(
            (F.sum(count) / num_hours).alias("level"),
            (F.sum(count * count) / num_hours).alias("mean_square"),
            array(*(F.sum(count * term.at("slot")) for term in terms)).alias(
                "products"
            ),
        )
    )
    relative_variance = greatest(col("mean_square") / col("level") ** 2 - 1, lit(1e-9))
    seasonal_effects = [
        col("products")[index]
        / (_sum_of_squares(term, training) + relative_variance / term.prior)
        * term.at("slot")
        for index, term in enumerate(terms)
    ]
    horizon_buckets = sequence(
        lit(horizon.hour_slots[0]).cast("bigint"), lit(horizon.hour_slots[-1])
    )
    return (
        moments.withColumn("slot", explode(horizon_buckets))
        .join(hourly_counts(page_events, horizon), ["domain", "slot"], "left")
        .select(
            "domain",
            time_bucket_start(col("slot"), HOUR).alias("hour_start"),
            coalesce("count", lit(0)).alias("actual"),
            greatest(sum(seasonal_effects, col("level")), lit(0.0)).alias("forecast"),
        )
    )


def _centre_term(term: _SeasonalTerm, training: TimeRange) -> _SeasonalTerm:
    mean = sum(
        term.values[bucket % _HOURS_PER_WEEK] for bucket in training.hour_slots
    ) / len(training.hour_slots)
    return _SeasonalTerm([value - mean for value in term.values], term.prior)


def _sum_of_squares(term: _SeasonalTerm, training: TimeRange) -> float:
    return sum(
        term.values[bucket % _HOURS_PER_WEEK] ** 2 for bucket in training.hour_slots
    )
