"""Score anomalies in each creator's daily activity against creator and domain baselines.

Each day is described by a few features, and a baseline is the mean and variance of each feature. A
domain's baseline uses all creator-days for which it is the main domain. A creator's baseline is
leave-one-out, so an anomalous day cannot mask itself, and is shrunk towards the domain baseline
when the creator has few other days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    var_pop,
)

from pagetide.functions.times import (
    HOUR,
    to_utc_date,
    to_time_bucket,
    time_bucket_start,
)
from pagetide.operators.joins import join_lookup
from pagetide.operators.ranking import most_frequent
from pagetide.workspace import materialize

# Maps each feature column to its output label. Time of day uses a cyclical (cosine/sine) encoding.
_FEATURE_LABELS = {
    "volume": "volume",
    "pace": "pace",
    "reach": "reach",
    "numbering": "numbered_titles",
    "clock_x": "time_of_day",
    "clock_y": "time_of_day",
}
# Weight of the domain prior in a creator's baseline, as an equivalent number of days.
_PRIOR_DAYS = 3
# Added to every variance so that a tiny change in a constant feature does not inflate the score.
_VARIANCE_FLOOR = 0.05


def creator_days(page_events: DataFrame) -> DataFrame:
    """Return the main domain, page count and features for each creator and active day."""
    hourly_counts = (
        page_events.dropna(subset=["user_id", "domain", "created_ts"])
        .groupBy("user_id", "domain", to_time_bucket("created_ts", HOUR).alias("hour"))
        .agg(
            count("*").alias("pages"),
            count_if(col("page_title").rlike(r"\d")).alias("numbered"),
        )
        .withColumn("event_day", to_utc_date(time_bucket_start(col("hour"), HOUR)))
    )
    # Each creator-day is already reduced to one row per hour and domain. Both aggregations below share this shuffle.
    partitioned = hourly_counts.repartition("user_id", "event_day")
    per_domain = partitioned.groupBy("user_id", "event_day", "domain").agg(
        expr("sum(pages) AS pages"),
        expr("max(pages) AS busiest_hour"),
        expr("sum(numbered) AS numbered"),
        expr("sum(pages * cos(pmod(hour, 24) * pi() / 12)) AS clock_x"),
        expr("sum(pages * sin(pmod(hour, 24) * pi() / 12)) AS clock_y"),
    )
    return per_domain.groupBy("user_id", "event_day").agg(
        most_frequent("domain", "pages").alias("main_domain"),
        expr("sum(pages) AS page_count"),
        expr("ln(sum(pages)) AS volume"),
        expr("ln(max(busiest_hour)) AS pace"),
        expr("ln(count(*)) AS reach"),
        expr("sum(numbered) / sum(pages) AS numbering"),
        expr("sum(clock_x) / sum(pages) AS clock_x"),
        expr("sum(clock_y) / sum(pages) AS clock_y"),
    )


def score_daily_anomalies(page_events: DataFrame) -> DataFrame:
    """Return one row per creator and active day, with anomaly scores against both baselines.

    ``own_score`` and ``domain_score`` are root mean squares of the feature z-scores, so a typical
    day scores about 1 or less. ``score`` is their geometric mean, which is high only if the day is
    anomalous against both baselines. ``main_departure`` is the feature that deviates most from the
    creator's baseline, and ``baseline_days`` is the number of days in that baseline.
    """
    daily_features = materialize(creator_days(page_events), "creator-days")
    domain_baselines = daily_features.groupBy("main_domain").agg(
        *(avg(feature).alias(f"{feature}_mean") for feature in _FEATURE_LABELS),
        *(var_pop(feature).alias(f"{feature}_variance") for feature in _FEATURE_LABELS),
    )
    # Each window partition holds only one row per active day.
    user_window = Window.partitionBy("user_id")
    leave_one_out = {
        "baseline_days": count("*").over(user_window) - 1,
        **{
            f"{feature}_sum": F.sum(feature).over(user_window) - col(feature)
            for feature in _FEATURE_LABELS
        },
        **{
            f"{feature}_squares": F.sum(col(feature) ** 2).over(user_window)
            - col(feature) ** 2
            for feature in _FEATURE_LABELS
        },
    }
    with_baselines = join_lookup(
        daily_features.withColumns(leave_one_out),
        materialize(domain_baselines, "habits"),
        ["main_domain"],
    )
    deviations = with_baselines.withColumns(
        {
            f"{feature}_own": _squared_own_deviation(feature)
            for feature in _FEATURE_LABELS
        }
    )
    own_score = _root_mean_square(
        [col(f"{feature}_own") for feature in _FEATURE_LABELS]
    )
    domain_score = _root_mean_square(
        [
            _squared_deviation(feature, f"{feature}_mean", f"{feature}_variance")
            for feature in _FEATURE_LABELS
        ]
    )
    labelled_deviations = [
        struct(col(f"{feature}_own").alias("size"), lit(label).alias("word"))
        for feature, label in _FEATURE_LABELS.items()
    ]
    return deviations.select(
        "user_id",
        "event_day",
        "main_domain",
        "page_count",
        "baseline_days",
        greatest(*labelled_deviations)["word"].alias("main_departure"),
        own_score.alias("own_score"),
        domain_score.alias("domain_score"),
    ).withColumn("score", expr("sqrt(own_score * domain_score)"))


def _squared_deviation(feature: str, mean: str, variance: str) -> Column:
    return expr(f"pow({feature} - ({mean}), 2) / ({variance} + {_VARIANCE_FLOOR})")


def _squared_own_deviation(feature: str) -> Column:
    effective_days = f"(baseline_days + {_PRIOR_DAYS})"
    mean = f"({feature}_sum + {_PRIOR_DAYS} * {feature}_mean) / {effective_days}"
    mean_square = f"({feature}_squares + {_PRIOR_DAYS} * ({feature}_variance + pow({feature}_mean, 2))) / {effective_days}"
    return _squared_deviation(feature, mean, f"{mean_square} - pow({mean}, 2)")


def _root_mean_square(squares: list[Column]) -> Column:
    return sqrt(sum(squares[1:], squares[0]) / len(squares))
