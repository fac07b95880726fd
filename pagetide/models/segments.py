"""K-means segmentation of creators by page count, domain count and active hours."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from pagetide.functions.times import HOUR, to_time_bucket
from pagetide.workspace import materialize

FEATURE_COLUMNS = ("page_count", "domain_count", "active_hours")


def creator_measures(page_events: DataFrame) -> DataFrame:
    """Count the events, distinct domains and distinct active hours for each creator."""
    return (
        page_events.dropna(subset=["user_id", "created_ts"])
        .groupBy("user_id", "domain", to_time_bucket("created_ts", HOUR).alias("hour"))
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("page_count"),
            count_distinct("domain").alias("domain_count"),
            count_distinct("hour").alias("active_hours"),
        )
    )


def segment_creators(
    page_events: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each creator's features and ``segment``, numbered from 0 in order of increasing volume.

    Features are log-transformed and standardised before clustering. Many creators have identical
    features, so the model is fitted on the distinct points, weighted by creator count.
    """
    creators = materialize(creator_measures(page_events), "creator-measures")
    weighted_points = materialize(
        creators.groupBy(*FEATURE_COLUMNS).count(), "creator-points"
    )
    num_segments = min(num_segments, weighted_points.count())
    if num_segments < 2:
        return creators.withColumn("segment", lit(0))

    features = _build_scaled_log_features(creators)
    # On small inputs, a lower initSteps can produce too few initial centres, which makes the fit fail.
    kmeans = KMeans(
        k=num_segments,
        initSteps=num_segments,
        seed=seed,
        weightCol="count",
        maxIter=100,
        tol=1e-3,
    )
    model = kmeans.fit(weighted_points.withColumn("features", features))
    cluster_volumes = [centre[0] for centre in model.clusterCenters()]
    clusters_by_volume = sorted(
        range(len(cluster_volumes)), key=cluster_volumes.__getitem__
    )
    segment = (array_position(lit(clusters_by_volume), col("prediction")) - 1).cast(
        "int"
    )
    predictions = model.transform(creators.withColumn("features", features))
    return predictions.select(*creators.columns, segment.alias("segment"))


def _build_scaled_log_features(creators: DataFrame) -> Column:
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    stats = creators.agg(
        *(struct(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    z_scores = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]
    return array_to_vector(array(*z_scores))
