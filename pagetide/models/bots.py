"""Train a bot classifier using account flags as labels, and score accounts on behavioural features only."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_repeat, col, count, count_if, expr, lit

from pagetide.functions.times import HOUR, MINUTE, to_time_bucket
from pagetide.workspace import cached

# Accounts with fewer events have too little activity for meaningful features.
MIN_EVENTS = 5

# Features are derived only from timestamps and titles, never from IDs, names or flags.
_FEATURES = (
    "ln(page_count)",
    "ln(page_count / active_minutes)",
    "ln(page_count / active_hours)",
    "rapid_pages / page_count",
    "numbered_pages / page_count",
    "rapid_numbered_pages / page_count",
)


def build_account_features(page_events: DataFrame) -> DataFrame:
    """Return ``page_count``, ``features`` and the ``flagged`` label for accounts with at least ``MIN_EVENTS`` events."""
    minute_counts = (
        page_events.dropna(subset=["user_id", "created_ts"])
        .groupBy(
            "user_id",
            to_time_bucket("created_ts", HOUR).alias("hour"),
            to_time_bucket("created_ts", MINUTE),
        )
        .agg(
            count("*").alias("pages"),
            count_if(col("page_title").rlike(r"\d")).alias("numbered"),
            count_if("is_bot").alias("bot_pages"),
        )
    )
    account_stats = minute_counts.groupBy("user_id").agg(
        expr("sum(pages) AS page_count"),
        expr("count(*) AS active_minutes"),
        expr("count(DISTINCT hour) AS active_hours"),
        expr("sum(IF(pages >= 3, pages, 0)) AS rapid_pages"),
        expr("sum(numbered) AS numbered_pages"),
        expr("sum(IF(pages >= 3, numbered, 0)) AS rapid_numbered_pages"),
        expr("sum(bot_pages) > 0 AS flagged"),
    )
    features = array_to_vector(array(*map(expr, _FEATURES))).alias("features")
    return account_stats.filter(col("page_count") >= MIN_EVENTS).select(
        "user_id", "page_count", "flagged", features
    )


def train(page_events: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on the accounts in ``page_events`` and save it to a new path.

    One all-zero example per class is added as a prior. This has negligible effect on real data and
    keeps the model well defined when the training set is empty or contains no bots.
    """
    zero_vector = array_to_vector(array_repeat(lit(0.0), len(_FEATURES)))
    prior = page_events.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double"), zero_vector
    )
    examples = build_account_features(page_events).select(
        col("flagged").cast("double").alias("label"), "features"
    )
    with cached(examples.union(prior)) as training_data:
        LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training_data).save(
            model_path
        )


def score(page_events: DataFrame, model_path: str) -> DataFrame:
    """Predict each account's ``bot_score``, from 0 to 1, using the saved model."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        build_account_features(page_events)
    )
    return predictions.select(
        "user_id",
        "page_count",
        "flagged",
        vector_to_array("probability")[1].alias("bot_score"),
    )
