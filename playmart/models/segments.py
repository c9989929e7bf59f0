"""Segment listeners by play volume, artist variety, subscription level and time of day."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.sets import filter_not_null
from playmart.session import run_concurrently
from playmart.star.events import PAID_LEVEL
from playmart.storage.scratch import materialize

FEATURE_COLUMNS = ("log_plays", "variety", "paid_share", "evening_share")
EVENING_START_HOUR = 18


def listening_habits(plays: DataFrame) -> DataFrame:
    """Compute each user's log play count, distinct artists per play, and paid and evening shares."""
    play_count = F.count("*")
    return (
        filter_not_null(plays, "user_id", "start_ts")
        .groupBy("user_id")
        .agg(
            F.log(play_count).alias("log_plays"),
            (F.count_distinct("artist_id") / play_count).alias("variety"),
            (F.count_if(F.col("level") == PAID_LEVEL) / play_count).alias("paid_share"),
            (F.count_if(F.hour("start_ts") >= EVENING_START_HOUR) / play_count).alias(
                "evening_share"
            ),
        )
    )


def segment_listeners(
    plays: DataFrame, num_segments: int = 5, num_restarts: int = 6
) -> DataFrame:
    """Return each user's features and ``segment``, from k-means on the standardized features.

    K-means can converge to a poor local optimum, so fit several seeds and keep the lowest cost.
    """
    features = materialize(listening_habits(plays))
    stats = features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats, strict=True)
        if stddev
    ]
    if not scaled:
        return features.withColumn("segment", F.lit(0))

    vectors = features.withColumn("features", array_to_vector(F.array(*scaled)))
    make_kmeans = partial(
        KMeans, k=num_segments, maxIter=30, tol=0.01, predictionCol="segment"
    )
    fit_jobs = (
        partial(make_kmeans(seed=seed).fit, vectors) for seed in range(num_restarts)
    )
    best_model = min(
        run_concurrently(plays.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(vectors).drop("features")
