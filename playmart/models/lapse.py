"""User churn prediction."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.calendars import find_main_day_range
from playmart.star.events import PAID_LEVEL, filter_dated_user_events
from playmart.storage.scratch import materialize


def predict_churn_risk(
    logs: DataFrame, as_of: date, horizon_days: int = 21, n_snapshots: int = 4
) -> DataFrame:
    """Predict the ``risk`` that each user seen before ``as_of`` has no event in the next horizon.

    A logistic regression is trained on earlier user snapshots whose horizon ended before
    ``as_of``. Later events are used only for ``lapsed``, the ground truth for evaluation.

    If the history is shorter than two horizons, training uses half its length as the horizon,
    which still ranks users but overestimates their risk. If the training set is empty or has only
    one class, every user gets the same risk: the smoothed churn rate.

    Args:
        n_snapshots: Maximum number of training snapshots per user, taken a week apart. Each
            snapshot's features cover the user's full history up to that date.
    """
    if horizon_days < 1 or n_snapshots < 1:
        raise ValueError("the horizon and the number of training dates must be above 0")
    daily_activity = materialize(
        filter_dated_user_events(logs)
        .groupBy("user_id", F.date_diff(F.lit(as_of), "event_date").alias("age"))
        .agg(
            F.count("*").alias("events"),
            F.max(F.col("level") == PAID_LEVEL).alias("paid"),
        )
    )
    ages = find_main_day_range(
        dict(daily_activity.filter("age > 0").groupBy("age").sum("events").collect())
    )
    training_horizon = min(horizon_days, max(len(ages) // 2, 1))
    min_offset = max(ages.start - 1, 0) + training_horizon
    horizons = {0: horizon_days} | {
        min_offset + 7 * n: training_horizon for n in range(n_snapshots)
    }
    snapshots = materialize(_histories(daily_activity, horizons))
    snapshots = snapshots.withColumns(
        {
            "features": array_to_vector(F.array(*_feature_columns())),
            "label": F.col("lapsed").cast("int"),
        }
    )
    training = snapshots.filter(F.col("setback") > 0)
    current = snapshots.filter(F.col("setback") == 0)

    n_examples, n_churned = training.agg(F.count("*"), F.count_if("lapsed")).first()
    if n_churned in (0, n_examples):
        # Fitting requires both classes, so fall back to the Laplace-smoothed base rate.
        base_rate = (n_churned + 1) / (n_examples + 2)
        return current.select("user_id", F.lit(base_rate).alias("risk"), "lapsed")
    # With so few features, iteratively reweighted least squares converges in a few passes.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.01, maxIter=10, tol=0.01, predictionCol="risk"
    )
    return (
        regression.fit(training).transform(current).select("user_id", "risk", "lapsed")
    )


def _histories(daily_activity: DataFrame, horizons: dict[int, int]) -> DataFrame:
    """Aggregate each user's prior activity and churn label at each snapshot.

    ``horizons`` maps a snapshot's offset into the past (``setback``) to its horizon, both in days.
    """
    horizon_map = F.create_map(
        *(F.lit(value) for pair in horizons.items() for value in pair)
    )
    age = F.col("age")
    past_age = F.when(age > 0, age)
    return (
        daily_activity.select("*", F.explode(horizon_map).alias("setback", "horizon"))
        .withColumn("age", age - F.col("setback"))
        .groupBy("user_id", "setback")
        .agg(
            F.min(past_age).alias("days_away"),
            F.max(past_age).alias("days_known"),
            F.count(past_age).alias("active_days"),
            F.count_if(age.between(1, 7)).alias("active_last_week"),
            F.count_if(age.between(1, 28)).alias("active_last_month"),
            F.sum(F.when(age > 0, F.col("events"))).alias("events"),
            F.count_if((age > 0) & F.col("paid")).alias("paid_days"),
            (F.count_if(age.between(1 - F.col("horizon"), 0)) == 0).alias("lapsed"),
        )
        .filter(F.col("active_days") > 0)
    )


def _feature_columns() -> list[Column]:
    active_days = F.col("active_days")
    avg_gap_days = (F.col("days_known") - F.col("days_away") + 7) / active_days
    return [
        F.log("days_away"),
        F.log1p(F.col("days_away") / avg_gap_days),
        F.log(avg_gap_days),
        F.log1p("active_last_week"),
        F.log1p("active_last_month"),
        F.log(F.col("events") / active_days),
        F.col("paid_days") / active_days,
    ]
