"""Forecast daily listens per location.

A forecast is a location's level times a weekday factor. A single location has too few listens to
estimate weekly seasonality, so the factors are pooled across locations. The level is an
exponentially weighted mean whose half-life is tuned on the most recent days of the history.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import is_valid_epoch_ms, utc_date
from playmart.operators.calendars import split_day_ranges
from playmart.operators.sets import filter_not_null
from playmart.star.events import is_listen
from playmart.storage.scratch import materialize

# Candidate half-lives, in days, for the level's exponential weights.
HALF_LIVES = (7, 14, 28, 56)
# Longer gaps across the whole log are treated as missing data rather than zero listens.
MAX_GAP_DAYS = 7
# Number of most recent days held out to select the half-life.
VALIDATION_DAYS = 14


@dataclass(frozen=True)
class _WeeklySeasonality:
    """Ages of the days covered by the log, and weekday factors indexed by age modulo 7.

    A day's age is 1 for the day before the forecast starts, and 0 or less within the forecast.
    """

    ages: list[int]
    factors: list[float]

    @classmethod
    def of(cls, history: DataFrame) -> _WeeklySeasonality:
        totals = dict(history.groupBy("age").sum("listens").collect())
        # Add age 0 so that a short gap just before the forecast counts as days with zero listens.
        ages = [
            age
            for days in split_day_ranges([0, *totals], MAX_GAP_DAYS)
            for age in days
            if age
        ]
        weights = {age: 0.5 ** ((age - ages[0]) / max(HALF_LIVES)) for age in ages}
        ages_by_weekday = [
            [age for age in ages if age % 7 == day and weights[age]] for day in range(7)
        ]
        if not all(ages_by_weekday):
            return cls(ages, [1.0] * 7)
        means = [
            fmean(
                [totals.get(age, 0) for age in weekday_ages],
                [weights[age] for age in weekday_ages],
            )
            for weekday_ages in ages_by_weekday
        ]
        return cls(ages, [mean / fmean(means) for mean in means])

    def factor(self) -> Column:
        return F.lit(self.factors)[F.pmod("age", F.lit(7))]

    def level(self, half_life: int, holdout_days: int = 0) -> Column:
        """Aggregate to a seasonally adjusted, weighted daily mean. Days with no listens are 0."""
        ages = self.ages[holdout_days:]
        min_age = min(ages, default=float("inf"))
        exposure = sum(
            0.5 ** ((age - min_age) / half_life) * self.factors[age % 7] for age in ages
        )
        relative_age = F.col("age") - min_age
        weight = F.when(
            relative_age >= 0, F.pow(0.5, relative_age / half_life)
        ).otherwise(0)
        return F.sum(F.col("listens") * weight) / (exposure or 1.0)


def forecast_listens(logs: DataFrame, start: date, days: int = 14) -> DataFrame:
    """Return each known location's daily ``forecast`` from ``start``, fitted on earlier dates.

    ``actual`` is the number of listens logged on that date, for comparison.
    """
    age = F.date_diff(F.lit(start), utc_date(F.col("ts"))).alias("age")
    daily_listens = materialize(
        filter_not_null(logs, "location")
        .filter(is_listen() & is_valid_epoch_ms(F.col("ts")))
        .groupBy("location", age)
        .agg(F.count("*").alias("listens"))
    )
    history = daily_listens.filter(F.col("age") > 0)
    seasonality = _WeeklySeasonality.of(history)
    return (
        history.groupBy("location")
        .agg(seasonality.level(_select_half_life(history, seasonality)).alias("level"))
        .withColumn("age", F.explode(F.sequence(F.lit(1 - days), F.lit(0))))
        .join(daily_listens.filter(F.col("age") <= 0), ["location", "age"], "left")
        .select(
            "location",
            F.date_sub(F.lit(start), "age").alias("event_date"),
            (F.col("level") * seasonality.factor()).alias("forecast"),
            F.coalesce("listens", F.lit(0)).alias("actual"),
        )
    )


def _select_half_life(history: DataFrame, seasonality: _WeeklySeasonality) -> int:
    """Select the half-life with the lowest squared validation error, the longest on ties.

    The sum of (level * factor - listens) ** 2 is expanded and its constant term dropped, so days
    without listens need no rows.
    """
    validation_ages = seasonality.ages[:VALIDATION_DAYS]
    squared_factors = sum(seasonality.factors[age % 7] ** 2 for age in validation_ages)
    is_validation = F.col("age").isin(validation_ages).cast("int")
    cross_term = F.sum(is_validation * F.col("listens") * seasonality.factor())
    levels = {
        f"error_{days}": seasonality.level(days, VALIDATION_DAYS) for days in HALF_LIVES
    }
    errors = (
        history.groupBy("location")
        .agg(
            *(
                (x * (x * squared_factors - 2 * cross_term)).alias(n)
                for n, x in levels.items()
            )
        )
        .agg(*(F.coalesce(F.sum(name), F.lit(0.0)) for name in levels))
        .first()
    )
    return min(
        zip(errors, HALF_LIVES, strict=True), key=lambda pair: (pair[0], -pair[1])
    )[1]
