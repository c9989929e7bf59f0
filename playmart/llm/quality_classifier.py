"""Learned quality scoring: calibrated kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), so training only
requires the normal equations. Tasks aggregate these over all labelled rows, and their size depends
only on the number of features. Aggregating per fold yields out-of-fold scores for every row at no
extra cost, and isotonic regression calibrates those scores into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm import corpus
from playmart.llm.text_stats import text_metrics, text_statistics
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize

THRESHOLD = 0.7
ROWS_PER_TASK = 20_000

_FOLDS = 5
_SCORE_STEPS = 500


@dataclass(frozen=True)
class FourierFeatures:
    """Maps profiles to random Fourier features for a Gaussian kernel, plus an intercept term."""

    centre: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, profiles: pa.ListArray) -> np.ndarray:
        inputs = profiles.flatten().to_numpy().reshape(len(profiles), len(self.centre))
        angles = (inputs - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(inputs), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` for the ``features``, and the calibration curve points."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: list[float]
    probabilities: list[float]


def profile_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``profile``, the model's input vector for its full text.

    The result is materialized, so training and scoring share a single scan of the texts. Null text
    is treated as empty and yields an all-zero profile. Other columns are ignored.
    """

    def build_profile(stats: Column) -> Column:
        n_words = stats["n_words"]
        metrics = text_metrics(stats)
        unbounded = [n_words, F.try_divide(n_words, stats["n_lines"])]
        unbounded += [metrics.pop("word_length"), metrics.pop("symbols")]
        values = [*map(F.log1p, unbounded), *metrics.values()]
        return F.array(*(F.coalesce(value, F.lit(0.0)) for value in values))

    profile = corpus.let(text_statistics(corpus.text_or_empty()), build_profile)
    return materialize(
        corpus.prepare_texts(docs).select("doc_id", profile.alias("profile"))
    )


def train_quality(
    profiles: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    n_frequencies: int = 128,
    bandwidth: float = 1.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel | None:
    """Fit a model to all labelled profiles, or return None if there are none.

    Null ids, null labels and ids with conflicting labels are excluded from training. Duplicate rows
    count once. Single-class labels produce a model with a constant score.

    Args:
        labels: ``doc_id`` and ``label_column``, which is 1 for good and 0 for bad.
        n_frequencies: Number of random frequencies; each yields a sine and a cosine feature.
        bandwidth: Kernel bandwidth, in units of the typical distance of a standardised profile
            from the mean.
    """
    valid_labels = materialize(corpus.binary_labels(labels, label_column))
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(_FOLDS)).alias("fold")
    examples = materialize(
        lookup_join(profiles, valid_labels, "doc_id")
        .distinct()
        .select("profile", "label", fold)
    )
    if not (count := examples.count()):
        return None
    features = _sample_fourier_features(examples, n_frequencies, bandwidth, seed)
    examples = examples.repartition(math.ceil(count / ROWS_PER_TASK))
    equations = _build_normal_equations(examples, features)
    total = equations.sum(axis=0)
    weights_by_fold = np.stack(
        [_solve_ridge(total - held_out, l2_penalty) for held_out in equations]
    )
    curve = fit_isotonic_curve(_score_bins(examples, features, weights_by_fold))
    return QualityModel(features, _solve_ridge(total, l2_penalty), *curve)


def score_quality(
    profiles: DataFrame, model: QualityModel | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return one row per profile: ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 or 0).

    Scores at or above the threshold are predicted good. Duplicate rows and null ids are preserved,
    and empty input yields empty output. If ``model`` is None, every score is 0.5.
    """

    @F.arrow_udf("double")
    def predict_probability(batch: pa.Array) -> pa.Array:
        raw_scores = model.features(batch) @ model.weights
        return pa.array(
            np.interp(raw_scores, model.raw_scores, model.probabilities).clip(0, 1)
        )

    score = F.lit(0.5) if model is None else predict_probability("profile")
    scored = profiles.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_isotonic_curve(
    bins: Iterable[tuple[float, int, int]],
) -> tuple[list[float], list[float]]:
    """Fit an isotonic regression to (score, positive count, row count) bins sorted by score.

    Uses pool adjacent violators: neighbouring bins are merged unless their positive rate increases.
    The curve is constant over each pool's score range and linear between pools.
    """
    pools: list[tuple[float, float, int, int]] = []
    for max_score, n_positive, n_rows in bins:
        min_score = max_score
        while pools and pools[-1][2] * n_rows >= n_positive * pools[-1][3]:
            min_score, _, prev_positive, prev_rows = pools.pop()
            n_positive, n_rows = n_positive + prev_positive, n_rows + prev_rows
        pools.append((min_score, max_score, n_positive, n_rows))
    points = {
        score: n_positive / n_rows
        for *bounds, n_positive, n_rows in pools
        for score in bounds
    }
    return list(points), list(points.values())


def _sample_fourier_features(
    examples: DataFrame, count: int, bandwidth: float, seed: int
) -> FourierFeatures:
    exploded = examples.select(F.posexplode("profile").alias("place", "value"))
    moments = (
        exploded.groupBy("place").agg(F.avg("value"), F.stddev_pop("value")).collect()
    )
    _, mean, stddev = np.array(sorted(moments)).T
    scale = np.where(stddev > 1e-9, stddev, 1) * bandwidth * math.sqrt(len(mean))
    directions = np.random.default_rng(seed).standard_normal((len(mean), count))
    return FourierFeatures(mean, directions / scale[:, None])


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix [Z.T @ Z | Z.T @ y] for each fold."""
    shape = (_FOLDS, features.width, features.width + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [features(batch["profile"]), batch["label"].to_numpy()]
            )
            folds = batch["fold"].to_numpy()
            for fold in range(_FOLDS):
                fold_rows = rows[folds == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.mapInArrow(aggregate_partition, "cell long, value double")
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return cells.sort_by("cell")["value"].to_numpy().reshape(shape)


def _solve_ridge(equations: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Solve for the ridge weights, leaving the intercept almost unregularised."""
    penalty_matrix = np.diag([l2_penalty] * (len(equations) - 1) + [1e-9])
    return np.linalg.solve(equations[:, :-1] + penalty_matrix, equations[:, -1])


def _score_bins(
    examples: DataFrame, features: FourierFeatures, weights_by_fold: np.ndarray
) -> list[tuple[float, int, int]]:
    """Bin the out-of-fold scores and return sorted (mean score, positive count, row count)."""

    @F.arrow_udf("double")
    def predict_raw_score(profiles: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            (features(profiles) * weights_by_fold[folds.to_numpy()]).sum(axis=1)
        )

    clipped_score = F.greatest(F.lit(-1.0), F.least(F.col("raw"), F.lit(2.0)))
    bins = (
        examples.select("label", predict_raw_score("profile", "fold").alias("raw"))
        .groupBy(F.floor(clipped_score * _SCORE_STEPS))
        .agg(F.avg("raw"), F.sum("label"), F.count("*"))
    )
    return [tuple(row[1:]) for row in sorted(bins.collect())]
