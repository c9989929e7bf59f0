"""Tests for the quality classifier's held-out accuracy, kernel approximation and calibration."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.llm import quality_classifier, queries
from playmart.llm.corpus import read_table
from playmart.llm.quality_classifier import (
    FourierFeatures,
    fit_isotonic_curve,
    profile_documents,
    score_quality,
    train_quality,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, read_table_rows
from tests.samples import make_df


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id="bigint", quality="int")


def test_predicts_held_out_labels_without_leakage(spark, sample_folder, tmp_path):
    labels = dict(read_table_rows(sample_folder, "labels", "doc_id", "quality"))
    results = queries.quality_scores(spark, sample_folder).collect()
    held_out_rows = [row for row in results if row.held_out and row.doc_id in labels]
    assert sum(
        row.predicted == labels[row.doc_id] for row in held_out_rows
    ) > 0.97 * len(held_out_rows)

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out_rows])
    train_labels_df = read_table(spark, sample_folder, "labels").filter(~is_held_out)
    train_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    retrained_scores = (
        queries.quality_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert dict(retrained_scores) == pytest.approx(
        {row.doc_id: row.score for row in results}, abs=1e-6
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((20, 3))
    feature_map = FourierFeatures(np.ones(3), rng.standard_normal((3, 5_000)))
    features = feature_map(pa.array(list(points)))[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.05


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)).filter(any), min_size=1)
)
def test_calibration_curve_matches_isotonic_regression(counts):
    bins = [
        (score, positives, positives + negatives)
        for score, (positives, negatives) in enumerate(counts)
    ]

    def positive_rate(first, last):
        _, positives, total = map(sum, zip(*bins[first : last + 1]))
        return positives / total

    indices = range(len(bins))
    expected = [
        max(min(positive_rate(a, b) for b in indices[n:]) for a in indices[: n + 1])
        for n in indices
    ]
    assert np.interp(indices, *fit_isotonic_curve(bins)) == pytest.approx(expected)


def test_learns_and_calibrates_noisy_circular_boundary_regardless_of_partitioning(
    spark, monkeypatch
):
    rng = Random(0)
    points = [(n, rng.gauss(0, 1), rng.gauss(0, 1)) for n in range(4_000)]
    inside_circle = {n: x * x + y * y < 1.4 for n, x, y in points}
    points_df = make_df(spark, points, doc_id="bigint", x="double", y="double")
    profiles_df = points_df.select("doc_id", F.array("x", "y").alias("profile"))
    labels_df = make_labels_df(
        spark, [(n, int(inside_circle[n] ^ (rng.random() < 0.1))) for n in range(3_000)]
    )

    baseline_model = train_quality(profiles_df, labels_df)
    monkeypatch.setattr(quality_classifier, "ROWS_PER_TASK", 1_000)
    assert train_quality(profiles_df, labels_df).weights == pytest.approx(
        baseline_model.weights, abs=1e-6
    )
    results = score_quality(
        profiles_df.filter("doc_id >= 3000"), baseline_model
    ).collect()
    for is_inside, expected_score in [(True, 0.9), (False, 0.1)]:
        scores = [
            row.score for row in results if inside_circle[row.doc_id] == is_inside
        ]
        assert np.median(scores) == pytest.approx(expected_score, abs=0.04)


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    profiles_df = profile_documents(odd_docs)
    labels = [
        (1, 0),
        (2, None),
        (4, 0),
        (4, 1),
        (6, 1),
        (6, 1),
        (None, 0),
        (9, 1),
        (2**63 - 1, 0),
    ]
    results = score_quality(
        profiles_df, train_quality(profiles_df, make_labels_df(spark, labels))
    ).collect()
    assert_same_rows([row[:1] for row in results], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in results
    )

    single_class_model = train_quality(profiles_df, make_labels_df(spark, [(9, 1)]))
    assert set(
        collect_sorted_rows(score_quality(profiles_df, single_class_model), "score")
    ) == {(1.0,)}
    assert set(collect_sorted_rows(score_quality(profiles_df, None), "score")) == {
        (0.5,)
    }


def test_empty_corpus_returns_no_model_and_no_rows(spark, no_docs):
    profiles_df = profile_documents(no_docs)
    assert train_quality(profiles_df, make_labels_df(spark, [(1, 1)])) is None
    assert score_quality(profiles_df, None).collect() == []
