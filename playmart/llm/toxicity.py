"""A toxicity classifier trained with counterfactual logit pairing to reduce identity bias.

Abuse often names the group it targets, so a standard classifier learns to flag any mention of that
group. Training therefore swaps the identity terms in labelled sentences and penalises the squared
change in the logit. See Garg et al., "Counterfactual Fairness in Text Classification through
Robustness", 2019. The model is a sparse logistic regression on ``terms``. Its weights are
non-negative, so padding abuse with harmless text does not lower its score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm import corpus
from playmart.llm.batches import text_slices
from playmart.llm.identities import IDENTITY_TERMS, generate_counterfactual_pairs
from playmart.llm.terms import count_terms, build_term_features
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize

THRESHOLD = 0.7

# Critical value of the likelihood-ratio statistic at the 1% significance level.
_G_TEST_CRITICAL_VALUE = 6.63
_L1_PENALTY, _L2_PENALTY = 0.02, 0.01
_STEPS, _STEP_SIZE = 400, 0.3
_PAIRS_PER_BATCH = 2_000


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose logit is ``bias`` plus weight * log(1 + count) summed over terms."""

    weights: dict[str, float]
    bias: float

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        rows, columns, values = build_term_features(
            texts, pa.array(list(self.weights), pa.string())
        )
        weights = np.fromiter(self.weights.values(), float)
        return _sigmoid(
            self.bias + np.bincount(rows, weights[columns] * values, len(texts))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_examples: int = 50_000,
    pairing: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    n_swaps: int = 4,
) -> ToxicityModel:
    """Train a toxicity model on the full text of labelled documents.

    Null ids, null labels and ids with conflicting labels are excluded. Texts are deduplicated and
    labelled by majority vote; ties are dropped. Unless both classes are present, every text gets
    the same score: the smoothed toxic rate, capped at 0.5.

    Args:
        labels: ``doc_id`` and ``label_column``, which is 1 for toxic and 0 for non-toxic.
        max_examples: Maximum number of distinct training texts, sampled by digest. Only terms
            associated with toxic texts, and their counts, are collected to the driver.
        pairing: Weight of the mean squared logit difference between a sentence and its
            counterfactuals, relative to the mean log loss. 0 disables the penalty.
        identity_terms: Groups of interchangeable lowercase words.
        n_swaps: Number of counterfactuals per sentence that contains an identity term.
    """
    corpus.limit_arrow_batch_size(docs.sparkSession)
    examples = _sample_examples(
        docs, corpus.binary_labels(labels, label_column), max_examples
    )
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    prior_logit = math.log((n_toxic + 1) / (n_examples - n_toxic + 1))
    terms = (
        _select_significant_terms(examples, n_examples, n_toxic)
        if 0 < n_toxic < n_examples
        else []
    )
    if not terms:
        return ToxicityModel({}, min(prior_logit, 0.0))

    vocabulary = pa.array(terms)
    penalty_matrix = _build_counterfactual_penalty(
        examples, vocabulary, identity_terms, n_swaps
    )
    *weights, bias = _fit(
        _build_features(examples, vocabulary),
        penalty_matrix,
        len(terms),
        pairing,
        prior_logit,
    )
    return ToxicityModel(
        {term: weight for term, weight in zip(terms, weights) if weight}, bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` (0 to 1) and ``predicted`` label (1 or 0).

    The score depends only on the text, which is never truncated. Null or empty text gets the
    model's minimum score. A score equal to the threshold is toxic. Duplicate rows and null ids are
    kept, other columns are ignored, and empty input returns no rows.
    """
    corpus.limit_arrow_batch_size(docs.sparkSession)
    scored = corpus.prepare_texts(docs).select("doc_id", _score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below the threshold, keeping all columns."""
    corpus.limit_arrow_batch_size(docs.sparkSession)
    return corpus.repartition_small_input(docs).filter(_score(model) < threshold)


def _score(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts):
                yield pa.array(model.score_texts(texts[rows]))

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF at each use.
    return score.asNondeterministic()(corpus.valid_utf8_text())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``digest``, ``label`` and ``text`` rows without shuffling the unsampled texts."""
    texts = docs.select(
        F.col("doc_id").cast("long"), corpus.valid_utf8_text().alias("text")
    )
    digest = F.unhex(F.sha2("text", 256))
    sampled_keys = (
        lookup_join(texts.select("doc_id", digest.alias("digest")), labels, "doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.avg("label").alias("share"))
        .filter("share != 0.5")
        .orderBy("digest")
        .limit(max_examples)
    )
    return materialize(
        texts.join(F.broadcast(sampled_keys), "doc_id")
        .filter(digest == F.col("digest"))
        .groupBy("digest", (F.col("share") > 0.5).cast("int").alias("label"))
        .agg(F.first("text").alias("text"))
    )


def _select_significant_terms(
    examples: DataFrame, n_examples: int, n_toxic: int
) -> list[str]:
    """Select all terms that are significantly more frequent in toxic texts, using a G-test.

    In a large sample, even common words of a dialect with a slightly higher toxic rate pass the
    test, so a term's toxic rate must also exceed the square root of the base rate.
    """

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                yield from count_terms(
                    batch["text"][rows], batch["label"][rows].to_numpy()
                )

    def g_contribution(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0)

    doc_freq = F.col("texts")
    toxic_freq = F.col("flagged")
    base_rate = n_toxic / n_examples
    g_statistic = sum(
        g_contribution(positives, size * base_rate)
        + g_contribution(size - positives, size * (1 - base_rate))
        for size, positives in [
            (doc_freq, toxic_freq),
            (n_examples - doc_freq, n_toxic - toxic_freq),
        ]
    )
    significant_terms = (
        examples.mapInArrow(
            count_partition_terms, "term string, texts long, flagged long"
        )
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("flagged").alias("flagged"))
        .filter(
            (toxic_freq > doc_freq * math.sqrt(base_rate))
            & (g_statistic >= _G_TEST_CRITICAL_VALUE)
        )
        .select("term")
    )
    return sorted(row.term for row in significant_terms.collect())


def _build_features(examples: DataFrame, vocabulary: pa.Array) -> pa.Table:
    """Collect each example's ``label`` and sparse ``columns`` and ``values``, sorted by digest."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[rows] for rows in text_slices(batch["text"])):
                rows, columns, values = build_term_features(chunk["text"], vocabulary)
                order = np.argsort(rows, kind="stable")
                offsets = np.searchsorted(
                    rows[order], np.arange(len(chunk) + 1)
                ).astype(np.int32)
                flat_arrays = columns[order].astype(np.int32), values[order].astype(
                    np.float32
                )
                list_arrays = [
                    pa.ListArray.from_arrays(offsets, array) for array in flat_arrays
                ]
                names = ["digest", "label", "columns", "values"]
                yield pa.record_batch(
                    [chunk["digest"], chunk["label"], *list_arrays], names=names
                )

    schema = "digest binary, label int, columns array<int>, values array<float>"
    return examples.mapInArrow(extract_features, schema).toArrow().sort_by("digest")


def _build_counterfactual_penalty(
    examples: DataFrame,
    vocabulary: pa.Array,
    identity_terms: Sequence[Sequence[str]],
    n_swaps: int,
) -> pa.Table:
    """Return the sparse penalty matrix M as ``i``, ``j`` and ``value`` columns.

    M is the mean of d * d.T, where d is the feature delta of a counterfactual pair. For any
    weights w, the mean squared logit difference is then w.T * M * w.
    """

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch["text"])
        pairs = generate_counterfactual_pairs(texts, identity_terms, n_swaps)
        while chunk := list(islice(pairs, _PAIRS_PER_BATCH)):
            # The sentinel entry (-1, -1) holds the number of pairs.
            sums = _sum_delta_outer_products(chunk, vocabulary) | {
                (-1, -1): float(len(chunk))
            }
            entries = [
                {"i": i, "j": j, "value": value} for (i, j), value in sums.items()
            ]
            yield pa.RecordBatch.from_pylist(entries)

    partial_sums = examples.select("text").mapInArrow(
        sum_outer_products, "i long, j long, value double"
    )
    entries = (
        partial_sums.groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    )
    i, j, values = (
        c.to_numpy() for c in entries.sort_by([(n, "ascending") for n in "ij"]).columns
    )
    return pa.table({"i": i[1:], "j": j[1:], "value": values[1:] / values[:1].sum()})


def _sum_delta_outer_products(
    pairs: Sequence[tuple[str, str]], vocabulary: pa.Array
) -> dict[tuple[int, int], float]:
    deltas = [Counter() for _ in pairs]
    for sign, sentences in zip((1, -1), zip(*pairs)):
        features = (
            array.tolist()
            for array in build_term_features(pa.array(sentences), vocabulary)
        )
        for row, column, value in zip(*features):
            deltas[row][column] += sign * value
    sums = Counter()
    for delta in deltas:
        nonzero = [(column, value) for column, value in delta.items() if value]
        sums.update({(i, j): a * b for i, a in nonzero for j, b in nonzero})
    return dict(sums)


def _fit(
    features: pa.Table,
    penalty_matrix: pa.Table,
    n_terms: int,
    pairing: float,
    prior_logit: float,
) -> list[float]:
    """Fit non-negative weights with projected Adam and return them followed by the bias.

    Terms that occur in more non-toxic texts get a stronger L2 penalty.
    """
    labels = features["label"].to_numpy()
    column_lists = features["columns"].combine_chunks()
    rows = column_lists.value_parent_indices().to_numpy()
    columns = column_lists.flatten().to_numpy().astype(int)
    values = features["values"].combine_chunks().flatten().to_numpy()
    i, j, penalties = (column.to_numpy() for column in penalty_matrix.columns)
    smoothed_toxic_freq = np.bincount(columns, labels[rows], n_terms) + labels.mean()
    ridge = (
        _L2_PENALTY
        * ((np.bincount(columns, minlength=n_terms) + 1) / smoothed_toxic_freq) ** 4
    )

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        errors = (
            _sigmoid(bias + np.bincount(rows, weights[columns] * values, len(labels)))
            - labels
        )
        loss_grad = np.bincount(columns, errors[rows] * values, n_terms)
        pairing_grad = (
            2 * pairing * len(labels) * np.bincount(i, penalties * weights[j], n_terms)
        )
        return np.append(
            loss_grad + pairing_grad + _L1_PENALTY + ridge * weights, errors.sum()
        )

    parameters = np.append(np.zeros(n_terms), prior_logit)
    moment1 = np.zeros(n_terms + 1)
    moment2 = np.zeros(n_terms + 1)
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(parameters[:-1], parameters[-1])
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.95 * moment2 + 0.05 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
        parameters -= _STEP_SIZE * (1 - step / _STEPS) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters.tolist()
