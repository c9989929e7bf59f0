"""Quality filtering by weak supervision, with rule accuracies estimated from the corpus.

Requiring every rule to pass lets the noisiest rule reject good texts. Instead, each rule votes good
or bad, or abstains when its metric is inconclusive. Expectation-maximisation estimates each rule's
accuracy on good and bad texts from vote agreement, without labels. Texts are then filtered on their
posterior probability of being good. See Dawid and Skene, 1979.

All per-document processing uses built-in Spark functions. Fitting only requires the document count
for each vote pattern, and k rules produce at most 3**k patterns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm import corpus
from playmart.llm.text_stats import text_metrics, text_statistics
from playmart.operators.sets import unique_column_name
from playmart.storage.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Hard limits on word count and repeated-word percentage, enforced regardless of the votes.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Below this word count, ratios are uninformative and all rules abstain.
MIN_VOTING_WORDS = 20
MAX_RULES = 12

# Priors, and their weight as a fraction of the corpus size. A rule rarely rejects a good text, but
# misses most bad ones because it only detects one type of defect.
_PRIOR_GOOD = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.3
_PRIOR_SHARE = 0.01
# Without these bounds, one dominant type of bad text would make all other types score as good.
_LEAST_ON_GOOD, _MOST_ON_BAD = 0.95, 0.5
_MAX_PASSES, _TOLERANCE = 500, 1e-9

VotePatterns = Mapping[tuple[int, ...], float]


@dataclass(frozen=True)
class Rule:
    """Votes on a ``text_metrics`` value: good within ``usual``, bad outside ``tolerable``."""

    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, metrics: Mapping[str, Column]) -> Column:
        value = metrics[self.measure]
        return (
            F.when(value.between(*self.usual), GOOD)
            .when(~value.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("word_length", usual=(3.5, 7), tolerable=(3, 10)),
    Rule("symbols", usual=(0, 0.05), tolerable=(0, 0.2)),
    Rule("capitals", usual=(0, 0.15), tolerable=(0, 0.4)),
    Rule("non_letters", usual=(0, 0.12), tolerable=(0, 0.25)),
    Rule("bare_words", usual=(0, 0.05), tolerable=(0, 0.2)),
    Rule("sentence_ends", usual=(0.03, 0.25), tolerable=(0.01, 0.5)),
    Rule("repeated_lines", usual=(0, 0.2), tolerable=(0, 0.4)),
    Rule("repeated_words", usual=(0, 0.2), tolerable=(0, 0.45)),
    Rule("variety", usual=(0.82, 1), tolerable=(0.72, 1)),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior, and each rule's accuracy on good and bad texts, excluding abstentions."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @property
    def prior_logit(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    @property
    def parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.on_good, *self.on_bad

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio (good versus bad) for each possible vote."""
        return [
            {
                GOOD: math.log(on_good / (1 - on_bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - on_good) / on_bad),
            }
            for on_good, on_bad in zip(self.on_good, self.on_bad)
        ]

    def posterior(self, votes: Sequence[Column]) -> Column:
        logit = self.prior_logit + sum(
            F.when(vote == GOOD, weights[GOOD])
            .when(vote == BAD, weights[BAD])
            .otherwise(0)
            for vote, weights in zip(votes, self.evidence())
        )
        return 1 / (1 + F.exp(-logit))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return one row per document with its text statistics and quality verdict.

    Null or empty texts have zero counts and fail; long texts are not truncated. Duplicate rows and
    null ids are preserved, and each contributes to the accuracy estimates. ``min_probability`` is
    inclusive. Other columns are ignored, and empty input yields empty output.

    Returns:
        ``doc_id``, the ``text_statistics``, ``votes`` (one per rule), ``quality`` (the posterior),
        ``base_failed`` (too short or too repetitive) and ``kept``.
    """
    stats_df, stats_column = _with_statistics(
        corpus.prepare_texts(docs), without=["text"]
    )
    verdict = _build_verdict_columns(
        stats_df, F.col(stats_column), rules, min_probability
    )
    return stats_df.select(
        "doc_id", f"{stats_column}.*", *(c.alias(name) for name, c in verdict.items())
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    stats_df, stats_column = _with_statistics(corpus.repartition_small_input(docs))
    return stats_df.filter(
        _build_verdict_columns(stats_df, F.col(stats_column), rules, min_probability)[
            "kept"
        ]
    ).drop(stats_column)


def fit_label_model(patterns: VotePatterns, n_rules: int) -> LabelModel:
    """Fit maximum a posteriori rule accuracies from the document count of each vote pattern."""
    model = LabelModel(
        _PRIOR_GOOD, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
    )
    for _ in range(_MAX_PASSES):
        previous = model
        model = _maximization_step(
            patterns, _expectation_step(patterns, model), n_rules
        )
        if math.dist(previous.parameters, model.parameters) < _TOLERANCE:
            break
    return model


def _expectation_step(patterns: VotePatterns, model: LabelModel) -> VotePatterns:
    evidence, good_counts = model.evidence(), {}
    for votes, count in patterns.items():
        logit = model.prior_logit + sum(
            weights[vote] for weights, vote in zip(evidence, votes)
        )
        good_counts[votes] = count / (1 + math.exp(-logit))
    return good_counts


def _maximization_step(
    patterns: VotePatterns, good_counts: VotePatterns, n_rules: int
) -> LabelModel:
    total = sum(patterns.values())
    prior_weight = max(total * _PRIOR_SHARE, 2.0)
    bad_counts = {
        votes: count - good_counts[votes] for votes, count in patterns.items()
    }

    def estimate_accuracy(
        counts: VotePatterns, rule_index: int, label: int, prior: float
    ) -> float:
        correct = sum(
            count for votes, count in counts.items() if votes[rule_index] == label
        )
        incorrect = sum(
            count for votes, count in counts.items() if votes[rule_index] == -label
        )
        return (correct + prior_weight * prior) / (correct + incorrect + prior_weight)

    sensitivities = (
        estimate_accuracy(good_counts, i, GOOD, _PRIOR_ON_GOOD) for i in range(n_rules)
    )
    on_good = tuple(max(tpr, _LEAST_ON_GOOD) for tpr in sensitivities)
    specificities = (
        min(estimate_accuracy(bad_counts, i, BAD, _PRIOR_ON_BAD), _MOST_ON_BAD)
        for i in range(n_rules)
    )
    # A rule may be uninformative, but the meaning of its votes is never inverted.
    on_bad = tuple(max(tnr, 1 - tpr) for tnr, tpr in zip(specificities, on_good))
    good_share = (sum(good_counts.values()) + prior_weight * _PRIOR_GOOD) / (
        total + prior_weight
    )
    return LabelModel(good_share, on_good, on_bad)


def _with_statistics(
    docs: DataFrame, without: Sequence[str] = ()
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a statistics column, and that column's name.

    The result is materialized because it is read twice.
    """
    stats_column = unique_column_name(docs, "statistics")
    stats_df = docs.withColumn(stats_column, text_statistics(corpus.text_or_empty()))
    return materialize(stats_df.drop(*without)), stats_column


def _build_verdict_columns(
    stats_df: DataFrame, stats: Column, rules: Sequence[Rule], min_probability: float
) -> dict[str, Column]:
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    metrics = text_metrics(stats)
    n_words = stats["n_words"]
    votes = [
        F.when(n_words < MIN_VOTING_WORDS, ABSTAIN).otherwise(r.vote(metrics))
        for r in rules
    ]
    patterns = sorted(stats_df.groupBy(*votes).agg(F.count("*")).collect())
    model = fit_label_model({tuple(row[:-1]): row[-1] for row in patterns}, len(rules))
    quality = model.posterior(votes)
    failed = (n_words < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    accepted = ~failed & (quality >= min_probability)
    return {
        "votes": F.array(*votes),
        "quality": quality,
        "base_failed": failed,
        "kept": accepted,
    }
