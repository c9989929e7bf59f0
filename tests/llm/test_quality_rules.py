"""Tests for exact text statistics and for weighting rule votes by estimated accuracy."""

import re
from collections import Counter
from random import Random

import pytest

from playmart.llm import plain_sql, queries
from playmart.llm.corpus import text_or_empty
from playmart.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    RULES,
    Rule,
    drop_low_quality,
    fit_label_model,
    evaluate_quality,
)
from playmart.llm.text_stats import text_statistics
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_corpus,
    collect_retained_rows,
    generate_text,
    read_table_rows,
)

# Synthetic corruptions that turn clean text into low-quality text.
TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_report_matches_reference_sql_and_agrees_with_labels(spark, sample_folder):
    result_df = queries.quality_verdicts(spark, sample_folder)
    assert_matches_sql(result_df, sample_folder, plain_sql.QUALITY_COUNTS)
    labels = dict(read_table_rows(sample_folder, "labels", "doc_id", "quality"))
    results = result_df.collect()
    eval_rows = [row for row in results if row.doc_id in labels and not row.base_failed]
    assert sum(row.kept == labels[row.doc_id] for row in eval_rows) > 0.99 * len(
        eval_rows
    )
    assert not any(row.kept for row in results if row.base_failed)


def test_text_statistics_returns_expected_counts(spark):
    docs_df = make_corpus(spark, [(1, "A b c.\n\n \nA b c.\n | É7 <3.5>!\nA b c. ")])
    assert docs_df.select(text_statistics(text_or_empty())).first()[0].asDict() == {
        "n_words": 12,
        "n_distinct_words": 6,
        "word_chars": 21,
        "n_symbols": 3,
        "n_capitals": 4,
        "n_non_letters": 11,
        "n_bare_words": 1,
        "n_sentences": 4,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_repeat_words": 9,
    }


def test_computes_counts_and_filters_edge_case_rows(odd_docs, no_docs):
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality(odd_docs).select("doc_id", *count_columns).collect()
    assert_same_rows(
        results,
        [(doc_id, *reference_counts(text or "")) for doc_id, text in EDGE_CASE_ROWS],
    )
    retained_rows = collect_retained_rows(drop_low_quality(odd_docs), odd_docs)
    assert_same_rows(
        retained_rows, [row for row in EDGE_CASE_ROWS if (row[1] or "").endswith(".")]
    )
    assert drop_low_quality(no_docs).collect() == []


def test_label_model_recovers_rule_accuracies_without_labels():
    rng, pattern_counts = Random(0), Counter()
    good_accuracies = (0.999, 0.99, 0.96, 0.999, 0.98, 0.999)
    bad_accuracies = (0.5, 0.4, 0.3, 0.45, 0.2, 0.35)
    for _ in range(50_000):
        true_label, accuracies = (
            (GOOD, good_accuracies) if rng.random() < 0.7 else (BAD, bad_accuracies)
        )
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        pattern_counts[
            tuple(ABSTAIN if rng.random() < 0.1 else vote for vote in votes)
        ] += 1
    model = fit_label_model(pattern_counts, len(good_accuracies))
    assert model.parameters == pytest.approx(
        (0.7, *good_accuracies, *bad_accuracies), abs=0.025
    )


def test_retains_good_documents_that_fail_a_noisy_rule(spark):
    rows = [(n, generate_text(n)) for n in range(200)] + [
        (-n, TEXT_CORRUPTIONS[n % 3](generate_text(n))) for n in range(1, 40)
    ]
    noisy_rule = Rule("word_length", usual=(5.87, 9), tolerable=(5.87, 9))
    results = evaluate_quality(
        make_corpus(spark, rows), [noisy_rule, *RULES[1:]]
    ).collect()
    assert sum(BAD in row.votes for row in results if row.doc_id >= 0) >= 10
    assert all(row.kept == (row.doc_id >= 0) for row in results)


@pytest.mark.parametrize("copies", [30, 1_000])
def test_drops_all_corruption_types_when_one_is_heavily_duplicated(spark, copies):
    rows = [(n, generate_text(n)) for n in range(50)] + [
        (-n, TEXT_CORRUPTIONS[n % 2](generate_text(n))) for n in range(1, 90)
    ]
    rows += [(-100, TEXT_CORRUPTIONS[2](generate_text(0, 20) * 9))] * copies
    assert collect_sorted_rows(
        drop_low_quality(make_corpus(spark, rows)), "doc_id"
    ) == list(zip(range(50)))
