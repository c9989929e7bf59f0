"""Tests for exact matching of benchmark passages and their offsets in the original text."""

import re

import pytest

from playmart.llm import decontamination, plain_sql, queries
from playmart.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_same_rows, physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_corpus,
    collect_retained_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_df

BENCHMARK_ITEMS = [
    (10, generate_text(6)[:200]),
    (9, generate_text(6)[100:300].upper().replace("É", "é")),
    (9, "again " * 14),
    (11, "again, again"),
    (12, LONG_TEXT[-150:]),
    (13, "one"),
    (13, "one"),
    (None, generate_text(8)[:120]),
    (14, "?!"),
    (15, None),
    (16, "école"),
    (17, "東京 😀 A b"),
]


def benchmark(spark, items):
    return make_df(spark, items, item_id="bigint", text="string")


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = tokenize_words(item_text)
        size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(matched_positions),
        sorted_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def test_report_matches_reference_sql(spark, sample_folder):
    result_df = queries.benchmark_contamination(spark, sample_folder)
    assert_matches_sql(result_df, sample_folder, plain_sql.BENCHMARK_CONTAMINATION)


@pytest.mark.parametrize("automata", ["one", "several"])
def test_edge_case_rows_match_brute_force(
    spark, odd_docs, monkeypatch, request, automata
):
    if automata == "several":
        monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", 2_000)
        request.getfixturevalue("as_if_large")
    result_df = find_contamination(odd_docs, benchmark(spark, BENCHMARK_ITEMS)).drop(
        "spans"
    )
    assert_same_rows(
        result_df.collect(),
        [(doc_id, *reference_contamination(text)) for doc_id, text in EDGE_CASE_ROWS],
    )
    retained_rows = collect_retained_rows(
        drop_contaminated(odd_docs, benchmark(spark, BENCHMARK_ITEMS)), odd_docs
    )
    assert_same_rows(
        retained_rows,
        [row for row in EDGE_CASE_ROWS if not reference_contamination(row[1])[-1]],
    )


def test_spans_index_original_text_and_ngrams_do_not_cross_fields(spark):
    text = "😀 Señor:  WHAT -- is\nsix x seven?? Hm. Forty-two! somewhat is six x seven"
    items_df = make_df(
        spark,
        [("a", "What is six x seven", "forty two")],
        item_id="string",
        q="string",
        a="string",
    )
    (result,) = find_contamination(
        make_corpus(spark, [(1, text)]), items_df, ["q", "a"]
    ).collect()
    passages = [text[span.start : span.end] for span in result.spans]
    assert passages == ["WHAT -- is\nsix x seven", "Forty-two"]


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs_df = with_conflicting_columns(
        make_corpus(spark, [(1, "hit" + " x" * 19), (2, "hit" + " x" * 20)])
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, "hit")]))
    assert collect_sorted_rows(clean_df, "doc_id") == [(2,)]
    plan = physical_plan(clean_df)
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1 and "Exchange" not in plan


def test_empty_tables(spark, odd_docs, no_docs):
    assert (
        find_contamination(no_docs, benchmark(spark, BENCHMARK_ITEMS)).collect() == []
    )
    assert drop_contaminated(odd_docs, benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
