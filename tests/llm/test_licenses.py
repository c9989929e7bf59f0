"""Tests for exact phrase matching and fuzzy license notice matching. All documents are synthetic."""

import re
from random import Random

import pytest

from playmart.llm import plain_sql, queries
from playmart.llm.license_texts import NOTICES
from playmart.llm.licenses import scan_licenses
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.samples import make_df

MIT_NOTICE_WORDS = re.findall(r"\w+", dict(NOTICES)["mit"])


def collect_license_matches(spark, texts):
    matches_by_doc = dict(
        scan_licenses(make_corpus(spark, enumerate(texts))).drop("n_words").collect()
    )
    return [matches_by_doc[doc_id] for doc_id in range(len(texts))]


def test_report_matches_reference_sql_and_adds_notice_labels(spark, sample_folder):
    result_df = queries.license_findings(spark, sample_folder)
    plan = physical_plan(result_df)
    assert plan.count("hashpartitioning") == 1 and not re.search(
        "Python|Pandas|Arrow", plan
    )
    assert_matches_sql(result_df, sample_folder, plain_sql.LICENSE_PHRASES)
    results = result_df.collect()
    assert any(row.labels == "gpl-3" for row in results)
    assert all(
        row.score == bool(row.labels) and row.base_labels in row.labels
        for row in results
    )


def test_each_notice_is_distinguished_from_similar_licenses(spark):
    matches_by_doc = collect_license_matches(
        spark,
        [
            f"{generate_text(1)}\n{text.upper()}\n{generate_text(2)}"
            for _, text in NOTICES
        ],
    )
    notices = [
        [m for m in matches if m.template.endswith(" notice")]
        for matches in matches_by_doc
    ]
    assert [
        [(m.label, m.first_word, m.score) for m in matches] for matches in notices
    ] == [[(label, 120, 1.0)] for label, _ in NOTICES]


def test_merges_alignment_diagonals_shifted_by_edits_into_one_span(spark):
    notice_len = len(MIT_NOTICE_WORDS)
    edited = [
        *MIT_NOTICE_WORDS[:20],
        "kindly",
        "and",
        "gladly",
        *MIT_NOTICE_WORDS[20:40],
        "code",
        *MIT_NOTICE_WORDS[41:55],
        *MIT_NOTICE_WORDS[57:],
    ]
    chunks = [
        " ".join(MIT_NOTICE_WORDS[start : start + 5])
        for start in range(0, notice_len, 5)
    ]
    texts = [
        edited,
        MIT_NOTICE_WORDS + MIT_NOTICE_WORDS,
        MIT_NOTICE_WORDS[: notice_len // 2],
        Random(0).sample(chunks, len(chunks)),
    ]
    matches_by_doc = collect_license_matches(
        spark, [" ".join(words) for words in texts]
    )
    assert [
        [(m.first_word, m.last_word, m.score) for m in matches]
        for matches in matches_by_doc
    ] == [
        [(0, notice_len, (notice_len - 3) / (notice_len + 1))],
        [(0, notice_len - 1, 1.0), (notice_len, 2 * notice_len - 1, 1.0)],
        [],
        [],
    ]


def test_long_insertion_or_deletion_matches_if_score_meets_threshold(spark):
    notice_len = len(MIT_NOTICE_WORDS)
    edit_lengths = range(1, 35)
    with_insertions = [
        [*MIT_NOTICE_WORDS[:30], *["filler"] * n, *MIT_NOTICE_WORDS[30:]]
        for n in edit_lengths
    ]
    with_deletions = [
        [*MIT_NOTICE_WORDS[:25], *MIT_NOTICE_WORDS[25 + n :]] for n in edit_lengths
    ]
    matches_by_doc = collect_license_matches(
        spark, [" ".join(words) for words in with_insertions + with_deletions]
    )
    for words, matches in zip(with_insertions + with_deletions, matches_by_doc):
        score = min(len(words), notice_len) / max(len(words), notice_len)
        expected = [("mit", 0, len(words) - 1, score)] if score >= 0.7 else []
        assert [
            (m.label, m.first_word, m.last_word, m.score) for m in matches
        ] == expected


def test_detects_notice_despite_repeated_fragment_or_adjacent_copy(spark):
    notice_len = len(MIT_NOTICE_WORDS)
    shortened = [*MIT_NOTICE_WORDS[:25], *MIT_NOTICE_WORDS[45:]]
    texts = [
        MIT_NOTICE_WORDS[18:23] + MIT_NOTICE_WORDS,
        MIT_NOTICE_WORDS[:5] + MIT_NOTICE_WORDS[26:30] + MIT_NOTICE_WORDS[5:],
        shortened + shortened,
    ]
    matches_by_doc = collect_license_matches(
        spark, [" ".join(words) for words in texts]
    )
    assert [
        [(m.first_word, m.score) for m in matches] for matches in matches_by_doc
    ] == [
        [(5, 1.0)],
        [(0, notice_len / (notice_len + 4))],
        [
            (0, len(shortened) / notice_len),
            (len(shortened), len(shortened) / notice_len),
        ],
    ]


def test_phrase_matches_all_and_only_contiguous_occurrences(spark):
    texts = [
        "CC-BY-NC cc by nc",
        "cc cc by by nc",
        "under the mit the mit license",
        "écc by nc",
    ]
    texts += [
        "under the MİT license",
        f"{LONG_TEXT} Under the\nMIT_License",
        "cc by nc " * 3_000,
    ]
    offsets = [
        [match.first_word for match in matches]
        for matches in collect_license_matches(spark, texts)
    ]
    assert offsets == [[0, 3], [], [], [], [], [60_000], list(range(0, 9_000, 3))]


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_rows_and_templates(spark, no_docs):
    rows = [*EDGE_CASE_ROWS, *[(7, "x x x x")] * 2, (None, "X x x")]
    templates = [("x", "ex", "x x x", 1.0)] * 2
    templates += [("s", "short", "one", 1.0), ("n", "n", None, 1.0)]
    templates_df = make_df(
        spark,
        templates,
        template="string",
        label="string",
        text="string",
        min_score="double",
    )
    results = scan_licenses(
        with_conflicting_columns(make_corpus(spark, rows)), templates_df
    ).collect()
    words = [
        re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        for _, text in rows
    ]
    expected = [
        (row[0], len(w), max(w.count(b"x") - 2, 0)) for row, w in zip(rows, words)
    ]
    assert_same_rows(
        [(row.doc_id, row.n_words, len(row.matches)) for row in results], expected
    )
    assert scan_licenses(no_docs).collect() == []
