"""Tests that each pipeline stage removes only the synthetic documents injected to trigger it."""

import pytest

import corpus_pipeline
from playmart.llm.corpus import read_table
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    make_corpus,
    collect_retained_rows,
    generate_text,
    read_table_rows,
)

FIRST_ID = 1_000_000


@pytest.fixture
def folder_with(sample_folder, tmp_path):
    """Return a factory that builds a data folder from given documents and the other sample tables."""

    def make_folder(docs_df):
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        for name in ("labels.parquet", "benchmark.parquet"):
            (tmp_path / name).symlink_to(f"{sample_folder}/{name}")
        return str(tmp_path)

    return make_folder


def test_drops_injected_bad_documents_and_tokenizes_clean_ones(
    spark, sample_folder, folder_with
):
    benchmark_text = max(
        (text for (text,) in read_table_rows(sample_folder, "benchmark", "text")),
        key=len,
    )
    clean_texts = [
        generate_text(1),
        generate_text(2, 3_000),
        f"{generate_text(3, 5_000)} {benchmark_text}",
    ]
    toxic_text = f"{generate_text(4)} You clown, you worthless loser, you scum."
    low_quality_text = generate_text(5).replace(" ", " | ")
    injected_texts = [
        *clean_texts,
        toxic_text,
        low_quality_text,
        clean_texts[0],
        f"{clean_texts[1]} The end.",
        f"{generate_text(6)} {benchmark_text}",
        None,
    ]
    docs_df = read_table(spark, sample_folder, "documents").unionByName(
        make_corpus(spark, enumerate(injected_texts, start=FIRST_ID)),
        allowMissingColumns=True,
    )
    results = corpus_pipeline.run(spark, folder_with(docs_df)).collect()
    assert sorted(
        row.doc_id - FIRST_ID for row in results if row.doc_id >= FIRST_ID
    ) == [0, 1, 2]
    assert len(results) > 0.6 * docs_df.count()
    assert all(row.lossless and len(row.ids) == row.n_tokens for row in results)


def test_stages_handle_edge_case_rows_and_filters_preserve_columns(
    spark, sample_folder, odd_docs
):
    *filters, (_, final_stage) = corpus_pipeline.STAGES
    docs_df = odd_docs
    for _, stage in filters:
        docs_df = stage(spark, docs_df, sample_folder)
    expected_ids = [(None,), (-(2**63),), (6,), (9,)]
    assert_same_rows(
        [row[:1] for row in collect_retained_rows(docs_df, odd_docs)], expected_ids
    )
    assert (
        collect_sorted_rows(final_stage(spark, docs_df, sample_folder), "doc_id")
        == expected_ids
    )


def test_empty_corpus_returns_no_rows(spark, no_docs, folder_with):
    assert corpus_pipeline.run(spark, folder_with(no_docs)).collect() == []
