"""Fixtures for edge-case and empty corpora."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Build a corpus with nulls, empty and long texts, duplicate rows and IDs, and conflicting columns."""
    return with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_conflicting_columns(make_corpus(spark, []))
