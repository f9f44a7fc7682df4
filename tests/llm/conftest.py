"""Shared fixtures for the corpus operator tests."""

import os

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import read_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in every column, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_docs(data_dir):
    """Rows of the smallest sample corpus, sorted by ``doc_id``."""
    return sorted(read_rows(data_dir, "documents"), key=lambda row: row["doc_id"])


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
