"""Fixtures for the edge-case and empty document tables that every operator must handle."""

import pytest

from tests.llm.made_up import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
