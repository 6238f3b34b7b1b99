"""Fixtures for the edge-case and empty inputs that every corpus operator must handle."""

import pytest

from tests.llm.made_up import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])
