"""Shared data and query plan fixtures for the corpus operator tests."""

import pytest

from paygauge.llm import frames
from tests.llm.corpus import make_edge_case_documents, write_table


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return write_table(
        tmp_path_factory.mktemp("odd-corpus"), "documents", make_edge_case_documents()
    )


@pytest.fixture
def large_corpus_plans(large_table_plans, monkeypatch):
    """Force large-corpus query plans: multiple partitions, and salted joins instead of broadcast joins."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
