"""Shared document fixtures for the corpus operator tests."""

import pytest

from tests.rows import read_rows


@pytest.fixture(scope="session")
def sample_documents(sample) -> list[tuple]:
    """Return the sample documents as (doc_id, text, source) tuples, sorted by ID."""
    rows = read_rows(sample, "documents")
    return sorted((row["doc_id"], row["text"], row["source"]) for row in rows)
