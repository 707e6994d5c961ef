"""Fixtures for the corpus operators."""

import pytest

from normwright.llm import corpus


@pytest.fixture
def never_broadcast(as_if_huge, monkeypatch) -> None:
    """Force every lookup to use the salted shuffle join intended for tables too large to broadcast."""
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)
