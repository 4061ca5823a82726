"""Fixtures that force a small corpus through the code paths used for large ones."""

import pytest

from moodwire.llm import counting, jaccard, words
from moodwire.operators import joins


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch, settings) -> None:
    """Lower size limits to force many partitions, relay stages, saturated filters and shuffle joins."""
    monkeypatch.setattr(counting, "BLOCK_BYTES", 6_000)
    monkeypatch.setattr(counting, "MAX_FAN_OUT", 12)
    monkeypatch.setattr(words, "SLICE_BYTES", 2_000)
    monkeypatch.setattr(jaccard, "DOCUMENTS_PER_PART", 3)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "FILTER_WORDS", 2)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
