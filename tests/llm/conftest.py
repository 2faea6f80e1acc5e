"""Fixtures for the corpus operator tests."""

from pathlib import Path

import pytest

from hearthlake.llm import blocks, lookup
from hearthlake.llm.bpe import load_ranks


@pytest.fixture(scope="session")
def large_sample_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.fixture(scope="session")
def ranks():
    return load_ranks()


@pytest.fixture
def many_blocks_and_shards(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 500)
    monkeypatch.setattr(lookup, "TEXT_BYTES_PER_SHARD", 2000)
