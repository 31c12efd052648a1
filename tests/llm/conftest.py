"""Shared fixtures for the corpus operator tests."""

import pytest

from shelfwise.llm.corpus import multilingual_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return multilingual_vocabulary()
