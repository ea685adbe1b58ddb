"""Shared fixtures for the corpus operator tests."""

import pytest

from askmart.llm.tokenizer import load_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()
