"""Fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from reelmart.llm.tokenizing import BYTE_VOCABULARY, vocabulary_file


@pytest.fixture(scope="session")
def vocabulary():
    return vocabulary_file(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a function that encodes a full text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(str(vocabulary))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
