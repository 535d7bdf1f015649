"""Reference tokenizer fixtures for validating the token operators."""

import pytest
from tokenizers import Tokenizer

from labstrata.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Return a function that encodes a full text to token IDs with the reference tokenizer."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
