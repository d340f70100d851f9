"""Tokenizer fixtures for the corpus tests."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from freshet.llm.queries import BYTE_BPE_FILE, default_encoder
from freshet.llm.tokenizing import DocumentEncoder, vocabulary_path


@pytest.fixture(scope="session")
def encoder() -> DocumentEncoder:
    return default_encoder()


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Reference encoder that calls ``tokenizers`` directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_BPE_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
