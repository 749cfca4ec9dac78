"""Tokenizer fixtures: the operators' Encoder and a reference that calls `tokenizers` directly."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from hirescope.llm.encoding import DEFAULT_TOKENIZER, TOKENIZER_DIR_ENV_VAR, Encoder


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR])


@pytest.fixture(scope="session")
def encoder(spark) -> Encoder:
    return Encoder.load(spark)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_folder):
    """Return a function that encodes a whole text to token IDs with the underlying tokenizer."""
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / DEFAULT_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
