"""Fixtures for the pinglake tokenizer and the ``tokenizers`` reference implementation."""

import os

import pytest
from tokenizers import Tokenizer

from pinglake.llm.bpe import BytePairEncoder
from pinglake.llm.tokens import DEFAULT_TOKENIZER, load_tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark) -> BytePairEncoder:
    return load_tokenizer(spark)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to token IDs using the ``tokenizers`` library."""
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
