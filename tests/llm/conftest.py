import os

import pytest
from tokenizers import Tokenizer

from postlake.llm.tokenizing import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}.",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(f"{tokenizer_dir}/{DEFAULT_TOKENIZER}")


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    """Return a function that encodes a full text into reference token IDs with the ``tokenizers`` library."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
