import os

import pytest
from tokenizers import Tokenizer

from tillstar.llm.vocabulary import DEFAULT_TOKENIZER, read_vocabulary


@pytest.fixture(scope="session")
def tokenize():
    """Return a reference function that encodes text to token ids using the tokenizers library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary()
