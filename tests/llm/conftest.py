import os

import pytest
from tokenizers import Tokenizer

from outfall.llm.bpe import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def library(vocabulary):
    """Load the same tokenizer with the ``tokenizers`` library as a reference implementation."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="session")
def library_ids(library):
    return lambda text: library.encode(text or "", add_special_tokens=False).ids
