import os

import pytest

from keyferry.llm.queries import TOKENIZER
from keyferry.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return resolve_tokenizer_path(TOKENIZER)
