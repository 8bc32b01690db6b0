import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Folder of the public tokenizer files (required environment setting)."""
    return os.environ["TOKENIZER_DIR"]
