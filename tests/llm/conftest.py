import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """Folder of public vocabularies (from TOKENIZER_DIR)."""
    import os

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
