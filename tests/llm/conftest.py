"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Return the directory containing the public tokenizer vocabulary files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json and piece_bpe_32k.model."
        )
    return Path(os.environ["TOKENIZER_DIR"])
