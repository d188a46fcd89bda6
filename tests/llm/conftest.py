"""Fixtures for the text operator tests."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken

from jobtally.llm.byte_bpe import DEFAULT_RANKS_FILE, SPLIT_PATTERN


@pytest.fixture(scope="session")
def ranks() -> bytes:
    """Return the contents of the default BPE ranks file."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabularies")
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE).read_bytes()


@pytest.fixture(scope="session")
def flat(ranks) -> tiktoken.Encoding:
    """Return a reference tiktoken encoder that uses the same vocabulary and encodes texts without chunking."""
    mergeable_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "flat",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=mergeable_ranks,
        special_tokens={},
    )
