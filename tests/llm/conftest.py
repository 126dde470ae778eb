"""Shared Spark configuration and tokenizer fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from claimbook.llm.tokens import DEFAULT_TOKENIZER


@pytest.fixture
def scattered(configure):
    """Force large-input query plans on small inputs by disabling auto-broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}", False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir):
    """Return a function that encodes texts to reference token ids using the ``tokenizers`` library directly."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    return lambda texts: [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
