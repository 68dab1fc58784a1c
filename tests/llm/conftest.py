"""Fixtures for the text operators."""

import os

import pytest
from tokenizers import Tokenizer

from casewright.llm.bpe import DEFAULT_TOKENIZER, Vocabulary
from casewright.operators import joins
from tests.helpers import setting


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large inputs: disable broadcast joins and salt keys with more than five rows."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
