"""Fixtures for the corpus operators."""

import os

import pytest

from brandtally.llm.tokens import Vocabulary
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, table


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with byte_bpe_50k.json and word_bpe_49k.json"
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def byte_vocabulary(tokenizer_dir):
    return Vocabulary(f"{tokenizer_dir}/byte_bpe_50k.json", end_id=2)


@pytest.fixture(scope="session")
def word_vocabulary(tokenizer_dir):
    return Vocabulary(f"{tokenizer_dir}/word_bpe_49k.json", end_id=1)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return table(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA, clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [], DOCUMENT_SCHEMA)
