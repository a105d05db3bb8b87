"""Small document tables with awkward rows, made up for the tests."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, matches int, `N_Words` int"


@pytest.fixture(scope="session")
def awkward(spark):
    """Nulls, blanks, repeated rows and ids, one long text, and columns named like results."""
    words = "the quick brown fox jumps over the lazy dog while seven grey herons watch from the bank"
    rows = [(1, words, "en", 1, 1), (1, words, "en", 1, 1), (2, None, "en", 1, 1), (None, words + " again", None, 1, 1),
            (3, "", "en", None, 1), (4, " \n\t", None, 1, 1), (5, "É", "fr", 1, 1), (5, "other text", "en", 1, 1),
            (6, (words + " ") * 3000, "en", 1, 1), (7, "12 34", "en", 1, 1)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
