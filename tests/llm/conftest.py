"""Fixtures for the corpus operator tests."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from careloom.llm.bpe import Vocabulary
from tests.llm.corpus import create_df


@pytest.fixture
def documents(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds single-host documents from texts, with IDs starting at 0."""
    return lambda texts: create_df(
        spark,
        [(doc_id, text, "host") for doc_id, text in enumerate(texts)],
        "doc_id long, text string, source string",
    )


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def larger_sample_dir(sample_dir) -> str:
    """Return the path to a sample with enough labelled documents to evaluate a classifier."""
    return str(Path(sample_dir).with_name("sf0.1"))
