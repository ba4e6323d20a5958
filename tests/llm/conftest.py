"""Fixtures for the corpus operators."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.tokens import DEFAULT_VOCABULARY, Encoder
from shelfcast.session import changed_settings


@pytest.fixture(scope="module")
def spark(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the shared session with fewer shuffle partitions, as these jobs have many stages and tiny tables."""
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder.from_file()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
