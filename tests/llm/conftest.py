"""Corpus fixtures used to test the training-data queries."""

import pytest

from tests.llm.corpus import build_tables, write_corpus
from tests.support import Tables


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory):
    return Tables(
        spark, write_corpus(tmp_path_factory.mktemp("corpus"), build_tables())
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return Tables(spark, write_corpus(tmp_path_factory.mktemp("empty_corpus"), {}))
