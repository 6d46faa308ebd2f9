"""Fixtures for corpus directories and the reference tokenizer."""

import pytest
from tokenizers import Tokenizer

from playmart.llm.corpus import default_tokenizer
from tests.llm import made_up


@pytest.fixture(scope="session")
def typical_corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return made_up.write_corpus(
        tmp_path_factory.mktemp("odd corpus"), **made_up.odd_corpus()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return made_up.write_corpus(tmp_path_factory.mktemp("empty corpus"))


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Simulate large-table joins by disabling auto-broadcast and lowering the salting threshold."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.playmart.rowsPerLane", 10)
