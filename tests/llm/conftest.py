"""Fixtures for the corpus operators."""

import pytest

from segmentry.llm.queries import MULTILINGUAL_RANKS, WORD_TOKENIZER
from segmentry.llm.vocabularies import resolve_tokenizer_path
from tests.event_log import recorded
from tests.llm.corpus import DOCS_SCHEMA


@pytest.fixture(autouse=True)
def check_every_plan(request):
    """Fail a test on the sample tables if it runs a cross/nested loop join or exact percentile."""
    if "sample" not in request.fixturenames:
        yield
        return
    with recorded(request.getfixturevalue("spark")) as metrics:
        yield
    assert not metrics.unscalable_steps


@pytest.fixture(scope="session")
def ranks_path():
    return resolve_tokenizer_path(MULTILINGUAL_RANKS)


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def corpus(table):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""
    return lambda texts: table(DOCS_SCHEMA, enumerate(texts))
