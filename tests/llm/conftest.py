import pytest

from tests.llm.corpus import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(scope="session", params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def docs(table):
    """Return a factory that builds a documents DataFrame from (doc_id, text) tuples."""
    return lambda *rows: table("doc_id bigint, text string", *rows)
