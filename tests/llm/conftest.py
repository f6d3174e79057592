import pytest

from tests.llm import building


@pytest.fixture(scope="session")
def odd_docs() -> dict:
    return building.make_edge_case_corpus()


@pytest.fixture(scope="session")
def no_docs(spark):
    return building.make_docs_df(spark, {})
