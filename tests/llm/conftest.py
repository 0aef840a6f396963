import pytest
from pyspark.sql import DataFrame

from tallyard.sources.scratch import materialize
from tests.llm.corpus import Document, make_documents_df, make_edge_case_documents


@pytest.fixture(scope="session")
def odd_rows() -> list[Document]:
    return make_edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows) -> DataFrame:
    return materialize(make_documents_df(spark, odd_rows, clashing=True))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return materialize(make_documents_df(spark, []))


@pytest.fixture(params=["roomy", "crowded"])
def task_room(request, monkeypatch) -> None:
    """Run a test with the default per-task limits, then with limits low enough to force group splits."""
    if request.param == "crowded":
        monkeypatch.setattr("tallyard.llm.verification.TOKENS_PER_CHUNK", 1500)
        monkeypatch.setattr("tallyard.llm.prefix_filter.MAX_SETS_PER_TOKEN", 6)
