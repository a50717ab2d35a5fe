import pytest
from cardsieve.operators import joins
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Treat every lookup table as too large to broadcast, simulating a large corpus."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
