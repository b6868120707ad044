"""Fixtures for the corpus operator tests."""

import pytest

from bomcast.llm.piece_lattice import PieceModel
from bomcast.operators import shuffles


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel()


@pytest.fixture
def nothing_broadcast(spark, monkeypatch):
    """Disable broadcast joins so both sides are shuffled, as they would be on a large corpus."""
    monkeypatch.setattr(shuffles, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
