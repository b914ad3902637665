import pytest

from stewardry.llm import blocks
from tests.support import CLUSTER_SETTINGS, session_settings


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large inputs: many batches, blocks and shards, and salted instead of broadcast joins."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}
    with session_settings(spark, {**CLUSTER_SETTINGS, **settings}):
        yield
