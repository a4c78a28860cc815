from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from hourmill.llm.tokens import default_tokenizer_path
from hourmill.session import scoped_settings


@pytest.fixture
def small_chunks(monkeypatch):
    """Lower the chunk size so that even small batches are split into several chunks."""
    monkeypatch.setattr("hourmill.llm.chunks.CHUNK_BYTES", 200)


@pytest.fixture
def large_table_plans(spark, small_chunks):
    """Force large-table query plans on small inputs: no automatic broadcast joins and many small batches."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that gets a full text's token IDs directly from the tokenizer library."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
