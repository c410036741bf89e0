"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest

from pulselake.llm.lookup import BROADCAST_ROWS_SETTING


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    documents = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark):
    """Run a test with both join strategies: broadcast (small tables) and salted (large tables)."""
    if request.param == "salted":
        spark.conf.set(BROADCAST_ROWS_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_ROWS_SETTING)
