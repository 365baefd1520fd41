from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import LARGE_CORPUS_CONF
from tests.support import configured


@pytest.fixture
def as_if_huge_corpus(spark):
    with configured(spark, LARGE_CORPUS_CONF):
        yield


@pytest.fixture(scope="session")
def sample_documents(small_data) -> dict[int, dict]:
    rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def sample_quality(small_data) -> dict[int, int]:
    labels = pq.read_table(f"{small_data}/labels.parquet")
    return dict(zip(labels["doc_id"].to_pylist(), labels["quality"].to_pylist()))
