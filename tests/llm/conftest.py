"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(small_dir):
    return pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
