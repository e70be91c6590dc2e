import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample) -> list[dict]:
    return pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()
