import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_documents) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample_documents}


@pytest.fixture(scope="session")
def sample_labels(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
