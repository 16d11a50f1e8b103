import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_labels(sample_dir: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
