import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import documents, build_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents with extra columns whose names may collide with operator columns or need quoting."""
    return with_conflicting_columns(documents(spark, build_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """The sample corpus as a mapping from document ID to text, in ascending ID order."""
    table = pq.read_table(sample_dir / "documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )
