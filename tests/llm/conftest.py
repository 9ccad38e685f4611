import pyarrow as pa
import pytest


@pytest.fixture(scope="session")
def small_corpus(small_night):
    return small_night


@pytest.fixture(scope="session")
def large_corpus(large_night):
    return large_night


@pytest.fixture
def docs_of(spark):
    """Return a document DataFrame factory taking texts and extra columns. IDs default to 0..n-1."""

    def build_docs(texts, ids=None, **extra_cols):
        ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
        string_cols = {"text": texts} | extra_cols
        data = {"doc_id": ids} | {
            name: pa.array(v, pa.string()) for name, v in string_cols.items()
        }
        return spark.createDataFrame(pa.table(data)).coalesce(3)

    return build_docs
