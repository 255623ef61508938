"""Dataset fixtures shared by the corpus operator tests."""

import pytest

from tests.llm.corpora import COLLIDING_COLUMN_NAMES, EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def sample_rows(sample_tables) -> list[tuple]:
    return [
        (row["doc_id"], row["text"], row["source"])
        for row in sample_tables["documents"]
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS, COLLIDING_COLUMN_NAMES)


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(
    request, spark, sample_tables, sample_rows, tmp_path_factory
) -> tuple[str, list[tuple]]:
    """Return a data directory and its ``(doc_id, text)`` rows, with null text replaced by an empty string."""
    data_dir, rows = sample_tables.folder, sample_rows
    if request.param != "sample":
        data_dir, rows = str(tmp_path_factory.mktemp(request.param)), (
            EDGE_CASE_ROWS if request.param == "odd" else []
        )
        documents(spark, rows, COLLIDING_COLUMN_NAMES).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        labels = [(1, 0), (4, None), (None, 1), (5, 0), (5, 0), (99, 1)] if rows else []
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
            f"{data_dir}/labels.parquet"
        )
    return data_dir, [(row[0], row[1] or "") for row in rows]
