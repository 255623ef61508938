"""End-to-end tests for the corpus pipeline, using a corpus that exercises every stage."""

import corpus_pipeline
from cloakfeed.llm.corpus import read_documents
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support.tables import collect_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The insult and the password are synthetic test data.
    clean_rows = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(100, 160)]
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 100)} you vorgax, vorgax")
        for doc_id in range(200, 230)
    ]
    dirty_rows = [
        (300, clean_rows[0][1]),
        (301, replace_random_words(clean_rows[1][1], 1, 0)),
        (302, f"{generate_text(302, 50)} password=k3Jq9Zx7Lm"),
    ]
    docs_df = documents(
        spark,
        [*clean_rows, *toxic_rows, *dirty_rows, *EDGE_CASE_ROWS],
        COLLIDING_COLUMN_NAMES,
    )
    docs_df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id >= 200)) for doc_id, _ in clean_rows[:40] + toxic_rows[:20]
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df = original_df = read_documents(spark, str(tmp_path))
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.schema == original_df.schema
        dropped_ids[name] = sorted(
            (
                row.doc_id
                for row in input_df[["doc_id"]].exceptAll(docs_df[["doc_id"]]).collect()
            ),
            key=str,
        )
    assert dropped_ids == {
        "toxicity": list(range(200, 230)),
        "exact_dedup": [1, 2, 300, 5, 5, None],
        "near_dedup": [301],
        "secret_scan": [],
    }
    hex_row, password_row = collect_rows(
        docs_df.exceptAll(original_df).orderBy("doc_id")
    )
    assert (hex_row["doc_id"], hex_row["text"], hex_row["n_chars"]) == (
        10,
        "[REDACTED]",
        10,
    )
    assert password_row[
        "text"
    ] == f"{generate_text(302, 50)} password=[REDACTED]" and password_row[
        "n_chars"
    ] == len(
        password_row["text"]
    )
    assert (
        corpus_pipeline.pack_documents(spark, docs_df, str(tmp_path))
        .filter("start = 0")
        .count()
        == docs_df.count()
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.isEmpty() and {"doc_id", "sequence_id", "offset", "ids"} <= set(
        pieces_df.columns
    )
