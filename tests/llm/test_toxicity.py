"""Tests for ordinal regression parameter recovery and severity model accuracy on held-out documents."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cloakfeed.llm import ordinal, queries
from cloakfeed.llm.corpus import read_documents, read_labels
from cloakfeed.llm.toxicity import (
    SeverityModel,
    TrainingConfig,
    drop_toxic,
    score_severity,
    train_severity_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support.tables import collect_rows


def test_ordinal_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 0.0, 1.0])
    thresholds = np.array([0.5, 1.5, 3.0])
    dense = rng.exponential(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    grades = thresholds.searchsorted(dense @ weights + rng.logistic(size=len(dense)))
    fitted = ordinal.fit(
        ordinal.SparseFeatures(*dense.nonzero(), dense[dense > 0], dense.shape),
        grades,
        penalty=0.1,
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.1)


def test_graded_labels_give_ordered_severities_on_held_out_texts(spark):
    # The toxic words are synthetic, with random suffixes to simulate inflection.
    stems = ["", "grumpl", "snarfl", "vorgax"]
    rng = random.Random(0)

    def make_text(doc_id: int) -> str:
        toxic_words = (
            [stems[doc_id % 4] + "".join(rng.choices("aeiou", k=3)) for _ in range(3)]
            if doc_id % 4
            else []
        )
        return " ".join([generate_text(doc_id, 80), *toxic_words]).capitalize() + "!"

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)])
    labels = docs.filter("doc_id < 240").selectExpr("doc_id", "doc_id % 4 AS grade")
    model = train_severity_model(
        docs, labels, training=TrainingConfig(max_examples=200)
    )
    assert len(model.thresholds) == 3 and list(model.thresholds) == sorted(
        model.thresholds
    )
    held_out = collect_rows(score_severity(docs.filter("doc_id >= 240"), model))
    assert np.mean([row["grade"] == row["doc_id"] % 4 for row in held_out]) > 0.95
    assert np.mean([abs(row["severity"] - row["doc_id"] % 4) for row in held_out]) < 0.2


def test_binary_labels_generalize_to_held_out_documents(spark):
    folder = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    docs = read_documents(spark, folder)
    labels = read_labels(spark, folder)
    is_held_out = F.col("doc_id") % 4 == 0
    model = train_severity_model(
        docs, labels.filter(~is_held_out), grade="toxic", top_grade_tiers=3
    )
    truth_df = labels.filter(is_held_out).select(
        "doc_id", (F.col("toxic") == 1).alias("truth")
    )
    scored = collect_rows(
        score_severity(docs.join(truth_df, "doc_id"), model).select(
            "toxic", "truth", "grade"
        )
    )
    assert np.mean([row["toxic"] for row in scored if row["truth"]]) > 0.9
    assert np.mean([row["toxic"] for row in scored if not row["truth"]]) < 0.01
    assert {row["grade"] for row in scored} == {0, 1, 2, 3}


def test_severity_query_scores_every_row(spark, corpus):
    folder, rows = corpus
    scored = collect_rows(queries.toxicity_severity(spark, folder))
    assert sorted(repr(row["doc_id"]) for row in scored) == sorted(
        repr(doc_id) for doc_id, _ in rows
    )
    assert all(0 <= row["toxic_probability"] <= row["severity"] <= 3 for row in scored)
    assert any(row["toxic"] for row in scored) == (len(rows) > len(EDGE_CASE_ROWS))


def test_drop_toxic_preserves_empty_texts_duplicates_and_all_columns(odd_docs):
    filtered_df = drop_toxic(odd_docs, SeverityModel(("fro ",), (1.0,), (-1.0, 2.0)))
    expected = [row for row in collect_rows(odd_docs) if row["doc_id"] != 11]
    assert sorted(map(repr, collect_rows(filtered_df))) == sorted(map(repr, expected))
