"""Toxicity severity scoring with an ordinal regression model trained on labelled documents.

The features are *terms*: either a lowercased word followed by a space, or a word prefix that acts as a stem
and matches all of its inflections. A model is a short, human-readable list of weighted terms.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakfeed.llm import ordinal
from cloakfeed.llm.arrays import (
    as_list,
    byte_lengths,
    dictionary_encode_words,
    sizes_to_offsets,
    split_words,
    batch_slices,
    expand_counts,
)
from cloakfeed.llm.corpus import text_or_empty
from cloakfeed.llm.tasks import with_computed_columns
from cloakfeed.session import materialize

_STEM_LENGTHS = range(3, 8)
# Approximate word count at which length normalization starts to scale down term counts.
_PASSAGE_WORDS = 100
_TERM_COUNT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and regularization for training.

    At most ``max_examples`` labelled documents are sampled by a hash of their id. Only their counts of the
    ``max_terms`` most informative terms are collected to the driver. ``penalty`` shrinks weights to zero.
    """

    max_examples: int = 20_000
    max_terms: int = 512
    penalty: float = 0.3


@dataclass(frozen=True)
class SeverityModel:
    """Terms with their weights, and the ordered thresholds between the grades 0, 1, 2..."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    thresholds: tuple[float, ...]

    def judge(self, texts: pa.Array) -> dict:
        """Score a batch of texts and return the columns that ``score_severity`` adds."""
        scores = _extract_features(texts, pa.array(self.terms, pa.string())).scores(
            np.array(self.weights)
        )
        exceedance_probs = ordinal.logistic(
            scores[:, None] - np.array([*self.thresholds, np.inf])
        )
        grades = np.where(scores > 0, (exceedance_probs > 0.5).sum(axis=1), 0)
        return {
            "severity": exceedance_probs.sum(axis=1),
            "grade": grades,
            "toxic_probability": exceedance_probs[:, 0],
            "toxic": grades > 0,
        }


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    top_grade_tiers: int = 1,
    training: TrainingConfig = TrainingConfig(),
) -> SeverityModel:
    """Train a model on ``labels``, which map ``doc_id`` to an integer ``grade`` starting at 0 (clean).

    Binary clean/toxic labels carry no severity. For those, ``top_grade_tiers`` splits the highest grade
    into that many quantile buckets by the scores of an initial fit, and the model is then refitted.

    Labels with a null id, or a null or negative grade, are ignored. Texts are deduplicated, keeping the
    highest grade. With no toxic examples, the model classifies everything as clean.
    """
    examples = materialize(_sample_examples(docs, labels, grade, training.max_examples))
    terms = _select_informative_terms(examples, training.max_terms)
    features, grades = _collect_training_data(examples, terms)
    weights, thresholds = ordinal.fit(features, grades, training.penalty)
    if top_grade_tiers > 1 and len(thresholds):
        scores = features.scores(weights)
        is_top_grade = grades == grades.max()
        tier_cutoffs = np.unique(
            np.quantile(
                scores[is_top_grade], np.arange(1, top_grade_tiers) / top_grade_tiers
            )
        )
        weights, thresholds = ordinal.fit(
            features,
            grades + is_top_grade * tier_cutoffs.searchsorted(scores),
            training.penalty,
        )
    is_active = weights > 0
    return SeverityModel(
        tuple(as_list(terms.filter(is_active))),
        tuple(weights[is_active].tolist()),
        tuple(thresholds.tolist()),
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade), ``toxic_probability`` and ``toxic``.

    A text is toxic if its grade is above 0; a probability of exactly 0.5 is not enough. A text with none of the
    model's terms, such as a null or empty one, has grade 0. Rows are scored independently, without a shuffle.
    """
    schema = "severity double, grade int, toxic_probability double, toxic boolean"
    return with_computed_columns(docs, model.judge, schema, text_or_empty())


def drop_toxic(docs: DataFrame, model: SeverityModel, max_grade: int = 0) -> DataFrame:
    """Return the rows whose grade is at most ``max_grade``, with only their original columns."""
    nested = docs.select(F.struct("*").alias("row"), "text")
    return (
        score_severity(nested, model)
        .filter(F.col("grade") <= max_grade)
        .select("row.*")
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, grade: str, max_examples: int
) -> DataFrame:
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & (F.col(grade) >= 0))
    doc_grades = valid_labels.groupBy("doc_id").agg(
        F.max(grade).cast("long").alias("grade")
    )
    sampled = doc_grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    deduplicated = labelled.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    return deduplicated.groupBy("text").agg(F.max("grade").alias("grade"))


def _select_informative_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select the terms most overrepresented in documents above any grade cutoff, ranked by z-score."""
    grade_counts = dict(examples.groupBy("grade").count().collect())
    cutoffs = sorted(grade_counts)[:-1]
    base_rates = [
        sum(count for grade, count in grade_counts.items() if grade > cutoff)
        / sum(grade_counts.values())
        for cutoff in cutoffs
    ]

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in batch_slices(
                byte_lengths(batch["text"]), _TERM_COUNT_BATCH_BYTES
            ):
                terms, features = _term_counts(batch["text"][batch_slice])
                grades = batch["grade"][batch_slice].to_numpy()[features.rows]
                counts = (
                    np.bincount(features.columns[grades > cutoff], minlength=len(terms))
                    for cutoff in (-1, *cutoffs)
                )
                yield pa.record_batch([terms, *counts], ["term", *count_columns])

    count_columns = ["documents", *(f"beyond_{cutoff}" for cutoff in cutoffs)]
    partial_counts = examples.mapInArrow(
        count_document_frequencies,
        ", ".join(["term string", *(f"{name} long" for name in count_columns)]),
    )
    doc_freq = F.sum("documents")
    z_scores = (
        (F.sum(name) - p * doc_freq) / F.sqrt(p * (1 - p) * doc_freq)
        for name, p in zip(count_columns[1:], base_rates)
    )
    max_z_score = F.when(doc_freq > 1, F.array_max(F.array(F.lit(0), *z_scores))).alias(
        "excess"
    )
    ranked = (
        partial_counts.groupBy("term")
        .agg(max_z_score)
        .filter(F.col("excess") > 0)
        .orderBy(F.desc("excess"), "term")
    )
    return pa.array(
        [row.term for row in ranked.limit(max_terms).collect()], pa.string()
    )


def _collect_training_data(
    examples: DataFrame, terms: pa.Array
) -> tuple[ordinal.SparseFeatures, np.ndarray]:
    """Collect the examples' features and grades, in an order that does not depend on the partitioning."""

    def featurize(texts: pa.Array) -> dict:
        features = _extract_features(texts, terms)
        offsets = sizes_to_offsets(np.bincount(features.rows, minlength=len(texts)))
        return {
            "columns": pa.ListArray.from_arrays(
                offsets, features.columns.astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                offsets, features.values.astype(np.float32)
            ),
        }

    featurized = with_computed_columns(
        examples, featurize, "columns array<int>, values array<float>", F.col("text")
    )
    table = (
        featurized.select(
            F.xxhash64("text").alias("order"), "grade", "columns", "values"
        )
        .toArrow()
        .sort_by("order")
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    rows, _ = expand_counts(pc.list_value_length(table["columns"]).to_numpy())
    features = ordinal.SparseFeatures(
        rows, columns.astype(np.int64), values.astype(float), (len(table), len(terms))
    )
    return features, table["grade"].to_numpy()


def _extract_features(texts: pa.Array, terms: pa.Array) -> ordinal.SparseFeatures:
    return _term_counts(texts, terms)[1]


def _term_counts(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, ordinal.SparseFeatures]:
    """Compute each text's sublinear term frequencies for ``terms``, defaulting to all terms that occur.

    Counts are normalized only by the square root of the length, so one toxic passage is still detectable in a long text.
    """
    chunks = split_words(texts)
    words = dictionary_encode_words(
        pc.split_pattern_regex(pc.utf8_lower(chunks.vocabulary), r"[^\pL\pM\pN]+")
    )
    whole_words = pc.binary_join_element_wise(words.vocabulary, "", " ")
    lengths = pc.utf8_length(words.vocabulary)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(whole_words, 0, length),
            None,
        )
        for length in _STEM_LENGTHS
    ]
    candidate_terms = pa.concat_arrays([whole_words, *stems])
    if terms is None:
        terms = candidate_terms.drop_null().unique()

    # Look up term ids once per distinct word, then expand them to distinct chunks and finally to texts.
    word_term_ids = (
        pc.index_in(candidate_terms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(stems) + 1, -1)
        .T[words.codes]
    )
    word_idx, form_idx = np.nonzero(word_term_ids >= 0)
    terms_per_chunk = np.bincount(
        words.rows[word_idx], minlength=len(chunks.vocabulary)
    )
    chunk_idx, term_offset = expand_counts(terms_per_chunk[chunks.codes])
    columns = word_term_ids[word_idx, form_idx][
        sizes_to_offsets(terms_per_chunk)[chunks.codes[chunk_idx]] + term_offset
    ]
    packed_keys, counts = np.unique(
        chunks.rows[chunk_idx] << 32 | columns, return_counts=True
    )
    rows = packed_keys >> 32
    values = np.sqrt(counts / np.sqrt(1 + chunks.counts[rows] / _PASSAGE_WORDS))
    return terms, ordinal.SparseFeatures(
        rows, packed_keys & 0xFFFFFFFF, values, (len(texts), len(terms))
    )
