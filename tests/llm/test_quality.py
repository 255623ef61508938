"""Test word counts against a Python reference, and compression ratio thresholds on prose, filler and encoded data."""

import base64
import random
import re
from collections import Counter

from cloakfeed.llm import queries
from cloakfeed.llm.quality import evaluate_quality
from tests.llm.corpora import documents, with_doc_ids, generate_text
from tests.support.tables import assert_same_rows, collect_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_quality_metrics(doc_id: int, text: str) -> dict:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_counts_match_brute_force(spark, corpus):
    data_dir, rows = corpus
    quality_df = queries.compression_quality(spark, data_dir)
    assert_same_rows(
        quality_df.drop("kept", "reason", "compression_ratio"),
        [expected_quality_metrics(*row) for row in rows],
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_rejects_filler_and_encoded_data_at_any_length_even_if_overall_ratio_is_in_range(
    spark,
):
    def generate_base64(num_bytes: int) -> str:
        return base64.encodebytes(
            random.Random(num_bytes).randbytes(num_bytes)
        ).decode()

    def generate_filler(num_lines: int) -> str:
        return "".join(
            f"click-here-for-the-best-offer-of-the-day {i}\n" for i in range(num_lines)
        )

    reason_by_text = {
        **{
            generate_text(num_words, num_words): None
            for num_words in (10, 40, 300, 20_000)
        },
        **{generate_filler(num_lines): "repetitive" for num_lines in (20, 2000)},
        **{
            generate_base64(num_bytes): "incompressible" for num_bytes in (1500, 90_000)
        },
        generate_filler(150) + generate_base64(6000): "repetitive",
        generate_text(1, 2000) + generate_base64(9000): "incompressible",
        generate_text(2, 9): "too_short",
        f"{generate_text(3, 30)} {generate_text(4, 100)} {generate_text(3, 30)}": "repeated_words",
    }
    results = collect_rows(
        evaluate_quality(documents(spark, with_doc_ids(reason_by_text))).orderBy(
            "doc_id"
        )
    )
    assert [(row["reason"], row["kept"]) for row in results] == [
        (reason, not reason) for reason in reason_by_text.values()
    ]
    assert all(
        row["min_ratio"] < row["compression_ratio"] < row["max_ratio"]
        for row in results[8:10]
    )


def test_compression_thresholds_keep_documents_labelled_high_quality(
    spark, sample_tables
):
    high_quality_ids = {
        row["doc_id"] for row in sample_tables["labels"] if row["quality"] == 1
    }
    results = collect_rows(queries.compression_quality(spark, sample_tables.folder))
    assert all(
        row["kept"]
        for row in results
        if row["doc_id"] in high_quality_ids and not row["base_failed"]
    )
