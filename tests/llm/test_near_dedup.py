"""Test MinHash signatures against exact weighted Jaccard similarity, and clusters against all-pairs comparison."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cloakfeed.llm import near_dedup, queries
from cloakfeed.llm.arrays import mix64
from cloakfeed.llm.dart_minhash import WeightedSets, compute_signatures
from cloakfeed.llm.near_dedup import SimilarityConfig, cluster_near_duplicates
from tests.llm.corpora import (
    documents,
    replace_random_words,
    with_doc_ids,
    generate_text,
)
from tests.support.tables import assert_same_rows


def weighted_shingles(text: str) -> dict[tuple, float]:
    words = text.lower().encode().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def expected_duplicate_classes(rows: list[tuple]) -> list[dict]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingles = [weighted_shingles(text) for _, text in rows]
    norms, labels = [sum(weights.values()) for weights in shingles], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and 0.79 < norms[i] / norms[j] < 1.26:
            overlap = sum(
                min(shingles[i][key], shingles[j][key])
                for key in shingles[i].keys() & shingles[j].keys()
            )
            if overlap / (norms[i] + norms[j] - overlap) >= 0.8:
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    members = defaultdict(list)
    for index, label in enumerate(labels):
        members[label].append(index)
    return [
        {
            "doc_id": row[0],
            "class_id": rows[label][0],
            "class_size": len(members[label]),
            "kept": index == label,
        }
        for index, (row, label) in enumerate(zip(rows, labels))
    ]


@pytest.mark.parametrize(
    ("elements", "scale"), [(3, 1), (50, 0.01), (400, 40), (30_000, 1)]
)
def test_signature_match_rate_estimates_weighted_jaccard(elements, scale):
    rng = np.random.default_rng(elements)
    weights_a, weights_b = scale * rng.exponential(size=(2, elements))
    hashes = mix64(np.arange(elements, dtype=np.uint64))
    sets = WeightedSets(
        np.tile(hashes, 3),
        np.concatenate((weights_a, weights_b, weights_a)),
        np.arange(4) * elements,
    )
    signature_a, signature_b, signature_a_repeat = compute_signatures(sets, 2000)
    assert (signature_a == signature_a_repeat).all() and len(set(signature_a)) == 2000
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.04)


def test_query_matches_brute_force(spark, corpus):
    data_dir, rows = corpus
    assert_same_rows(
        queries.dart_minhash_dedup(spark, data_dir), expected_duplicate_classes(rows)
    )


def test_tiling_large_buckets_preserves_clusters(spark):
    base_text = generate_text(1, 150)
    edit_chain = [generate_text(2, 200)]
    words = generate_text(3, 104).split()
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, step))
    variants = [
        replace_random_words(base_text, 1 + seed % 5, seed) for seed in range(90)
    ]
    at_and_below_threshold = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
    ]
    shared_filler_texts = [
        f"{generate_text(seed, 40)} {'to fro ' * 400}" for seed in (4, 5)
    ]
    rows = with_doc_ids(
        [
            *variants,
            base_text,
            *edit_chain,
            *at_and_below_threshold,
            *shared_filler_texts,
            *[generate_text(6, 30)] * 50,
        ]
    )
    assert_same_rows(
        cluster_near_duplicates(
            documents(spark, rows), SimilarityConfig(tile_places=6)
        ),
        expected_duplicate_classes(rows),
    )


def test_avoids_all_pairs_comparison_for_templated_pages(spark, monkeypatch):
    template = generate_text(1000, 124)
    pages = [f"{template} {generate_text(seed, 36)}" for seed in range(400)]
    # Each truncated page shares all 128 of its shingles with its 156-shingle original; any two share 120.
    truncated_pages = [" ".join(page.split()[:132]) for page in pages[:3]]
    at_threshold = [
        f"{page} {generate_text(2000 + seed, 39)}"
        for seed, page in enumerate(pages[10:20])
    ]
    below_threshold = [
        f"{page} {generate_text(3000 + seed, 40)}"
        for seed, page in enumerate(pages[20:30])
    ]
    near_duplicates = [
        replace_random_words(page, 2, seed) for seed, page in enumerate(pages[30:50])
    ]
    rows = with_doc_ids(
        [*pages, *truncated_pages, *at_threshold, *below_threshold, *near_duplicates]
    )

    tiled_row_counts = []
    original_map_groups = near_dedup.map_groups

    def spy_map_groups(tiles_df, *args):
        tiled_row_counts.append(tiles_df.count())
        return original_map_groups(tiles_df, *args)

    def assign_single_bucket(signatures_df):
        return signatures_df.selectExpr("row AS node", "places", "0L AS bucket")

    # Put all texts in one bucket so LSH banding cannot recover pairs that rare-shingle matching misses.
    monkeypatch.setattr(near_dedup, "_band_buckets", assign_single_bucket)
    monkeypatch.setattr(near_dedup, "map_groups", spy_map_groups)
    assert_same_rows(
        cluster_near_duplicates(
            documents(spark, rows), SimilarityConfig(tile_places=6)
        ),
        expected_duplicate_classes(rows),
    )
    assert sum(tiled_row_counts) < 2 * len(rows)
