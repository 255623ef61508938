"""Weighted MinHash signatures using DartMinHash (Christiani, "DartMinHash", 2020).

Each element's hash seeds a unit-rate Poisson process of points ("darts") in a weight-by-rank plane. A dart
hits a set if it lies below the set's weight for that element. Each dart is assigned to one signature
coordinate, which stores the minimum rank. Two sets match in a coordinate with probability equal to their
weighted Jaccard similarity. Only low-rank darts can be the minimum, so a signature of ``k`` coordinates needs
about ``k log k`` darts plus one per element, instead of ``k`` hashes per element.
"""

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from cloakfeed.llm.arrays import mix64, batch_slices, expand_counts

# Poisson(1) CDF scaled to the 64-bit hash range: the probability that a unit area has at most 0, 1, 2... darts.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)]) * 2.0**64
).astype(np.uint64)
_DARTS_PER_BATCH = 1 << 17


class WeightedSets(NamedTuple):
    """Weighted sets in CSR layout: hashed ``elements``, their positive ``weights``, and per-set ``offsets``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def part(self, start: int, stop: int) -> "WeightedSets":
        """Return the sets in the index range ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return WeightedSets(
            self.elements[entries], self.weights[entries], offsets - offsets[0]
        )


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute a signature of ``size`` 64-bit values per set. Each value is a dart's rank, which also identifies it."""
    n_darts = math.ceil(size * (math.log(size) + 2))
    batches = batch_slices(np.diff(sets.offsets) + n_darts, _DARTS_PER_BATCH)
    return np.concatenate(
        [
            _find_min_ranks(sets.part(batch.start, batch.stop), size, n_darts)
            for batch in batches
        ]
    ).view(np.uint64)


def _find_min_ranks(sets: WeightedSets, size: int, n_darts: int) -> np.ndarray:
    """Find each coordinate's minimum rank from about ``n_darts`` hits, raising the rank limit for incomplete sets."""
    set_indices, _ = expand_counts(np.diff(sets.offsets))
    norms = np.bincount(set_indices, sets.weights, len(sets.offsets) - 1)
    min_ranks = np.full(len(norms) * size, np.inf)
    is_incomplete = norms > 0
    expected_hits = n_darts
    while is_incomplete.any():
        pending_entries = np.flatnonzero(is_incomplete[set_indices])
        for batch in np.array_split(
            pending_entries, 1 + len(pending_entries) // _DARTS_PER_BATCH
        ):
            rows = set_indices[batch]
            for entries, ranks, labels in _generate_dart_hits(
                sets.elements[batch], sets.weights[batch], expected_hits / norms[rows]
            ):
                coordinates = ((labels & 0xFFFFFF) * size >> 24).view(np.int64)
                np.minimum.at(min_ranks, rows[entries] * size + coordinates, ranks)
        is_incomplete &= np.isinf(min_ranks).reshape(-1, size).any(axis=1)
        expected_hits += n_darts
    return min_ranks.reshape(-1, size)


def _generate_dart_hits(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per region, the entry index, rank and label of every dart within its entry's weight and rank limit.

    Regions double in size along both axes. Each is divided into unit-area cells, and a cell's darts depend
    only on the element and the cell's position.
    """
    for weight_level in range(math.ceil(math.log2(weights.max() + 1))):
        min_weight = 2**weight_level - 1
        entries = np.flatnonzero(weights > min_weight)
        for rank_level in count():
            min_rank = 2**rank_level - 1
            entries = entries[rank_limits[entries] > min_rank]
            if not len(entries):
                break
            width = 2.0 ** (weight_level - rank_level)
            n_cols = np.minimum(
                np.ceil((weights[entries] - min_weight) / width), 2**rank_level
            ).astype(np.int64)
            n_rows = np.minimum(
                np.ceil((rank_limits[entries] - min_rank) * width), 2**weight_level
            ).astype(np.int64)
            region_idx, cell_offset = expand_counts(n_cols * n_rows)
            cell_row, cell_col = np.divmod(cell_offset, n_cols[region_idx])
            region_hashes = mix64(
                elements[entries] + np.uint64(weight_level << 16 | rank_level)
            )
            cell_hashes = mix64(
                region_hashes[region_idx] ^ (cell_col << 32 | cell_row).view(np.uint64)
            )

            cell_idx, dart_offset = expand_counts(
                _POISSON_CDF.searchsorted(cell_hashes)
            )
            dart_hashes = mix64(cell_hashes[cell_idx] + dart_offset.view(np.uint64))
            labels = mix64(dart_hashes)
            entry_idx = entries[region_idx[cell_idx]]
            ranks = (
                min_rank + (cell_row[cell_idx] + _to_unit_interval(dart_hashes)) / width
            )
            dart_weights = (
                min_weight + (cell_col[cell_idx] + _to_unit_interval(labels)) * width
            )
            is_hit = (ranks <= rank_limits[entry_idx]) & (
                dart_weights < weights[entry_idx]
            )
            yield entry_idx[is_hit], ranks[is_hit], labels[is_hit]


def _to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53
