"""Suffix array construction by induced sorting, and longest common prefix (LCP) arrays.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, 2009). The permuted LCP array is computed from the
irreducible LCP values (Kärkkäinen, Manzini and Puglisi, 2009).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cloakfeed.llm.arrays import sizes_to_offsets, expand_counts

# Below the minimum batch size, a plain loop is faster than vectorized operations. The maximum keeps the work linear.
_MIN_BATCH_SIZE = 48
_MAX_BATCH_SIZE = 8192
_MAX_COMPARISON_WIDTH = 1024


def with_sentinel(content: np.ndarray) -> np.ndarray:
    """Shift byte values up by 1 and append a unique 0 sentinel."""
    return np.append(content.astype(np.int16) + 1, np.int16(0))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. ``symbols`` must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from leftmost S-type (LMS) suffixes in any order within their buckets sorts the LMS substrings.
    _, s_suffixes = _induce_both(
        symbols,
        is_s_type,
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")],
    )
    sorted_lms = s_suffixes[is_lms[s_suffixes]]
    names = _name_lms_substrings(
        symbols, lms_positions, (np.cumsum(is_lms) - 1)[sorted_lms]
    )
    if names.max() + 1 < len(lms_positions):
        sorted_lms = lms_positions[build_suffix_array(names)]

    l_suffixes, s_suffixes = _induce_both(symbols, is_s_type, sorted_lms)
    s_type_offsets = sizes_to_offsets(
        np.bincount(symbols[is_s_type], minlength=symbols.max() + 1)
    )
    is_l_slot = np.zeros(len(symbols), bool)
    is_l_slot[np.arange(len(l_suffixes)) + s_type_offsets[symbols[l_suffixes]]] = True
    suffix_array = np.empty(len(symbols), np.int64)
    suffix_array[is_l_slot], suffix_array[~is_l_slot] = l_suffixes, s_suffixes
    return suffix_array


def build_permuted_lcp(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length of each suffix and its predecessor in ``suffix_array``.

    If both are preceded by the same symbol, the value is one less than at the previous text position. Only
    the remaining (irreducible) values need a direct comparison.
    """
    starts = np.arange(len(symbols))
    predecessor = np.empty_like(suffix_array)
    predecessor[suffix_array] = np.roll(suffix_array, 1)
    irreducible = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessor - 1])
    match_ends = starts.copy()
    match_ends[irreducible] += _common_prefix_lengths(
        symbols, irreducible, predecessor[irreducible]
    )
    return np.maximum.accumulate(match_ends) - starts


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). The type of a run of equal symbols depends on the symbol after it."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    return np.append(
        np.repeat(
            symbols[run_ends] < symbols[run_ends + 1], np.diff(run_ends, prepend=-1)
        ),
        True,
    )


def _induce_both(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L-type and S-type suffixes in induced order. The S scan is the L scan over a reversed alphabet."""
    l_suffixes = _induce(symbols, ~is_s_type, lms_positions)
    s_suffixes_desc = _induce(
        symbols.max() - symbols, np.append(is_s_type[:-1], False), l_suffixes[::-1]
    )
    return l_suffixes, np.append(len(symbols) - 1, s_suffixes_desc[::-1])


def _induce(
    symbols: np.ndarray, is_target_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Scan buckets left to right, appending each suffix's text predecessor to its bucket if it has the target type.

    Each bucket holds its target-type suffixes followed by its ``seeds``, which must already be sorted. Entries
    up to the next empty slot are independent of each other, so they are processed as one batch.
    """
    prev_symbols = np.append(np.int32(-1), np.where(is_target_type, symbols, -1)[:-1])
    seeds = seeds[prev_symbols[seeds] >= 0]
    alphabet_size = int(symbols.max()) + 1
    seed_symbols = symbols[seeds]
    target_counts = np.bincount(symbols[is_target_type], minlength=alphabet_size)
    heads = sizes_to_offsets(
        target_counts + np.bincount(seed_symbols, minlength=alphabet_size)
    )
    total = int(heads[-1])
    seed_slots = np.cumsum(target_counts)[seed_symbols] + np.arange(len(seeds))
    queue = np.full(total, -1, np.int64)
    queue[seed_slots] = seeds

    batch_offsets = np.arange(_MAX_BATCH_SIZE)
    queue_view = queue.data
    prev_symbols_view = prev_symbols.data
    heads_view = heads.data
    cursor, lookahead = 0, _MAX_BATCH_SIZE
    while cursor < total:
        batch = queue[cursor : cursor + lookahead]
        if batch[first_empty := batch.argmin()] < 0:
            batch = batch[:first_empty]
        lookahead = min(4 * (len(batch) + _MIN_BATCH_SIZE), _MAX_BATCH_SIZE)
        if len(batch) < _MIN_BATCH_SIZE:
            for start in queue_view[cursor : cursor + _MIN_BATCH_SIZE]:
                if (symbol := prev_symbols_view[start]) >= 0:
                    queue_view[heads_view[symbol]] = start - 1
                    heads_view[symbol] += 1
            cursor += _MIN_BATCH_SIZE
            continue
        keys = prev_symbols[batch].astype(np.int64) << 16 | batch_offsets[: len(batch)]
        keys.sort()
        keys = keys[keys.searchsorted(0) :]
        buckets = keys >> 16
        slots = (
            heads[buckets] + batch_offsets[: len(keys)] - buckets.searchsorted(buckets)
        )
        queue[slots] = batch[keys & 0xFFFF] - 1
        heads[buckets] = slots + 1
        cursor += len(batch)
    return np.delete(queue, seed_slots)


def _name_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sort_order: np.ndarray
) -> np.ndarray:
    """Name each LMS substring by its dense rank in ``sort_order``, so that equal substrings share a name."""
    starts = lms_positions[sort_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[sort_order]
    is_equal = lengths[1:] == lengths[:-1]
    pairs, offsets = expand_counts(np.where(is_equal, lengths[1:], 0))
    is_equal[
        pairs[symbols[starts[pairs] + offsets] != symbols[starts[pairs + 1] + offsets]]
    ] = False
    names = np.zeros(len(lms_positions), np.int32)
    names[sort_order[1:]] = np.cumsum(~is_equal)
    return names


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, comparing windows of doubling width."""
    padded = np.pad(symbols, (0, _MAX_COMPARISON_WIDTH))
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    width = 16
    while len(active):
        windows = sliding_window_view(padded, width)
        matched_lengths = lengths[active]
        mismatches = (
            windows[left[active] + matched_lengths]
            != windows[right[active] + matched_lengths]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lengths[active] = matched_lengths + np.where(
            has_mismatch, first_mismatch, width
        )
        active = active[~has_mismatch]
        width = min(2 * width, _MAX_COMPARISON_WIDTH)
    return lengths
