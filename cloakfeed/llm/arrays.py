"""Array helpers for the work inside tasks."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the constants of SplitMix64."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some items starts when they are laid end to end, and then where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts[i]`` entries of each item ``i``: the item, and the entry's number within it."""
    items = np.repeat(np.arange(len(counts)), counts)
    return items, np.arange(len(items)) - sizes_to_offsets(counts)[items]


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all ``columns`` starts, and then where the last one ends."""
    opens = np.ones(len(columns[0]) + 1, bool)
    opens[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(opens)


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a list of items into stretches that exceed ``limit`` in size by at most their last item."""
    cuts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(first, last) for first, last in pairwise([0, *cuts.tolist(), len(sizes)])
    )


def byte_lengths(values: pa.Array) -> np.ndarray:
    """The size of each string or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def as_list(values: pa.Array) -> list:
    """Strings or binary values as Python objects; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def concat_runs(parts: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate binary ``parts``, ``counts[i]`` of them for the ``i``-th result."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(sizes_to_offsets(counts), parts), pa.scalar(b"")
    )


class EncodedWords(NamedTuple):
    """The words of some texts in order, as ``codes`` into a ``vocabulary``, so each is worked on only once.

    ``rows`` has the text that each word is in, and ``counts`` the number of words of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def dictionary_encode_words(lists: pa.ListArray) -> EncodedWords:
    """The non-empty strings of each list, as its words."""
    strings = lists.flatten()
    filled = byte_lengths(strings) > 0
    rows = pc.list_parent_indices(lists).to_numpy()[filled]
    words = strings.filter(filled).dictionary_encode()
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        rows,
        np.bincount(rows, minlength=len(lists)),
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """The runs of characters between ASCII white space."""
    return dictionary_encode_words(pc.ascii_split_whitespace(texts))
