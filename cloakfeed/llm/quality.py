"""Quality filters that flag text that compresses too well (spam, filler) or too poorly (encoded data) to be prose."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakfeed.llm.arrays import (
    EncodedWords,
    as_list,
    byte_lengths,
    dictionary_encode_words,
    split_words,
    expand_counts,
)
from cloakfeed.llm.corpus import text_or_empty
from cloakfeed.llm.tasks import with_computed_columns

_WINDOW_WORDS = 5
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    compression_ratio double, min_ratio double, max_ratio double,
    n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long
"""


@dataclass(frozen=True)
class CompressionBands:
    """Accepted compression ratios (compressed size / uncompressed size) for prose.

    ``limits`` lists ``(size in bytes, min ratio, max ratio)`` at the given zstandard ``level``. Intermediate
    sizes are interpolated on a log scale. The bounds decrease with size because short texts give the compressor
    little context. A text also fails if the fraction of its chunks on one side of the band exceeds
    ``max_bad_chunks``, which catches filler and encoded data that would cancel out in the overall ratio.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (16, 0.60, 2.00),
        (64, 0.50, 1.25),
        (256, 0.33, 1.05),
        (512, 0.28, 0.90),
        (1024, 0.22, 0.78),
        (2048, 0.19, 0.74),
        (16384, 0.16, 0.70),
        (65536, 0.13, 0.68),
    )
    level: int = 3
    chunk_bytes: int = 2048
    max_bad_chunks: float = 0.3

    def band(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum accepted ratios for the given text sizes."""
        knots, min_ratios, max_ratios = zip(*self.limits)
        log_sizes = np.log(np.maximum(sizes, 1))
        return np.interp(log_sizes, np.log(knots), min_ratios), np.interp(
            log_sizes, np.log(knots), max_ratios
        )


def evaluate_quality(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add word counts, compression metrics, ``base_failed``, ``reason`` and ``kept``, without a shuffle.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text.
    ``base_failed`` flags too few words or too many repeated words. ``reason`` is the first failed check among
    ``too_short``, ``repeated_words``, ``repetitive`` and ``incompressible``, or null if the row is kept.

    Rows are evaluated independently, so duplicate rows get the same result. Limits are inclusive. Null and
    empty texts have zero counts and a null ratio, and fail as too short.
    """

    def compute_metrics(texts: pa.Array) -> dict:
        return _compute_word_metrics(texts) | _compute_compression_metrics(texts, bands)

    too_short = F.col("n_words") < min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    ratio = F.col("compression_ratio")
    bad_chunk_limit = bands.max_bad_chunks * F.col("n_chunks")
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(
            (ratio < F.col("min_ratio"))
            | (F.col("n_repetitive_chunks") > bad_chunk_limit),
            "repetitive",
        )
        .when(
            (ratio > F.col("max_ratio"))
            | (F.col("n_incompressible_chunks") > bad_chunk_limit),
            "incompressible",
        )
    )
    with_metrics = with_computed_columns(
        docs, compute_metrics, _METRICS_SCHEMA, text_or_empty()
    )
    return with_metrics.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def _compute_compression_metrics(texts: pa.Array, bands: CompressionBands) -> dict:
    """Compute each text's compression ratio and count its out-of-range chunks.

    Chunks have a fixed size, so the last may overlap the previous one. A text shorter than one chunk has none.
    """
    compress = zstandard.ZstdCompressor(
        level=bands.level, write_content_size=False
    ).compress
    contents = as_list(texts.cast(pa.binary()))
    sizes = byte_lengths(texts)
    chunk_bytes = bands.chunk_bytes
    ratios = np.array([len(compress(content)) for content in contents]) / np.maximum(
        sizes, 1
    )

    chunk_counts = np.where(sizes >= chunk_bytes, -(-sizes // chunk_bytes), 0)
    rows, chunk_indices = expand_counts(chunk_counts)
    starts = np.minimum(chunk_indices * chunk_bytes, sizes[rows] - chunk_bytes)
    chunk_ratios = (
        np.array(
            [
                len(compress(contents[row][start : start + chunk_bytes]))
                for row, start in zip(rows, starts)
            ]
        )
        / chunk_bytes
    )
    (min_ratios, max_ratios), (chunk_min_ratio, chunk_max_ratio) = bands.band(
        sizes
    ), bands.band(chunk_bytes)
    return {
        "compression_ratio": pa.array(ratios, mask=sizes == 0),
        "min_ratio": min_ratios,
        "max_ratio": max_ratios,
        "n_chunks": chunk_counts,
        "n_repetitive_chunks": np.bincount(
            rows[chunk_ratios < chunk_min_ratio], minlength=len(texts)
        ),
        "n_incompressible_chunks": np.bincount(
            rows[chunk_ratios > chunk_max_ratio], minlength=len(texts)
        ),
    }


def _compute_word_metrics(texts: pa.Array) -> dict:
    words = split_words(texts)

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return np.bincount(
            words.rows, word_values.to_numpy()[words.codes], len(texts)
        ).astype(np.int64)

    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = dictionary_encode_words(pc.split_pattern(texts, "\n"))
    non_blank = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)[
        lines.codes
    ]
    line_keys = np.sort(lines.rows[non_blank] << 32 | lines.codes[non_blank])
    return np.bincount(
        line_keys[1:][np.diff(line_keys) == 0] >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words covered by repeated n-grams. N-grams are compared by row and word codes, so the count is exact."""
    if len(words.codes) < _WINDOW_WORDS:
        return np.zeros_like(words.counts)
    starts = np.flatnonzero(
        words.rows[_WINDOW_WORDS - 1 :] == words.rows[: 1 - _WINDOW_WORDS]
    )
    ngrams = np.empty((len(starts), _WINDOW_WORDS + 1), np.int32)
    ngrams[:, 0], ngrams[:, 1:] = (
        words.rows[starts],
        sliding_window_view(words.codes, _WINDOW_WORDS)[starts],
    )
    packed = pa.Array.from_buffers(
        pa.binary(4 * ngrams.shape[1]),
        len(starts),
        [None, pa.py_buffer(ngrams.ravel())],
    )
    ngram_ids = packed.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered = np.zeros(len(words.codes), bool)
    for offset in range(_WINDOW_WORDS):
        covered[repeated_starts + offset] = True
    return np.bincount(words.rows[covered], minlength=len(words.counts))
