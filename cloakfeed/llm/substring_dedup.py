"""Exact substring deduplication that keeps the first occurrence, using one suffix array per shard.

A *window* is a substring of the minimum length. A suffix array finds duplicate windows within one shard, so
the data is partitioned to co-locate identical windows:

1. Each window has an *anchor*, a minimizer that depends only on its content. Adjacent windows usually share one.
2. A global aggregation counts each anchor and picks one of its locations as its *home*. A window whose anchor
   occurs only once is unique and is not shuffled further.
3. The remaining windows are shuffled to the shard of their anchor's home. Windows of a copied passage share
   a home and are sent as one passage, so few bytes are sent twice.
4. A hot anchor is salted across multiple shards. Each shard forwards only its first occurrence of every
   window, and these are compared in another pass that uses the whole window as the anchor.

Hashes are used only for partitioning. Duplicates are identified by comparing the bytes.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakfeed.functions.columns import array_or_empty
from cloakfeed.llm.arrays import (
    as_list,
    byte_lengths,
    mix64,
    sizes_to_offsets,
    run_bounds,
    batch_slices,
)
from cloakfeed.llm.corpus import document_key, unique_column_names, text_or_empty
from cloakfeed.llm.suffix_array import (
    build_permuted_lcp,
    build_suffix_array,
    with_sentinel,
)
from cloakfeed.llm.tasks import map_groups, with_computed_columns
from cloakfeed.session import materialize, get_shuffle_partitions

_WORD_BYTES = 8
_ANCHOR_BITS = 48
_CHUNK_BYTES = 1 << 16
_SEGMENT_BYTES = 1 << 12
_SEGMENTS_PER_CHUNK = _CHUNK_BYTES // _SEGMENT_BYTES
_SCAN_BYTES = 1 << 17
_POSITION_MASK = np.uint64((1 << 24) - 1)
_ANCHORS_PER_BLOCK = 1 << 17
_SHARD_BYTES = 1 << 20

_POSITION_COLUMNS = ["id", "version", "start"]
_PASSAGE_SCHEMA = "id long, version long, start long, content binary"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, crowd: int = 256
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id and then offset. Substrings may overlap, never span documents, and
    are matched against the original input. Adds ``removed``, the maximal removed byte ranges as ``start`` and
    ``end``, and ``kept_bytes``, the remaining content, which is binary because a removal may split a character.

    Nothing is removed from null, empty or short texts. Rows with the same id and text are treated as one
    document and get the same result; different texts with the same id are ordered by hash. ``crowd`` is the
    number of occurrences above which an anchor is salted. It bounds shard size and does not affect the result.
    """
    if not _WORD_BYTES <= min_bytes <= _CHUNK_BYTES or crowd < 4:
        raise ValueError(
            f"min_bytes must be from {_WORD_BYTES} to {_CHUNK_BYTES}, and crowd at least 4"
        )
    content = text_or_empty().cast("binary")
    passages = _split_into_chunks(
        docs.select(document_key().alias("key"), content.alias("content")), min_bytes
    )
    span_dfs = []
    for pass_number in count():
        pass_result = materialize(
            _find_repeated_spans(passages, _Pass(min_bytes, crowd, pass_number))
        )
        span_dfs.append(pass_result.filter(F.col("content").isNull()))
        passages = pass_result.filter(F.col("content").isNotNull()).drop("end")
        if passages.isEmpty():
            break

    key_col, spans_col = unique_column_names(docs, "key", "spans")
    by_document = reduce(DataFrame.union, span_dfs).groupBy(
        F.struct("id", "version").alias(key_col)
    )
    repeated_spans = by_document.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(spans_col)
    )
    joined = docs.withColumn(key_col, document_key()).join(
        repeated_spans, key_col, "left"
    )
    schema = "removed array<struct<start: long, end: long>>, kept_bytes binary"
    return with_computed_columns(
        joined, _remove_spans, schema, content, array_or_empty(F.col(spans_col))
    ).drop(key_col, spans_col)


def _split_into_chunks(texts: DataFrame, window_bytes: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, so that each window is contained in exactly one."""
    starts = F.sequence(
        F.lit(0).cast("long"), F.length("content") - window_bytes, F.lit(_CHUNK_BYTES)
    )
    chunk = F.substr(
        "content", F.col("start") + 1, F.lit(_CHUNK_BYTES + window_bytes - 1)
    )
    exploded = texts.filter(F.length("content") >= window_bytes).withColumn(
        "start", F.explode(starts)
    )
    return exploded.select("key.*", "start", chunk.alias("content"))


def _find_repeated_spans(chunks: DataFrame, dedup_pass: "_Pass") -> DataFrame:
    """Run one pass, returning repeated spans (null ``content``) and the passages that need another pass.

    Chunks are grouped into blocks. Each block pre-aggregates its anchors, so it sends one row per anchor to
    the global count and gets at most one back.
    """
    total_bytes = chunks.agg(F.sum(F.length("content"))).first()[0] or 0
    num_blocks = max(
        get_shuffle_partitions(chunks.sparkSession),
        total_bytes // (dedup_pass.stride * _ANCHORS_PER_BLOCK),
    )
    tagged = chunks.withColumn(
        "tag",
        F.shiftrightunsigned(
            F.xxhash64(*_POSITION_COLUMNS, F.lit(dedup_pass.number)), 32
        ),
    )
    by_block = tagged.withColumn("block", F.col("tag") % num_blocks).groupBy("block")

    anchor_counts = by_block.applyInArrow(
        lambda block: dedup_pass.census(block), "anchor long, place long, uses long"
    )
    anchor_stats = anchor_counts.selectExpr(
        f"(place div {_SEGMENTS_PER_CHUNK}) % {num_blocks} AS asker",
        "anchor",
        "min(place) OVER (PARTITION BY anchor) AS home",
        "sum(uses) OVER (PARTITION BY anchor) AS uses",
    ).filter(F.col("uses") > 1)

    routed_passages = by_block.cogroup(anchor_stats.groupBy("asker")).applyInArrow(
        lambda block, stats: dedup_pass.dispatch(block, stats),
        f"{_PASSAGE_SCHEMA}, shard long, crowded boolean",
    )
    return map_groups(
        routed_passages,
        "shard",
        "content",
        _SHARD_BYTES,
        dedup_pass.compare,
        f"{_PASSAGE_SCHEMA}, end long",
    )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. Each covers start offsets ``[first, stop)`` in chunk ``piece``."""

    piece: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    uses: np.ndarray


@dataclass(frozen=True)
class _Pass:
    """Parameters and executor-side logic for one deduplication pass."""

    length: int
    crowd: int
    number: int

    @property
    def stride(self) -> int:
        """The number of offsets within a window at which its anchor can start."""
        return 1 if self.number else (self.length - _WORD_BYTES) // 2 + 1

    def census(self, block: pa.Table) -> pa.Table:
        """Return the minimum location and the occurrence count of each anchor in a block."""
        block = _deduplicate_rows(block)
        runs = self._runs(block)
        locations = (
            block["tag"].to_numpy()[runs.piece] * _SEGMENTS_PER_CHUNK
            + runs.first // _SEGMENT_BYTES
        )
        anchors = pa.table(
            {"anchor": runs.anchor, "place": locations, "uses": runs.uses}
        )
        anchor_counts = anchors.group_by("anchor", use_threads=False).aggregate(
            [("place", "min"), ("uses", "sum")]
        )
        return anchor_counts.rename_columns({"place_min": "place", "uses_sum": "uses"})

    def dispatch(self, block: pa.Table, anchor_stats: pa.Table) -> pa.Table:
        """Return the block's passages whose anchors occur more than once, each with its target shard."""
        block = _deduplicate_rows(block)
        anchor_stats = anchor_stats.sort_by("anchor")
        runs = self._runs(block)
        repeated_anchors = anchor_stats["anchor"].to_numpy()
        stats_idx = np.searchsorted(repeated_anchors, runs.anchor)
        matched = np.append(repeated_anchors, -1)[stats_idx] == runs.anchor
        chunk_idx = runs.piece[matched]
        first = runs.first[matched]
        stop = runs.stop[matched]
        stats_idx = stats_idx[matched]

        # Round up to a power of two so that adjacent anchors with similar counts are salted the same way.
        num_salts = 1 << np.ceil(
            np.log2(
                np.maximum(anchor_stats["uses"].to_numpy()[stats_idx] / self.crowd, 1)
            )
        ).astype(np.int64)
        salt = num_salts + block["tag"].to_numpy()[chunk_idx] % num_salts
        shard = (
            mix64(anchor_stats["home"].to_numpy()[stats_idx].astype(np.uint64)).view(
                np.int64
            )
            ^ salt
        )

        bounds = run_bounds(
            chunk_idx, shard, num_salts, np.cumsum(first != np.roll(stop, 1))
        )
        first_idx, last_idx = bounds[:-1], bounds[1:] - 1
        passages = self._passages(
            block, chunk_idx[first_idx], first[first_idx], stop[last_idx]
        )
        return pa.table(
            passages | {"shard": shard[first_idx], "crowded": num_salts[first_idx] > 1}
        )

    def compare(self, shard: pa.RecordBatch) -> dict:
        """Return runs of windows seen earlier in this shard, plus the unresolved windows of hot anchors."""
        shard = shard.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
        content, offsets, chunk_idx, is_window = self._laid_out(shard["content"])
        is_repeated = _mark_repeated_windows(content, is_window, self.length)
        is_unresolved = (
            is_window
            & ~is_repeated
            & shard["crowded"].to_numpy(zero_copy_only=False)[chunk_idx]
        )

        bounds = run_bounds(is_repeated, is_unresolved)
        should_emit = (is_repeated | is_unresolved)[bounds[:-1]]
        first = bounds[:-1][should_emit]
        stop = bounds[1:][should_emit]
        origin = offsets[chunk_idx[first]]
        passages = self._passages(
            shard,
            chunk_idx[first],
            first - origin,
            stop - origin,
            without_content=is_repeated[first],
        )
        return passages | {"end": passages["start"] + (stop - first) + self.length - 1}

    def _passages(
        self,
        chunks: pa.Table | pa.RecordBatch,
        chunk_idx: np.ndarray,
        first: np.ndarray,
        stop: np.ndarray,
        without_content: np.ndarray | None = None,
    ) -> dict:
        contents = as_list(chunks["content"])
        ends = stop + self.length - 1
        slices = [
            contents[index][start:end]
            for index, start, end in zip(
                chunk_idx.tolist(), first.tolist(), ends.tolist()
            )
        ]
        return {
            "id": chunks["id"].to_numpy()[chunk_idx],
            "version": chunks["version"].to_numpy()[chunk_idx],
            "start": chunks["start"].to_numpy()[chunk_idx] + first,
            "content": pa.array(slices, pa.binary(), mask=without_content),
        }

    def _laid_out(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated chunks, their offsets, each byte's chunk index, and a mask of window starts."""
        sizes = byte_lengths(chunks)
        content = np.frombuffer(b"".join(as_list(chunks)), np.uint8)
        mask_run_lengths = np.column_stack(
            (sizes - self.length + 1, np.full(len(sizes), self.length - 1))
        ).ravel()
        is_window = np.repeat(np.tile([True, False], len(sizes)), mask_run_lengths)
        return (
            content,
            sizes_to_offsets(sizes),
            np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
            is_window,
        )

    def _runs(self, block: pa.Table) -> _AnchorRuns:
        chunks = block["content"]
        batch_runs = (
            self._scan(chunks[batch], batch.start)
            for batch in batch_slices(byte_lengths(chunks), _SCAN_BYTES)
        )
        return _AnchorRuns(*map(np.concatenate, zip(*batch_runs)))

    def _scan(self, chunks: pa.Array, base_idx: int) -> _AnchorRuns:
        """Find anchor runs using mod-minimizers (Groot Koerkamp and Pibiri, 2024), which are long but rarely change."""
        content, offsets, chunk_idx, is_window = self._laid_out(chunks)
        words = np.ndarray(
            len(content) - _WORD_BYTES + 1, "<u8", content, strides=(1,)
        ).copy()
        starts = np.arange(len(content) - self.length + 1)
        if self.stride > 1:
            min_positions = _sliding_argmin(
                words * np.uint64(0x9E3779B97F4A7C15), self.length - _WORD_BYTES + 1
            )
            starts = (
                min_positions - (min_positions - starts >= self.stride) * self.stride
            )

        bounds = run_bounds(starts, is_window[: len(starts)])
        first = bounds[:-1][is_window[bounds[:-1]]]
        stop = bounds[1:][is_window[bounds[:-1]]]
        anchor_starts = starts[first]
        last_word_offset = self.length - self.stride + 1 - _WORD_BYTES
        anchor = np.full(len(first), self.number, np.uint64)
        for word_offset in (*range(0, last_word_offset, _WORD_BYTES), last_word_offset):
            anchor = mix64(anchor ^ words[anchor_starts + word_offset])
        anchor = (anchor >> 64 - _ANCHOR_BITS).astype(np.int64)
        chunk_idx = chunk_idx[first]

        # Periodic text repeats the same anchor, so merge consecutive runs that share one.
        bounds = run_bounds(chunk_idx, anchor)
        first_idx, last_idx = bounds[:-1], bounds[1:] - 1
        chunk_idx, origin = chunk_idx[first_idx], offsets[chunk_idx[first_idx]]
        return _AnchorRuns(
            chunk_idx + base_idx,
            first[first_idx] - origin,
            stop[last_idx] - origin,
            anchor[first_idx],
            np.diff(bounds),
        )


def _deduplicate_rows(block: pa.Table) -> pa.Table:
    ordered = block.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    return ordered.take(
        run_bounds(*(ordered[name].to_numpy() for name in _POSITION_COLUMNS))[:-1]
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``width`` hashes, comparing only high bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).view(np.int64)


def _mark_repeated_windows(
    content: np.ndarray, is_window: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Flag windows that occur earlier. Duplicates are adjacent in the suffix array, with LCP >= ``window_bytes``."""
    symbols = with_sentinel(content)
    suffix_array = build_suffix_array(symbols)
    group_starts = np.flatnonzero(
        (build_permuted_lcp(symbols, suffix_array) < window_bytes)[suffix_array]
    )
    window_starts = np.where(
        np.append(is_window, False)[suffix_array], suffix_array, len(suffix_array)
    )
    earliest = np.repeat(
        np.minimum.reduceat(window_starts, group_starts),
        np.diff(group_starts, append=len(suffix_array)),
    )
    is_repeated = np.zeros(len(suffix_array), bool)
    is_repeated[suffix_array[suffix_array > earliest]] = True
    return is_repeated[:-1] & is_window


def _remove_spans(contents: pa.Array, sorted_spans: pa.ListArray) -> dict:
    """Merge each text's overlapping or adjacent spans, and return them with the bytes left after removing them."""
    starts, ends = (field.to_numpy() for field in sorted_spans.flatten().flatten())
    rows = np.repeat(np.arange(len(contents)), sorted_spans.value_lengths().to_numpy())
    running_max_end = np.maximum.accumulate(rows << 32 | ends)
    bounds = run_bounds(np.cumsum((rows << 32 | starts) > np.roll(running_max_end, 1)))
    rows, starts, ends = (
        rows[bounds[:-1]],
        starts[bounds[:-1]],
        running_max_end[bounds[1:] - 1] & 0xFFFFFFFF,
    )

    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(contents)))
    kept_bytes = as_list(contents)
    for row in np.unique(rows):
        row_spans = slice(offsets[row], offsets[row + 1])
        kept_bytes[row] = b"".join(
            kept_bytes[row][end:start]
            for end, start in zip([0, *ends[row_spans]], [*starts[row_spans], None])
        )
    removed = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    return {"removed": removed, "kept_bytes": kept_bytes}
