"""Pack documents into training sequences so that similar documents are adjacent."""

from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakfeed.llm.arrays import (
    as_list,
    byte_lengths,
    concat_runs,
    mix64,
    sizes_to_offsets,
)
from cloakfeed.llm.corpus import document_key, materialize_table, text_or_empty
from cloakfeed.llm.tasks import ArrayMemoCache, WorkerSingleton, with_computed_columns
from cloakfeed.llm.vocabularies import (
    ID_TYPE,
    PlainWordPreTokenizer,
    split_independent_parts,
    load_tokenizer,
)
from cloakfeed.operators.skew import running_sum, slice_by_range, with_ordered

_KEY_BITS = 60
_PARTS_PER_CALL = 512


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    sequence_tokens: int = 2048,
    separator_id: int = 1,
    dimensions: int = 6,
) -> DataFrame:
    """Concatenate documents in Hilbert curve order and split them into sequences, returning one row per piece.

    Each document is encoded with a ``tokenizers`` JSON file and terminated with ``separator_id``, for a total of
    ``doc_tokens`` tokens. A piece holds ``length`` tokens beginning at ``start``, stored as four-byte ``ids``, and
    is placed at ``offset`` in sequence ``sequence_id``. A document's ``hilbert_key`` is derived from its hashed
    token counts, projected to ``dimensions`` coordinates.

    A null or empty text yields only the separator. Ties on the curve are broken by ``doc_id``, so a large group
    of duplicates is still distributed across tasks. Duplicate rows are all packed.
    """
    if sequence_tokens < 1 or not 2 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"sequence_tokens must be positive, and dimensions from 2 to {_KEY_BITS}"
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = WorkerSingleton(
        docs.sparkSession, _HilbertEncoder, tokenizer_json, separator_id, dimensions
    )
    texts = docs.select(
        "doc_id", document_key().alias("key"), text_or_empty().alias("text")
    )
    schema = "ids binary, doc_tokens long, hilbert_key long"
    encoded = with_computed_columns(
        texts, lambda batch: encoder.get().locate(batch), schema, F.col("text")
    )
    token_table = materialize_table(
        encoded.drop("text").withColumn("row", F.monotonically_increasing_id()),
        "tokens",
    )

    # Sort and sum only the token counts, so the token ids are shuffled just once, in the join to their offsets.
    sort_cols = ["hilbert_key", "key", "row"]
    sizes = slice_by_range(
        token_table.select(F.lit(0).alias("curve"), *sort_cols, "doc_tokens"),
        ["curve"],
        sort_cols,
    )
    end_offsets = with_ordered(
        sizes, sort_cols, end=running_sum(F.col("doc_tokens"))
    ).select("row", "end")
    with_offsets = token_table.join(end_offsets, "row").withColumn(
        "begin", F.col("end") - F.col("doc_tokens")
    )

    sequence_ids = F.expr(
        f"sequence(begin div {sequence_tokens}, (end - 1) div {sequence_tokens})"
    )
    sequence_start = F.col("sequence_id") * sequence_tokens
    global_start = F.greatest("begin", sequence_start)
    global_end = F.least("end", sequence_start + sequence_tokens)
    start = global_start - F.col("begin")
    length = global_end - global_start
    return with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        F.substr("ids", start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize).alias(
            "ids"
        ),
        "doc_tokens",
        "sequence_id",
        (global_start - sequence_start).alias("offset"),
        "hilbert_key",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``n_tokens``, ``ids``, ``doc_ids`` and their start ``offsets``.

    A short sequence is padded to ``sequence_tokens``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
        sorted_pieces["doc_id"].alias("doc_ids"),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_tokens
    )
    padding = F.lit(np.array(padding_id, ID_TYPE).tobytes())
    return sequences.withColumn(
        "ids", F.rpad("ids", (padded_length * ID_TYPE.itemsize).cast("int"), padding)
    )


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each row of coordinates in ``[0, 2**bits)`` (Skilling, 2004)."""
    axes = np.array(coords, np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = axis >> level & 1 == 1
            swap_bits = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


class _HilbertEncoder:
    """Tokenizes texts and computes their Hilbert keys."""

    def __init__(self, tokenizer_json: str, separator_id: int, dimensions: int):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._plain = PlainWordPreTokenizer(self._tokenizer)
        self._separator = pa.array([np.array(separator_id, ID_TYPE).tobytes()])
        self._encoded = ArrayMemoCache(self._encode_parts, pa.binary())
        # Hash each token to a random projection vector whose components have mean 0 and variance 1.
        hashes = mix64(
            np.arange(
                dimensions * (max(self._tokenizer.get_vocab().values()) + 1),
                dtype=np.uint64,
            )
        )
        self._directions = ((hashes / 2.0**64 - 0.5) * 12**0.5).reshape(dimensions, -1)

    def locate(self, texts: pa.Array) -> dict:
        parts = split_independent_parts(self._tokenizer, texts)
        encoded = pa.concat_arrays([self._encoded(parts.vocabulary), self._separator])
        codes_with_separators = np.insert(
            parts.codes, np.cumsum(parts.counts), len(encoded) - 1
        )
        ids = concat_runs(encoded.take(codes_with_separators), parts.counts + 1)
        sizes = byte_lengths(ids) // ID_TYPE.itemsize
        return {"ids": ids, "doc_tokens": sizes, "hilbert_key": self._keys(ids, sizes)}

    def _keys(self, ids: pa.Array, sizes: np.ndarray) -> np.ndarray:
        flat_ids = np.frombuffer(b"".join(as_list(ids)), ID_TYPE)
        entries, counts = np.unique(
            np.repeat(np.arange(len(sizes)) << 32, sizes) | flat_ids, return_counts=True
        )
        rows = entries >> 32
        tokens = entries & 0xFFFFFFFF
        weights = np.sqrt(counts)
        projected = [
            np.bincount(rows, weights * axis[tokens], len(sizes))
            for axis in self._directions
        ]
        # Projections of a unit vector are roughly normal, so the logistic function spreads them across the grid.
        quantiles = (
            1 + np.tanh(0.85 * np.column_stack(projected) / np.sqrt(sizes)[:, None])
        ) / 2
        bits = _KEY_BITS // len(self._directions)
        return hilbert_keys(np.rint(quantiles * (2**bits - 1)), bits)

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Encode plain words directly with the BPE model and fall back to the full tokenizer for other parts."""
        tokenize = self._tokenizer.model.tokenize
        fast_path_ids = [
            pre_tokens
            and array(
                "I",
                [token.id for pre_token in pre_tokens for token in tokenize(pre_token)],
            ).tobytes()
            for pre_tokens in map(self._plain.pre_tokens, parts)
        ]
        fallback_ids = iter(
            self._encode_fully(
                [part for part, ids in zip(parts, fast_path_ids) if ids is None]
            )
        )
        return [next(fallback_ids) if ids is None else ids for ids in fast_path_ids]

    def _encode_fully(self, parts: list[str]) -> list[bytes]:
        encoded = []
        for batch_start in range(0, len(parts), _PARTS_PER_CALL):
            batch = parts[batch_start : batch_start + _PARTS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE).tobytes()
            sizes = (
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
                * ID_TYPE.itemsize
            )
            offsets = sizes_to_offsets(sizes).tolist()
            encoded += [ids[start:end] for start, end in zip(offsets, offsets[1:])]
        return encoded
