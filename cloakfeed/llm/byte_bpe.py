"""Linear-time byte-level BPE using backtracking instead of merging.

A token sequence is the BPE encoding of a text if and only if every adjacent pair is *compatible*: running BPE
on the pair's bytes alone yields the same two tokens. The encoder therefore tries the longest token at each
position and backtracks when none fits. Each prefix has only one such sequence, so no position is reached twice.
"""

import base64
import sys
from array import array
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakfeed.llm.arrays import as_list, byte_lengths, concat_runs
from cloakfeed.llm.corpus import text_or_empty
from cloakfeed.llm.tasks import MemoCache, WorkerSingleton, with_computed_columns
from cloakfeed.llm.vocabularies import ID_TYPE

# Pre-tokenization pattern: splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = sys.maxsize
# Empty start-of-sequence sentinel. The tokens compatible with it are exactly those reachable through merges.
_START = -1
_MAX_CACHED_PAIRS = 600_000


def encode_documents(
    docs: DataFrame,
    ranks_path: str | Path,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``ids``, the packed four-byte token ids, matching tiktoken without special tokens.

    With ``round_trip``, the ids are also decoded into ``decoded`` in the same pass. Null and empty texts
    produce no ids. Every row, including duplicates, is encoded independently, with no shuffle.
    """
    codec = WorkerSingleton(
        docs.sparkSession,
        ByteBpe,
        read_ranks(ranks_path),
        pattern,
        find_unclassified_characters(),
    )

    def encode(texts: pa.Array) -> dict:
        ids = codec.get().encode(texts)
        decoded = {"decoded": codec.get().decode(ids)} if round_trip else {}
        return {"n_tokens": byte_lengths(ids) // ID_TYPE.itemsize, "ids": ids} | decoded

    schema = (
        "n_tokens long, ids binary, decoded binary"
        if round_trip
        else "n_tokens long, ids binary"
    )
    return with_computed_columns(docs, encode, schema, text_or_empty())


def decode_documents(encoded: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null is treated as empty; an unknown id yields null."""
    codec = WorkerSingleton(encoded.sparkSession, ByteBpe, read_ranks(ranks_path))
    ids = F.coalesce("ids", F.lit(b""))
    return with_computed_columns(
        encoded,
        lambda values: {"decoded": codec.get().decode(values)},
        "decoded binary",
        ids,
    )


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token ids."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single bytes")
    return ranks


def find_unclassified_characters() -> str:
    """Return letters and digits in the installed ``regex`` package that are newer than tiktoken's Unicode tables."""
    char_class = r"[\p{L}\p{N}]"
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    regex_chars = "".join(regex.findall(char_class, "".join(map(chr, range(0x40000)))))
    probe = tiktoken.Encoding(
        "classes", pat_str=char_class, mergeable_ranks=single_bytes, special_tokens={}
    )
    return "".join(
        sorted(
            set(regex_chars) - set(bytes(probe.encode_ordinary(regex_chars)).decode())
        )
    )


class ByteBpe:
    """Byte-level BPE tokenizer for Arrow arrays. Bytes are represented internally as Latin-1 characters."""

    def __init__(
        self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, unclassed: str = ""
    ):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._spellings = {rank: token for token, rank in self._ranks.items()} | {
            _START: ""
        }
        by_rank = {rank: token for token, rank in ranks.items()}
        self._contents = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 2)], pa.binary()
        )
        self._matcher = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._matcher.add_word(token, (len(token), rank))
        self._matcher.make_automaton()
        self._shorter = {
            rank: self._longest_prefix(token) for token, rank in self._ranks.items()
        }
        self._pattern = regex.compile(pattern)
        self._unclassed = unclassed
        self._as_symbols = dict.fromkeys(
            map(ord, unclassed), "\N{REPLACEMENT CHARACTER}"
        )
        self._pairs: dict[int, bool] = {}
        self._encoded = MemoCache(
            lambda pieces: [self._encode_piece(piece) for piece in pieces], 400_000
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        has_unclassified = pc.match_substring_regex(
            texts, f"[\N{REPLACEMENT CHARACTER}{self._unclassed}]"
        ).to_pylist()
        pieces_per_text = map(self._split, as_list(texts), has_unclassified)
        return pa.array(
            [b"".join(self._encoded(pieces)) for pieces in pieces_per_text], pa.binary()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to bytes."""
        flat_ids = np.minimum(
            np.frombuffer(b"".join(as_list(ids)), ID_TYPE), len(self._contents) - 1
        )
        return concat_runs(
            self._contents.take(flat_ids), byte_lengths(ids) // ID_TYPE.itemsize
        )

    def _split(self, text: str, has_unclassified: bool) -> list[str]:
        if not has_unclassified:
            return self._pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(text.translate(self._as_symbols))
        ]

    def _encode_piece(self, text: str) -> bytes:
        """Encode one piece. A piece in the vocabulary maps to a single token, even if no merges produce it."""
        piece = text.encode().decode("latin-1")
        return array(
            "I",
            [self._ranks[piece]] if piece in self._ranks else self._backtrack(piece),
        ).tobytes()

    def _backtrack(self, piece: str) -> list[int]:
        """Tokenize ``piece`` by backtracking. ``candidates`` holds the longest untried token at each position."""
        candidates: list[int | None] = [None] * len(piece)
        for last_pos, (length, token) in self._matcher.iter(piece):
            candidates[last_pos + 1 - length] = token
        tokens, pos = [_START], 0
        while pos < len(piece):
            if (token := candidates[pos]) is None:
                pos -= len(self._spellings[tokens.pop()])
                continue
            candidates[pos] = self._shorter[token]
            if self._compatible(tokens[-1], token):
                tokens.append(token)
                pos += len(self._spellings[token])
        return tokens[1:]

    def _longest_prefix(self, token: str) -> int | None:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks), None
        )

    def _compatible(self, left: int, right: int) -> bool:
        pair_key = left << 32 | right
        if (is_compatible := self._pairs.get(pair_key)) is None:
            if len(self._pairs) >= _MAX_CACHED_PAIRS:
                self._pairs.clear()
            is_compatible = self._pairs[pair_key] = self._stay_apart(
                self._spellings[left], self._spellings[right]
            )
        return is_compatible

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE merges, lowest rank first, rebuild both tokens without crossing their boundary."""
        joined, get_rank = left + right, self._ranks.get
        boundaries = list(range(len(joined) + 1))
        ranks = [get_rank(joined[pos : pos + 2], _NO_MERGE) for pos in boundaries[:-2]]
        while (min_rank := min(ranks, default=_NO_MERGE)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            if boundaries[pos + 1] == len(left):
                return False
            del boundaries[pos + 1], ranks[pos]
            for neighbor in range(max(pos - 1, 0), min(pos + 1, len(ranks))):
                ranks[neighbor] = get_rank(
                    joined[boundaries[neighbor] : boundaries[neighbor + 2]], _NO_MERGE
                )
        return set(boundaries) == {0, len(left), len(joined)}
