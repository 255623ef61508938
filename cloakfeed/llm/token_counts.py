"""Token counting that skips BPE merges for words known to encode to a single token."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cloakfeed.llm.arrays import as_list
from cloakfeed.llm.corpus import text_or_empty
from cloakfeed.llm.tasks import MemoCache, WorkerSingleton, with_computed_columns
from cloakfeed.llm.vocabularies import (
    split_independent_parts,
    load_tokenizer,
    pre_tokens,
)


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``n_tokens``, each text's token count under the given ``tokenizers`` JSON file, without a shuffle.

    No special tokens are added, and a special token within a text counts as one token. Null and empty
    texts have zero tokens. Every row is counted independently, including duplicates.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(tokenizer_json)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.normalized or token.single_word or token.lstrip or token.rstrip
        for token in added_tokens
    ):
        raise ValueError("only added tokens that are matched literally are supported")
    counter = WorkerSingleton(
        docs.sparkSession, TokenCounter, tokenizer_json, find_whole_tokens(tokenizer)
    )
    return with_computed_columns(
        docs,
        lambda texts: {"n_tokens": counter.get().count(texts)},
        "n_tokens long",
        text_or_empty(),
    )


def find_whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Find the pre-tokens that encode to a single token by tokenizing each vocabulary entry in isolation.

    Vocabulary membership is not sufficient: merge order or end-of-word handling may still split an entry.
    """
    model = tokenizer.model
    word_suffix = getattr(model, "end_of_word_suffix", None) or ""
    candidates = {
        token.removesuffix(word_suffix)
        for token in tokenizer.get_vocab(with_added_tokens=False)
    }
    return frozenset(
        candidate for candidate in candidates if len(model.tokenize(candidate)) == 1
    )


class TokenCounter:
    """Counts each pre-token in ``whole_tokens`` as one token and runs the tokenizer model on the rest."""

    def __init__(self, tokenizer_json: str, whole_tokens: frozenset[str]):
        self._tokenizer = tokenizer = load_tokenizer(tokenizer_json)
        self._whole_tokens = whole_tokens
        model = tokenizer.model
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._merged = MemoCache(
            lambda pre_tokens: [
                len(model.tokenize(pre_token)) for pre_token in pre_tokens
            ],
            200_000,
        )
        self._counted = MemoCache(self._count_parts)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        parts = split_independent_parts(self._tokenizer, texts)
        counts = np.array(self._counted(as_list(parts.vocabulary)), np.int64)
        return np.bincount(parts.rows, counts[parts.codes], len(texts)).astype(np.int64)

    def _count_parts(self, parts: list[str]) -> list[int]:
        counts, part_indices, to_tokenize = [], [], []
        for index, part in enumerate(parts):
            segments = self._added.split(part)
            part_pre_tokens = [
                pre_token
                for segment in segments
                for pre_token in pre_tokens(self._tokenizer, segment)
            ]
            remaining = [
                pre_token
                for pre_token in part_pre_tokens
                if pre_token not in self._whole_tokens
            ]
            counts.append(len(segments) - 1 + len(part_pre_tokens) - len(remaining))
            part_indices += [index] * len(remaining)
            to_tokenize += remaining
        for index, token_count in zip(part_indices, self._merged(to_tokenize)):
            counts[index] += token_count
        return counts
