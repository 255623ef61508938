"""Helpers for loading tokenizer files and pre-tokenizing text."""

import os
import re
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cloakfeed.llm.arrays import EncodedWords, dictionary_encode_words, split_words

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_SPACING_PROBE = " One,  two\tthree\n\n4 5\r\n's\x0b.\x0c. "
# Latin and Cyrillic letters, and common trailing punctuation.
_LETTER_CHARS = "".join(
    filter(str.isalpha, map(chr, (*range(0x180), *range(0x410, 0x450))))
)
_PUNCTUATION = '!"#$%&)*,-.:;?]'


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return a tokenizer file's path on the submitting machine. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from a JSON string, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_independent_parts(tokenizer: Tokenizer, texts: pa.Array) -> EncodedWords:
    """Return parts that can be tokenized independently: words if the tokenizer drops whitespace, else whole texts."""

    def encode_ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if encode_ids(_SPACING_PROBE) == [
        token for word in _SPACING_PROBE.split() for token in encode_ids(word)
    ]:
        return split_words(texts)
    return dictionary_encode_words(
        pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
    )


def pre_tokens(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize ``text`` for the tokenizer's model. Assumes it contains no added tokens."""
    if (normalizer := tokenizer.normalizer) is not None:
        text = normalizer.normalize_str(text)
    if (pre_tokenizer := tokenizer.pre_tokenizer) is None:
        return [text]
    return [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]


class PlainWordPreTokenizer:
    """Lookup-table pre-tokenizer for *plain* words: letters followed by optional punctuation.

    Normalizing and splitting a word costs a tokenizer about three times as much as merging it. Many tokenizers
    only map such a word character by character and split it before the punctuation. This is verified on
    every pair of adjacent characters; if the tokenizer behaves differently, no word is treated as plain.
    """

    def __init__(self, tokenizer: Tokenizer):
        char_pre_tokens = {
            char: pre_tokens(tokenizer, char) for char in _LETTER_CHARS + _PUNCTUATION
        }
        self._table = {
            ord(char): tokens[0]
            for char, tokens in char_pre_tokens.items()
            if len(tokens) == 1
        }
        letters, punctuation = (
            "".join(char for char in charset if ord(char) in self._table)
            for charset in (_LETTER_CHARS, _PUNCTUATION)
        )
        is_usable = (
            letters and punctuation and self._fits(tokenizer, letters, punctuation)
        )
        self._pattern = re.compile(
            f"([{letters}]++)([{re.escape(punctuation)}]*+)" if is_usable else "(?!)"
        )

    def pre_tokens(self, word: str) -> list[str] | None:
        """Return the pre-tokens of ``word``, or ``None`` if it is not a plain word."""
        if (match := self._pattern.fullmatch(word)) is None:
            return None
        return [run.translate(self._table) for run in match.groups() if run]

    def _fits(self, tokenizer: Tokenizer, letters: str, punctuation: str) -> bool:
        if any(
            set(token.content) <= set(letters + punctuation)
            for token in tokenizer.get_added_tokens_decoder().values()
        ):
            return False
        runs = [
            _all_pairs(letters),
            _all_pairs(punctuation),
            *chain.from_iterable(product(letters, punctuation)),
        ]
        return pre_tokens(tokenizer, "".join(runs)) == [
            run.translate(self._table) for run in runs
        ]


def _all_pairs(characters: str) -> str:
    return "".join(chain.from_iterable(product(characters, repeat=2)))
