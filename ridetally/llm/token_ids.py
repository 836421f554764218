"""Encode token ids as a binary column of little-endian uint32 values, the format training data loaders read."""

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ridetally.llm.arrays import from_lists, run_sums, to_binary, to_lists
from ridetally.llm.texts import hash_strings, split_words

TOKEN_DTYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 2048
# Rarely appears in text, and byte-level tokenizers encode it as a single id.
_SEPARATOR = "\x7f"
# A mix of word and whitespace types, used to detect whether a tokenizer is whitespace-sensitive.
_PROBE_TEXT = " Rain\tin 's-Hertogenbosch ,\n\n12 34\vmm .\f.\r\nrain  "


def concat_word_ids(
    word_ids: pa.ListArray, codes: np.ndarray, words_per_text: np.ndarray
) -> pa.BinaryArray:
    """Concatenate the token ids of each text's words. `codes` index into `word_ids`, one list per distinct word."""
    ids, lengths = from_lists(word_ids.take(codes))
    return to_binary(ids.astype(TOKEN_DTYPE), run_sums(lengths, words_per_text))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism defaults to off, as a task has only one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class CachingEncoder:
    """Encodes texts with `tokenizers`, without adding special tokens.

    A tokenizer that drops whitespace between words gives a word the same ids in any context, so each
    distinct word is encoded once and cached. Other tokenizers encode whole texts. Broadcast the
    encoder to let each worker reuse its cache across tasks.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = 48 << 20):
        self._definition = tokenizer_json
        self._cache_bytes = cache_bytes
        self._words = pa.array([""])
        self._word_ids = pa.array([[]], _ID_LIST_TYPE)
        # Sorted word hashes, and each word's index into the two arrays above.
        self._hashes = hash_strings(self._words)
        self._places = np.zeros(1, np.int32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(self._definition)

    @cached_property
    def _drops_white_space(self) -> bool:
        return np.array_equal(
            self._ids(_PROBE_TEXT),
            np.concatenate([self._ids(word) for word in _PROBE_TEXT.split()]),
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if not self._drops_white_space:
            return pa.array(
                [
                    self._ids(text).astype(TOKEN_DTYPE).tobytes()
                    for text in texts.to_pylist()
                ],
                pa.binary(),
            )
        words, codes, lengths = split_words(texts.cast(pa.string()))
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        slots = np.empty(len(words), np.int64)
        slots[order] = np.searchsorted(self._hashes, hashes[order])
        cache_indices = self._places[np.minimum(slots, len(self._places) - 1)]
        misses = order[
            pc.not_equal(self._words.take(cache_indices), words).to_numpy(
                zero_copy_only=False
            )[order]
        ]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        strings = new_words.to_numpy(zero_copy_only=False)
        chunks = (
            strings[start : start + _WORDS_PER_CALL]
            for start in range(0, len(strings), _WORDS_PER_CALL)
        )
        word_ids = pa.concat_arrays([self._word_ids, *map(self._encode_words, chunks)])
        # Frequent words appear early, so a full cache stops accepting entries instead of evicting.
        if self._words.nbytes + word_ids.nbytes <= self._cache_bytes:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
            self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
            self._places = np.insert(self._places, slots[misses], cache_indices[misses])
        return concat_word_ids(word_ids.take(cache_indices), codes, lengths)

    def _encode_words(self, words: np.ndarray) -> pa.ListArray:
        """Encode words in one call, falling back to much slower per-word calls if the separator cannot delimit them."""
        separator = self._ids(_SEPARATOR)
        ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        if len(separator) != 1 or len(ends := np.flatnonzero(ids == separator)) != len(
            words
        ):
            return pa.array([self._ids(word) for word in words], _ID_LIST_TYPE)
        return to_lists(np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )
