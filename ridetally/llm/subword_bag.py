"""A text classifier that averages subword embeddings and feeds the mean to a linear softmax layer.

A word's subwords are the word itself and its character n-grams, so an unseen misspelling still
shares most of its vectors with the correct spelling (Joulin et al., "Bag of tricks for efficient
text classification"; Bojanowski et al., "Enriching word vectors with subword information").
"""

from dataclasses import dataclass
from functools import cached_property
from string import punctuation
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ridetally.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    lengths_to_run_ids,
    spans,
)
from ridetally.llm.texts import hash_strings, split_words

_NGRAM_SIZES = (3, 4, 5)
# Pad every bag with this many zero vectors so that one spurious n-gram cannot dominate a short text.
_PADDING = 256
# Term frequencies are per thousand, which keeps vector magnitudes near 1.
_SCALE = 1000
_STEP_SIZE = 0.05
_MOMENTUM = 0.9
_SIZE_MOMENTUM = 0.99


class Bags(NamedTuple):
    """A batch of texts as two sparse mappings: text to words, and word to subwords."""

    texts: int
    words: int
    # One entry per distinct (text, word) pair. `shares` is the word count normalized by the text's subword count.
    text_of_use: np.ndarray
    word_of_use: np.ndarray
    shares: np.ndarray
    # One entry per (word, subword) pair. Subwords are stored as hashes.
    word_of_subword: np.ndarray
    subwords: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        """Build bags from texts, lowercasing words and stripping their surrounding punctuation."""
        raw_words, codes, lengths = split_words(texts)
        words = pc.utf8_trim(pc.utf8_lower(raw_words), punctuation).dictionary_encode()
        word_of_subword, subwords = _hash_subwords(words.dictionary)
        keys, counts = np.unique(
            lengths_to_run_ids(lengths) << 32 | words.indices.to_numpy()[codes],
            return_counts=True,
        )
        text_indices, word_indices = np.divmod(keys, 2**32)
        bag_sizes = (
            np.bincount(
                text_indices, counts * np.bincount(word_of_subword)[word_indices]
            )
            + _PADDING
        )
        freqs = _SCALE * counts / bag_sizes[text_indices]
        return cls(
            len(texts),
            len(words.dictionary),
            text_indices,
            word_indices,
            freqs,
            word_of_subword,
            subwords,
        )

    def shares_of(self, vocab: pd.Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, vocabulary index and term frequency for each occurrence of a `vocab` subword."""
        indices = vocab.get_indexer(self.subwords)
        words = self.word_of_subword[indices >= 0]
        indices = indices[indices >= 0]
        match_counts = np.bincount(words, minlength=self.words)
        repeats = match_counts[self.word_of_use]
        indices = indices[np.argsort(words, kind="stable")][
            spans(lengths_to_offsets(match_counts)[self.word_of_use], repeats)
        ]
        return (
            np.repeat(self.text_of_use, repeats),
            indices,
            np.repeat(self.shares, repeats),
        )


@dataclass(frozen=True)
class SubwordBagModel:
    """Binary classifier with one `embeddings` row per entry in `subwords`. Unknown subwords map to the zero vector."""

    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(
        cls,
        subwords: np.ndarray,
        features: np.ndarray,
        labels: np.ndarray,
        weight_decay: np.ndarray,
        dimensions: int = 16,
        steps: int = 150,
    ) -> "SubwordBagModel":
        """Jointly fit the embeddings and the softmax layer using full-batch Adam on the cross-entropy loss.

        `features` has one row per example and one column per subword; `weight_decay` has one value per subword.
        """
        output = np.random.default_rng(0).standard_normal((dimensions, 2)) / np.sqrt(
            dimensions
        )
        parameters = embeddings, output, bias = (
            np.zeros((len(subwords), dimensions)),
            output,
            np.zeros(2),
        )
        first_moments, second_moments = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )
        for step in range(1, steps + 1):
            # Both layers are linear, so the output layer can be applied before averaging, which is cheaper.
            errors = (
                _softmax(features @ (embeddings @ output).astype(features.dtype) + bias)
                - np.eye(2)[labels]
            )
            subword_errors = (errors.T.astype(features.dtype) @ features).T
            gradients = (
                subword_errors @ output.T + weight_decay[:, None] * embeddings,
                embeddings.T @ subword_errors + weight_decay.min(initial=1) * output,
                errors.sum(axis=0),
            )
            for param, gradient, first_moment, second_moment in zip(
                parameters, gradients, first_moments, second_moments
            ):
                first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - _SIZE_MOMENTUM) * (gradient**2 - second_moment)
                rms = np.sqrt(second_moment / (1 - _SIZE_MOMENTUM**step)) + 1e-8
                param -= _STEP_SIZE * first_moment / (1 - _MOMENTUM**step) / rms
        return cls(subwords, embeddings, output, bias)

    @cached_property
    def _places(self) -> pd.Index:
        return pd.Index(self.subwords)

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the mean subword embedding of each text."""
        text_indices, vocab_indices, freqs = Bags.of(texts).shares_of(self._places)
        return np.column_stack(
            [
                np.bincount(text_indices, freqs * column[vocab_indices], len(texts))
                for column in self.embeddings.T
            ]
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return _softmax(self.embed(texts) @ self.output + self.bias)[:, 1]


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    delimited = "".join(f"<{word}>" for word in words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(words).to_numpy() + 2
    word_indices = [np.arange(len(words), dtype=np.int32)]
    hashes = [hash_strings(words)]
    for size in _NGRAM_SIZES:
        counts = np.maximum(lengths - size + 1, 0)
        starts = spans(lengths_to_offsets(lengths)[:-1], counts)
        word_indices.append(np.repeat(word_indices[0], counts))
        hashes.append(hash_rows([code_points[starts + shift] for shift in range(size)]))
    return np.concatenate(word_indices), np.concatenate(hashes)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
