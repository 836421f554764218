"""Byte-level BPE tokenizer: pre-tokenization, pair merging and the mapping from token ids to bytes."""

import json
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from ridetally.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    lengths_to_run_ids,
    find_runs,
    to_binary,
    to_lists,
)

# Longer words are merged individually with a heap because the batch algorithm is quadratic in word length.
MAX_BATCH_WORD_BYTES = 64

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
# English contraction suffixes that the byte-level pre-tokenizer treats as separate words.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class ByteLevelBPE:
    """Tokenizer loaded from a `tokenizers` file with a BPE model, byte-level pre-tokenizer and no normalizer."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self.special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in self.special_ids.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )
        # A pair's position in this index is its merge rank; lower ranks are merged first.
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._products = np.array([vocab[left + right] for left, right in merges])

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Pre-tokenize texts, returning a flat array of words and the word count per text.

        A word is a special token, a contraction suffix, or a run of letters, numbers, other symbols or whitespace.
        The last whitespace character before a run joins the run if it is a space, and is a separate word otherwise.
        """
        data, byte_lengths = from_binary(texts)
        text_offsets = lengths_to_offsets(byte_lengths)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        specials = {}
        for token in self.special_ids:
            specials[token] = positions = _find_occurrences(
                data, is_boundary, np.flatnonzero(data == token[0]), token
            )
            is_boundary[positions] = is_boundary[positions + len(token)] = True

        is_word_start = _find_run_starts(data, is_boundary)
        apostrophes = np.flatnonzero(is_word_start[:-1] & (data == ord("'")))
        contractions = {
            suffix: _find_occurrences(data, is_boundary, apostrophes, suffix)
            for suffix in _CONTRACTIONS
        }
        for word, positions in (contractions | specials).items():
            is_word_start[positions[:, None] + np.arange(1, len(word))] = False
            is_word_start[positions + len(word)] = True
        word_offsets = np.flatnonzero(is_word_start)
        return to_binary(data, np.diff(word_offsets)), np.diff(
            np.searchsorted(word_offsets, text_offsets)
        )

    def merge(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return each word's token ids by merging its lowest-ranked pair, leftmost first, until no merge applies."""
        data, byte_lengths = from_binary(words)
        is_unbatched = (byte_lengths > MAX_BATCH_WORD_BYTES) | _is_in(
            words, list(self.special_ids)
        )
        batch_mask = np.repeat(~is_unbatched, byte_lengths)
        parts = self._merge_together(
            lengths_to_run_ids(byte_lengths)[batch_mask],
            self._byte_ids[data[batch_mask]],
        )
        for word_index in np.flatnonzero(is_unbatched):
            word = words[word_index].as_py()
            ids = (
                [self.special_ids[word]]
                if word in self.special_ids
                else self._merge_long(word)
            )
            parts.append((np.full(len(ids), word_index), ids))
        word_indices, ids = map(np.concatenate, zip(*parts))
        ordered_ids = ids[np.argsort(word_indices, kind="stable")].astype(np.int32)
        return to_lists(ordered_ids, np.bincount(word_indices, minlength=len(words)))

    def _merge_together(
        self, word_indices: np.ndarray, ids: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply one merge per word per iteration, moving fully merged words and their ids to the result."""
        completed = [(word_indices[:0], ids[:0])]
        no_merge_rank = len(self._pairs)
        while len(ids):
            ranks = self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            starts, lengths = find_runs(word_indices)
            ranks[starts - 1] = ranks[ranks < 0] = no_merge_rank
            min_ranks, positions = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts), 1 << 32
            )
            can_merge = min_ranks < no_merge_rank
            active_mask = np.repeat(can_merge, lengths)
            completed.append((word_indices[~active_mask], ids[~active_mask]))
            ids[positions[can_merge]] = self._products[min_ranks[can_merge]]
            active_mask[positions[can_merge] + 1] = False
            word_indices = word_indices[active_mask]
            ids = ids[active_mask]
        return completed

    def _merge_long(self, word: bytes) -> list[int]:
        tombstone = -1
        ids = [*self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), tombstone]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))

        def get_pair_rank(pos: int) -> int | None:
            pair = ids[pos] << 32 | ids[next_pos[pos]]
            return self._pairs.get_loc(pair) if pair in self._pairs else None

        heap = [
            (rank, pos)
            for pos in range(len(word))
            if (rank := get_pair_rank(pos)) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self._products[rank]), tombstone
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for affected_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(affected_pos)) is not None:
                    heappush(heap, (rank, affected_pos))
        return [token_id for token_id in ids if token_id != tombstone]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest use U+0100 onwards."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _is_in(words: pa.BinaryArray, value_set: list[bytes]) -> np.ndarray:
    return pc.is_in(words, pa.array(value_set, pa.binary())).to_numpy(
        zero_copy_only=False
    )


def _find_occurrences(
    data: np.ndarray, is_boundary: np.ndarray, positions: np.ndarray, word: bytes
) -> np.ndarray:
    """Filter first-byte match positions to those where all of `word` matches without crossing a boundary."""
    for offset in range(1, len(word)):
        positions = positions[~is_boundary[positions + offset]]
        positions = positions[data[positions + offset] == word[offset]]
    return positions


def _find_run_starts(data: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    classes = _classify_characters([chr(byte) for byte in range(256)])[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    widths = np.diff(np.flatnonzero(data[non_ascii] >= 0xC0), append=len(non_ascii))
    chars = to_binary(data[non_ascii], widths).cast(pa.string()).dictionary_encode()
    classes[non_ascii] = np.repeat(
        _classify_characters(chars.dictionary.to_pylist())[chars.indices.to_numpy()],
        widths,
    )

    is_run_start = is_boundary.copy()
    is_run_start[1:-1] |= classes[1:] != classes[:-1]
    last_spaces = np.flatnonzero(
        (classes == _SPACE) & is_run_start[1:] & ~is_boundary[1:]
    )
    is_run_start[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
        last_spaces -= is_continuation_byte
    is_run_start[last_spaces] = True
    return is_run_start


def _classify_characters(chars: list[str]) -> np.ndarray:
    """Classify characters with the `tokenizers` regex engine, since its Unicode version may differ from Python's."""
    classes = np.full(len(chars), _OTHER, np.uint8)
    text = "".join(chars)
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        unmatched_chars = set(
            normalizers.Replace(Regex(pattern), "").normalize_str(text)
        )
        classes[np.array([char not in unmatched_chars for char in chars], bool)] = (
            char_class
        )
    return classes
