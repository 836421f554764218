"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored as one flat array.

Words with a common prefix share their leading states, as in a trie. Ids are emitted on the earliest arc
that determines them, so words with a common suffix have the same remaining output and share their trailing
states too (Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers").
"""

from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from ridetally.llm.arrays import from_binary, lengths_to_offsets, spans, to_lists

CELL_DTYPE = np.dtype("<i8")

# Arcs are labelled with a byte or with this end-of-word marker.
_END_LABEL = 256
_NUM_LABELS = _END_LABEL + 1

_Entry = tuple[bytes, tuple[int, ...]]
# (label, output ids, target state)
_Arc = tuple[int, tuple[int, ...], int]


def compile_transducer(entries: Iterable[tuple[bytes, Sequence[int]]]) -> np.ndarray:
    """Compile distinct words and their token ids into a serialized transducer.

    The array holds the start state and arc count, followed by the sorted arc keys (state and label),
    the arc targets, each arc's offset into the output ids, and finally the output ids.
    """
    states: dict[tuple[_Arc, ...], int] = {(): 0}

    def build_arcs(prefix_length: int, group: list[_Entry]) -> list[_Arc]:
        """Build the outgoing arcs for words with a common prefix, assuming none of their ids have been emitted."""
        arcs = []
        for byte, members in groupby(
            group, lambda entry: entry[0][prefix_length : prefix_length + 1]
        ):
            if not byte:
                arcs.append((_END_LABEL, next(members)[1], 0))
                continue
            child_arcs = build_arcs(prefix_length + 1, list(members))
            common_output = commonprefix([ids for _, ids, _ in child_arcs])
            state = tuple(
                (label, ids[len(common_output) :], target)
                for label, ids, target in child_arcs
            )
            arcs.append((byte[0], common_output, states.setdefault(state, len(states))))
        return sorted(arcs)

    start_arcs = tuple(
        build_arcs(0, sorted((word, tuple(ids)) for word, ids in entries))
    )
    start_state = states.setdefault(start_arcs, len(states))
    arcs = [arc for state in states for arc in state]
    sections = [
        [start_state, len(arcs)],
        [
            state_id * _NUM_LABELS + label
            for state, state_id in states.items()
            for label, _, _ in state
        ],
        [target for _, _, target in arcs],
        lengths_to_offsets([len(ids) for _, ids, _ in arcs]),
        [token for _, ids, _ in arcs for token in ids],
    ]
    return np.concatenate([np.array(section, CELL_DTYPE) for section in sections])


class Transducer:
    """A zero-copy view of a serialized transducer, so all workers on a host can share one memory-mapped array."""

    def __init__(self, buffer: np.ndarray):
        self._first_state, num_arcs = buffer[:2]
        self._keys, self._targets, self._starts, self._ids = np.split(
            buffer[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )

    @property
    def state_count(self) -> int:
        return int(self._first_state) + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and their token ids. Vectorized across words, one byte per step."""
        word_bytes, sizes = from_binary(words)
        offsets = lengths_to_offsets(sizes)[:-1]
        is_known = np.zeros(len(words), bool)
        active_words = np.arange(len(words) if len(self._keys) else 0)
        states = np.full(len(active_words), self._first_state)
        emissions, depth = [np.empty((2, 0), np.int64)], 0
        while len(active_words):
            has_more = sizes[active_words] > depth
            labels = np.full(len(active_words), _END_LABEL)
            labels[has_more] = word_bytes[offsets[active_words[has_more]] + depth]
            keys = states * _NUM_LABELS + labels
            arcs = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            found = self._keys[arcs] == keys
            has_output = found & (self._starts[arcs + 1] > self._starts[arcs])
            emissions.append(np.stack([active_words[has_output], arcs[has_output]]))
            is_known[active_words[found & ~has_more]] = True
            active_words = active_words[found & has_more]
            states = self._targets[arcs[found & has_more]]
            depth = depth + 1
        return is_known, self._emitted(is_known, *np.concatenate(emissions, axis=1))

    def _emitted(
        self, is_known: np.ndarray, word_indices: np.ndarray, arcs: np.ndarray
    ) -> pa.ListArray:
        order = np.argsort(word_indices, kind="stable")
        order = order[is_known[word_indices[order]]]
        starts = self._starts[arcs[order]]
        counts = self._starts[arcs[order] + 1] - starts
        lengths = np.bincount(word_indices[order], counts, len(is_known))[is_known]
        return to_lists(self._ids[spans(starts, counts)].astype(np.int32), lengths)
