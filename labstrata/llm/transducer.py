"""A memory-mapped minimal acyclic finite-state transducer (FST) from words to token ids.

Each arc consumes one byte and emits token ids. Ids are emitted on the earliest arc whose words all
share them as an output prefix, and states with identical arcs are merged, so words share suffixes
as well as prefixes. This is the canonical form from Mihov and Maurel, "Direct Construction of
Minimal Acyclic Subsequential Transducers" (2000).

The file layout is little-endian: the start state, the arc count and each arc's ``state * 257 +
label`` in ascending order (all int64), followed by the arc targets, the output offsets and the
outputs (all int32).
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from labstrata.llm.arrays import (
    flatten_bytes,
    concat_lists,
    to_list_array,
    lengths_to_offsets,
)

END_OF_WORD = 256
NUM_LABELS = 257

Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_lexicon(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize a transducer that maps exactly the lexicon's words to their token ids."""
    states = {(): 0}

    def build_state(entries: list[Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            group = list(group)
            output_prefix = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            target = (
                0
                if label == END_OF_WORD
                else build_state(group, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    entries = [((*word, END_OF_WORD), tuple(lexicon[word])) for word in sorted(lexicon)]
    start_state = build_state(entries, 0, 0)
    keys, targets, outputs = [], [], []
    for arcs, state in states.items():
        for label, target, output in sorted(arcs):
            keys.append(state * NUM_LABELS + label)
            targets.append(target)
            outputs.append(output)
    return b"".join(
        [
            np.array([start_state, len(keys), *keys], "<i8"),
            np.array(targets, "<i4"),
            lengths_to_offsets([len(output) for output in outputs]).astype("<i4"),
            np.array([token_id for output in outputs for token_id in output], "<i4"),
        ]
    )


class Transducer:
    """A memory-mapped transducer file whose pages are shared by all workers on a host."""

    def __init__(self, path: str):
        buffer = np.asarray(np.memmap(path, np.uint8, "r"))
        self._start, n_arcs = buffer[:16].view("<i8").tolist()
        self._keys = buffer[16 : 16 + 8 * n_arcs].view("<i8")
        arc_data = buffer[16 + 8 * n_arcs :].view("<i4")
        self._targets, offsets, outputs = np.split(arc_data, [n_arcs, 2 * n_arcs + 1])
        self._outputs = to_list_array(outputs, offsets)

    @property
    def arc_count(self) -> int:
        """The number of arcs in the transducer."""
        return len(self._keys)

    def translate(self, words: pa.BinaryArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of accepted words and their token ids, advancing all words byte by byte."""
        data, offsets = flatten_bytes(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], END_OF_WORD)
        lengths = np.diff(offsets) + 1
        label_offsets = lengths_to_offsets(lengths)

        matched_arcs = np.full(len(labels), -1, np.int32)
        positions = label_offsets[:-1]
        states = np.full(len(words), self._start)
        while len(positions) and self.arc_count:
            lookup_keys = states.astype(np.int64) * NUM_LABELS + labels[positions]
            arcs = np.searchsorted(self._keys, lookup_keys).clip(max=self.arc_count - 1)
            has_arc = self._keys[arcs] == lookup_keys
            matched_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[positions] != END_OF_WORD)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        accepted = matched_arcs[label_offsets[1:] - 1] >= 0
        outputs = self._outputs.take(matched_arcs[np.repeat(accepted, lengths)])
        return accepted, concat_lists(outputs, lengths_to_offsets(lengths[accepted]))
