"""Merge rules and token decoding for a byte-level BPE vocabulary."""

import heapq
import json
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from labstrata.llm.arrays import flatten_bytes, to_list_array, lengths_to_offsets

MAX_VECTORIZED_WORD_BYTES = 48
NO_RULE = np.iinfo(np.int64).max
LOW_BITS_MASK = 2**32 - 1


def _byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise a placeholder."""
    placeholders = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in characters
    ]


class Vocabulary:
    """Exact BPE merging and decoding, built from the contents of a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        self._byte_ids = np.array([vocab[char] for char in alphabet])
        self.specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        # Pack the rank into the bits above the merged token id, so the smallest rule applies first.
        self._rules = {}
        self._may_join = np.zeros((256, 256), bool)
        for rank, pair in enumerate(config["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._rules[vocab[left] << 32 | vocab[right]] = (
                rank << 32 | vocab[left + right]
            )
            if left[-1] in char_to_byte and right[0] in char_to_byte:
                self._may_join[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
        self._pair_index = pd.Index(list(self._rules), dtype=np.int64)
        self._rule_table = np.array([*self._rules.values(), NO_RULE])

        id_to_bytes = {token_id: special for special, token_id in self.specials.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one segment of any length, using a (rank, position) heap over a linked list."""
        size, heap = len(symbols), []
        next_pos = array("i", range(1, size + 1))
        prev_pos = array("i", range(-1, size))
        # The sentinel -1 matches no rule; it marks removed symbols and positions past either end.
        symbols = [*symbols, -1]

        def get_rule(left: int) -> int:
            return self._rules.get(
                symbols[left] << 32 | symbols[next_pos[left]], NO_RULE
            )

        def push_candidate(left: int) -> None:
            if (rule := get_rule(left)) != NO_RULE:
                heapq.heappush(heap, rule & ~LOW_BITS_MASK | left)

        for left in range(size):
            push_candidate(left)
        while heap:
            entry = heapq.heappop(heap)
            rule = get_rule(left := entry & LOW_BITS_MASK)
            if rule >> 32 == entry >> 32:
                right = next_pos[left]
                symbols[left], symbols[right] = rule & LOW_BITS_MASK, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol >= 0]

    def _stretches(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return segment offsets: word boundaries, plus byte boundaries that no merge can cross."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[data[:-1], data[1:]]
        is_boundary[word_offsets] = True
        return np.flatnonzero(is_boundary)

    def merge(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode each word by repeatedly merging its best-ranked pair, leftmost first on ties.

        Words are split into segments that merge independently and are short even in scripts without
        spaces. Segments with the same symbol count are vectorized as rows of one matrix.
        """
        data, word_offsets = flatten_bytes(words)
        offsets = self._stretches(data, word_offsets)
        symbols = self._byte_ids[data]
        sizes = np.diff(offsets)
        merged = np.where(np.repeat(sizes, sizes) == 1, symbols, -1)
        for segment in np.flatnonzero(sizes > MAX_VECTORIZED_WORD_BYTES):
            ids = self._merge_long(
                symbols[offsets[segment] : offsets[segment + 1]].tolist()
            )
            merged[offsets[segment] : offsets[segment] + len(ids)] = ids

        starts = offsets[:0]
        matrix = np.empty((0, MAX_VECTORIZED_WORD_BYTES), np.int64)
        for width in range(MAX_VECTORIZED_WORD_BYTES, 1, -1):
            new_starts = offsets[:-1][sizes == width]
            columns = np.arange(width)
            starts = np.concatenate([starts, new_starts])
            matrix = np.concatenate([matrix, symbols[new_starts[:, None] + columns]])
            pairs = matrix[:, :-1] << 32 | matrix[:, 1:]
            rule_indices = self._pair_index.get_indexer(pairs.ravel())
            rules = self._rule_table[rule_indices].reshape(pairs.shape)
            rows = np.arange(len(matrix))
            left = rules.argmin(axis=1)
            best_rules = rules[rows, left]
            is_done = best_rules == NO_RULE
            merged[starts[is_done, None] + columns] = matrix[is_done]
            matrix[rows, left] = best_rules & LOW_BITS_MASK
            keep_mask = (columns != left[:, None] + 1) & ~is_done[:, None]
            starts = starts[~is_done]
            matrix = matrix[keep_mask].reshape(-1, width - 1)
        merged[starts] = matrix[:, 0]

        is_token = merged >= 0
        return to_list_array(
            merged[is_token].astype(np.int32),
            lengths_to_offsets(is_token)[word_offsets],
        )

    def spell(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each id list to text, skipping null or unknown ids and replacing invalid UTF-8."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._spellings) - 1
        lookup_ids = np.where(
            (flat_ids >= 0) & (flat_ids < empty_id), flat_ids, empty_id
        )
        data, offsets = flatten_bytes(self._spellings.take(lookup_ids))
        bounds = offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        texts = (
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(bounds, bounds[1:])
        )
        return pa.array(texts, pa.string())
