"""Pre-tokenize a batch of texts into the words that byte-level BPE merges operate on.

A word is a contraction, a run of letters, digits or other symbols with its leading space, a run of
whitespace, or a special token. Splitting a whole batch at once lets the encoders process each
distinct word only once.
"""

import re
import sys
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from labstrata.llm.arrays import to_binary_array, flatten_bytes, concat_lists

UNSEEN, LETTER, DIGIT, SPACE, SIGN = range(5)
# Suffixes that byte-level tokenizers split off together with their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def is_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer applies only standard byte-level pre-tokenization and BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    special_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (model.dropout or model.ignore_merges)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and not any(
            token.lstrip or token.rstrip or token.single_word
            for token in special_tokens
        )
        and len({token.normalized for token in special_tokens}) <= 1
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
    )


class WordSplitter:
    """Vectorized pre-tokenizer that reproduces a byte-level tokenizer's word boundaries."""

    def __init__(self, tokenizer: Tokenizer):
        if not is_byte_level_bpe(tokenizer):
            raise ValueError("not a plain byte-level BPE tokenizer")
        self._split_one = tokenizer.pre_tokenizer.pre_tokenize_str
        self._kinds = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)
        special_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._specials = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

    def _kind_of(self, character: str) -> int:
        """Classify a character via the tokenizer; its Unicode version may differ from Python's."""
        for category, example in ((LETTER, "a"), (DIGIT, "1"), (SPACE, "\t")):
            if len(self._split_one(example + character)) == 1:
                return category
        return SIGN

    def _classify(self, codepoints: np.ndarray) -> np.ndarray:
        categories = self._kinds.take(codepoints)
        if len(unseen := np.unique(codepoints[categories == UNSEEN])):
            self._kinds[unseen] = [
                self._kind_of(chr(codepoint)) for codepoint in unseen
            ]
            return self._kinds.take(codepoints)
        return categories

    def _word_starts(
        self, codepoints: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Mark the code points that start a word, given boundaries that no word may cross."""
        categories = self._classify(codepoints)
        category_changes = categories[1:] != categories[:-1]
        is_start = is_boundary.copy()
        is_start[1:-1] |= category_changes

        # Split off the last whitespace character before a word; a plain space joins that word.
        is_last_whitespace = (
            (categories[:-1] == SPACE) & category_changes & ~is_boundary[1:-1]
        )
        is_start[:-2] |= is_last_whitespace
        is_start[1:-1] &= ~(is_last_whitespace & (codepoints[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((codepoints == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < len(codepoints)]
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    (codepoints[matches + i] == ord(letter)) & ~is_boundary[matches + i]
                ]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start

    def split(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of all words in order, and each text's offset into that array."""
        data, text_offsets = flatten_bytes(texts)
        raw = data.tobytes()
        codepoints = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
        codepoint_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        text_starts = np.searchsorted(codepoint_offsets, text_offsets)
        text_bounds = pairwise(text_offsets.tolist())
        byte_spans = [
            match.span()
            for bounds in text_bounds
            for match in self._specials.finditer(raw, *bounds)
        ]
        special_spans = np.searchsorted(codepoint_offsets, byte_spans)

        is_boundary = np.zeros(len(codepoint_offsets), bool)
        is_boundary[text_starts] = is_boundary[special_spans] = True
        is_start = self._word_starts(codepoints, is_boundary)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        starts = np.flatnonzero(is_start)
        return to_binary_array(data, codepoint_offsets[starts]), np.searchsorted(
            starts, text_starts
        )

    def encode(
        self, texts: pa.Array, encode_words: Callable[[pa.BinaryArray], pa.ListArray]
    ) -> pa.ListArray:
        """Return each text's token ids, calling ``encode_words`` on the distinct words only."""
        words, offsets = self.split(texts)
        words = words.dictionary_encode()
        return concat_lists(encode_words(words.dictionary).take(words.indices), offsets)
