"""Tokenization of Arrow batches with the ``tokenizers`` library."""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from labstrata.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_values,
    to_list_array,
    lengths_to_offsets,
)
from labstrata.llm.pretokens import WordSplitter, is_byte_level_bpe

MOST_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 64
WORDS_PER_CALL = 256


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents so that executors do not need access to the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class BatchEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, with no truncation.

    Byte-level BPE encodes each word independently, so results are cached per worker and the
    library is called only on cache misses. Other tokenizers encode the full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._splitter = (
            WordSplitter(tokenizer) if is_byte_level_bpe(tokenizer) else None
        )
        self._cache: dict[bytes, bytes] = {}

        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        self._token_sizes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )

    def _ask_library(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode words without the cache, recovering word boundaries from token byte lengths."""
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        chunks = [
            strings[i : i + WORDS_PER_CALL]
            for i in range(0, len(words), WORDS_PER_CALL)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        byte_offsets = lengths_to_offsets(self._token_sizes[token_ids])
        return to_binary_array(
            token_ids, np.searchsorted(byte_offsets, flatten_bytes(words)[1])
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        keys = words.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._cache.get, keys), object, len(keys))
        uncached = np.flatnonzero(np.equal(encoded, None))
        encoded[uncached] = self._ask_library(words.take(uncached)).to_numpy(
            zero_copy_only=False
        )

        if len(self._cache) + len(uncached) > MOST_CACHED_WORDS:
            self._cache.clear()
            uncached = np.arange(min(len(keys), MOST_CACHED_WORDS))
        cacheable = uncached[
            np.diff(flatten_bytes(words)[1])[uncached] <= MAX_CACHED_WORD_LENGTH
        ]
        self._cache.update(zip(keys[cacheable], encoded[cacheable]))

        data, offsets = flatten_bytes(pa.array(encoded, pa.large_binary()))
        return to_list_array(data.view(np.int32), offsets // 4)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._splitter:
            return self._splitter.encode(texts, self._encode_words)
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def encode_ended(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids, with ``end_id`` appended to each text, and their offsets."""
        token_ids, offsets = flatten_values(self.encode(texts))
        return np.insert(
            token_ids.astype("<u4"), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> BatchEncoder:
    """Return this worker's encoder, cached across tasks. It uses only the task's own core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BatchEncoder(definition)
