"""Document fingerprinting using locally consistent parsing.

A text is parsed level by level into phrases of a few symbols, and each phrase is replaced by a hash
of its content until a single root hash remains. Phrase boundaries come from deterministic coin
tossing (Cole and Vishkin, 1986; Mehlhorn, Sundar and Uhrig, 1997), which depends only on a few
neighbouring symbols. Identical substrings therefore produce the same interior hashes regardless of
position, and an edit changes only a few hashes per level.

A fingerprint has the format ``<root>:<hash>.<hash>...``: the root hash of the full text, followed
by its smallest phrase hashes (a bottom-k sketch, which is a uniform sample), all in hex.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    col,
    size,
    sort_array,
    split,
    substring_index,
)

from labstrata.llm.arrays import flatten_bytes
from labstrata.llm.corpus import select_texts, sanitize_text
from labstrata.llm.tasks import ship_package, slice_batches

SKETCH_SIZE = 64
# Phrases below this level are a few bytes long, and unrelated texts share most of them.
MIN_SKETCH_LEVEL = 2
# Four rounds successively reduce 64-bit hashes to labels below 128, 14, 8 and 6.
COIN_TOSS_ROUNDS = 4
PARSE_BATCH_BYTES = 2**17


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


_BYTE_HASHES = _mix(np.arange(256, dtype=np.uint64))
_POSITION_WEIGHTS = _mix(_BYTE_HASHES) | np.uint64(1)


def _collapse_runs(
    hashes: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of a repeated symbol into one new symbol so adjacent symbols differ."""
    is_run_start = np.append(True, hashes[1:] != hashes[:-1])
    is_run_start[text_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(hashes))
    collapsed = hashes[run_starts]
    repeat_indices = np.flatnonzero(run_lengths > 1)
    collapsed[repeat_indices] = _mix(
        collapsed[repeat_indices] + run_lengths[repeat_indices].astype(np.uint64)
    )
    return collapsed, np.searchsorted(run_starts, text_starts)


def _reduce_alphabet(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel each symbol by the lowest bit in which it differs from its predecessor."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)


def _parse_level(
    hashes: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split symbols into phrases at text starts and local label maxima, then hash each phrase."""
    hashes, text_starts = _collapse_runs(hashes, text_starts)
    labels = hashes
    for _ in range(COIN_TOSS_ROUNDS):
        labels = _reduce_alphabet(labels, text_starts)
    is_phrase_start = np.zeros(len(hashes) + 1, bool)
    is_phrase_start[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    # No phrase starts at a text's second or last symbol, so each level at least halves its length.
    is_phrase_start[text_starts + 1] = is_phrase_start[text_starts - 1] = False
    is_phrase_start[text_starts] = True

    phrase_starts = np.flatnonzero(is_phrase_start)
    positions = np.arange(len(hashes)) - np.repeat(
        phrase_starts, np.diff(phrase_starts, append=len(hashes))
    )
    phrase_hashes = _mix(
        np.add.reduceat(
            hashes * _POSITION_WEIGHTS.take(positions, mode="wrap"), phrase_starts
        )
    )
    return phrase_hashes, np.searchsorted(phrase_starts, text_starts)


def iter_phrase_levels(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each level's phrase hashes in order, along with the text index of each phrase.

    A text is included until it is reduced to a single phrase. Empty texts have no phrases.
    """
    data, offsets = flatten_bytes(texts)
    text_indices = np.flatnonzero(np.diff(offsets))
    hashes = _BYTE_HASHES.take(data)
    text_starts = offsets[text_indices]
    while len(text_indices):
        hashes, text_starts = _parse_level(hashes, text_starts)
        phrase_counts = np.diff(text_starts, append=len(hashes))
        yield hashes, np.repeat(text_indices, phrase_counts)
        if (is_root := phrase_counts == 1).any():
            hashes = np.delete(hashes, text_starts[is_root])
            text_indices = text_indices[~is_root]
            text_starts = (text_starts - np.cumsum(is_root))[~is_root]


def _compute_fingerprints(texts: pa.Array, sketch_size: int) -> Iterator[str]:
    all_indices = np.arange(len(texts), dtype=np.uint64)
    root_hashes = np.zeros(len(texts), np.uint64)
    level_keys = []
    for level, (hashes, text_indices) in enumerate(iter_phrase_levels(texts), 1):
        root_hashes[text_indices] = hashes
        if level >= MIN_SKETCH_LEVEL:
            level_keys.append(text_indices.view(np.uint64) << 32 | hashes >> 32)

    keys = np.sort(np.concatenate([*level_keys, all_indices << 32 | root_hashes >> 32]))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    for root_hash, text_keys in zip(
        root_hashes.tolist(),
        np.split(keys, np.searchsorted(keys, all_indices[1:] << 32)),
    ):
        yield f"{root_hash:016x}:{text_keys[:sketch_size].astype('>u4').tobytes().hex('.', 4)}"


def fingerprint(text: Column, sketch_size: int = SKETCH_SIZE) -> Column:
    """Fingerprint ``text`` with at most ``sketch_size`` phrase hashes, treating null as empty."""

    @arrow_udf("string")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], PARSE_BATCH_BYTES)
        fingerprints = [
            fp
            for batch in batches
            for fp in _compute_fingerprints(batch["text"], sketch_size)
        ]
        return pa.array(fingerprints, pa.string())

    ship_package(SparkSession.active())
    return fingerprint_texts(sanitize_text(text))


def fingerprint_documents(
    docs_df: DataFrame, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of each full text, without a shuffle.

    Identical texts have identical fingerprints, including null and empty texts, and fingerprint
    length is bounded regardless of text length. Returns one row per input row, even for null or
    duplicate ids. Other columns are ignored, and empty input produces no rows.
    """
    return select_texts(docs_df).select(
        "doc_id", fingerprint(col("text"), sketch_size).alias("fingerprint")
    )


def estimate_similarity(
    left: Column, right: Column, sketch_size: int = SKETCH_SIZE
) -> Column:
    """Estimate phrase Jaccard similarity (0 to 1) from fingerprints built with ``sketch_size``."""
    left_hashes, right_hashes = (
        split(substring_index(fp, ":", -1), r"\.") for fp in (left, right)
    )
    union_sketch = F.slice(
        sort_array(array_union(left_hashes, right_hashes)), 1, sketch_size
    )
    return size(
        array_intersect(union_sketch, array_intersect(left_hashes, right_hashes))
    ) / size(union_sketch)
