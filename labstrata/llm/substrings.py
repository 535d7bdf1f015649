"""Substring deduplication by prefix doubling.

A window of words can repeat only if both of its halves do. The first level checks every short
window; each later level extends only the repeated windows to twice their length, until no
candidates remain or the target length is reached. Most of a corpus is pruned at the first level.

Each level takes two shuffles of packed arrays. Every batch of texts sends its window hashes to
buckets, at most two per distinct window, since further occurrences are resolved locally. This
avoids bucket skew even if a third of all documents share a passage. The buckets send their matches
back to the batch, which encodes them as a bitmap with one bit per word.

Pruning levels compare short hashes, where a collision only retains an extra candidate. The exact
level compares 128-bit hashes of the words themselves.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, when
from xxhash import xxh3_128_digest

from labstrata.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from labstrata.llm.corpus import (
    KEY_TYPE,
    select_keyed_texts,
    sanitize_text,
    join_findings,
    with_text,
)
from labstrata.llm.tasks import (
    get_bucket_count,
    map_texts,
    checkpoint_to_scratch,
    ship_package,
)
from labstrata.llm.words import Words
from labstrata.operators.rows import union_all

MAX_INITIAL_WINDOW = 8
WINDOWS_PER_BUCKET = 2**20
BYTES_PER_WORD = 6
# Once less than this fraction of texts have candidates, later levels read a checkpoint of just those.
COPY_FRACTION = 0.25

# A window's ``slot`` is the index of its first word among all words in its batch.
_SHORT_WINDOW_DTYPE = np.dtype([("slot", "<u4"), ("name", "<u4")])
_POSITION_FIELDS = [("doc_id", "<i8"), ("edition", "<i8"), ("start", "<u4")]
_FULL_WINDOW_DTYPE = np.dtype(
    [*_SHORT_WINDOW_DTYPE.descr, ("route", "<u4"), ("proof", "<u8"), *_POSITION_FIELDS]
)
_DIGEST_DTYPE = np.dtype([("name", "<u4"), ("route", "<u4"), ("proof", "<u8")])
_MEMBER_DTYPE = np.dtype([("doc_id", "<i8"), ("edition", "<i8"), ("n_words", "<i8")])
_MATCH_DTYPE = np.dtype([("slot", "<u4"), ("is_later", "?")])

# A shuffle block carries windows to a bucket and matches back to the batch. Each batch also emits
# one metadata block with its documents (``members``) and a bitmap of the locally resolved windows.
_SHUFFLE_BLOCK_SCHEMA = "bucket bigint, batch binary, members binary, content binary"
_FINDINGS_SCHEMA = (
    f"key {KEY_TYPE}, later binary, candidates binary, n_candidates bigint"
)


@dataclass(frozen=True)
class _Level:
    length: int
    next_length: int
    is_exact: bool


def _bitmap_to_positions(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def _pack_bitmap(bits: np.ndarray) -> bytes:
    return np.packbits(bits).tobytes()


def _differs_from_previous(rows: np.ndarray, fields: Iterable[str]) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``fields``."""
    changed = np.any([rows[field][1:] != rows[field][:-1] for field in fields], axis=0)
    return np.append(True, changed)[: len(rows)]


def _has_duplicate_hash(windows: np.ndarray) -> np.ndarray:
    return pd.Series(windows["name"]).duplicated(keep=False).to_numpy()


def _count_occurrences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count each window's earlier and total occurrences, by distinct start position."""
    fields = [*_DIGEST_DTYPE.names, *dict(_POSITION_FIELDS)]
    duplicate_indices = np.flatnonzero(_has_duplicate_hash(windows))
    duplicate_indices = duplicate_indices[
        np.lexsort([windows[field][duplicate_indices] for field in reversed(fields)])
    ]
    ordered = windows[duplicate_indices]
    is_new_group = _differs_from_previous(ordered, _DIGEST_DTYPE.names)
    is_new_position = _differs_from_previous(ordered, fields)
    group_ids = np.cumsum(is_new_group) - 1
    position_ids = np.cumsum(is_new_position)
    earlier = np.zeros(len(windows), np.int64)
    total = np.ones(len(windows), np.int64)
    earlier[duplicate_indices] = position_ids - position_ids[is_new_group][group_ids]
    total[duplicate_indices] = np.bincount(group_ids[is_new_position])[group_ids]
    return earlier, total


def _extract_windows(
    batch: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's document metadata and candidate windows (all, if the bitmap is null)."""
    members, starts, digests = [], [], []
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    for key, text, bitmap in zip(
        batch["key"].to_pylist(), texts, batch["candidates"].to_pylist()
    ):
        words = Words(text)
        members.append((key["doc_id"], key["edition"], len(words)))
        starts.append(
            np.arange(len(words) - length + 1)
            if bitmap is None
            else _bitmap_to_positions(bitmap)
        )
        digests.append(
            b"".join(map(xxh3_128_digest, words.windows(starts[-1], length)))
        )

    members = np.array(members, _MEMBER_DTYPE)
    counts = list(map(len, starts))
    windows = np.empty(sum(counts), _FULL_WINDOW_DTYPE)
    windows[list(_DIGEST_DTYPE.names)] = np.frombuffer(b"".join(digests), _DIGEST_DTYPE)
    windows["start"] = np.concatenate(starts)
    windows["slot"] = windows["start"] + np.repeat(
        lengths_to_offsets(members["n_words"])[:-1], counts
    )
    for field in ("doc_id", "edition"):
        windows[field] = np.repeat(members[field], counts)
    return members, windows


def _build_matches(slots: np.ndarray, is_later: np.ndarray | bool) -> np.ndarray:
    matches = np.empty(len(slots), _MATCH_DTYPE)
    matches["slot"], matches["is_later"] = slots, is_later
    return matches


def _partition_windows(
    level: _Level, buckets: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Build a batch's shuffle blocks. The batch id is a content hash, so retries are deterministic."""
    members, windows = _extract_windows(batch, level.length)
    is_resolved = _count_occurrences(windows)[0] >= 2
    resolved_bits = np.zeros(members["n_words"].sum(), bool)
    resolved_bits[windows["slot"][is_resolved]] = True

    bucket_ids = windows["route"] % buckets
    unresolved = np.flatnonzero(~is_resolved)
    unresolved = unresolved[np.argsort(bucket_ids[unresolved], kind="stable")]
    target_buckets, sizes = np.unique(bucket_ids[unresolved], return_counts=True)
    payload = (
        windows
        if level.is_exact
        else windows[list(_SHORT_WINDOW_DTYPE.names)].astype(_SHORT_WINDOW_DTYPE)
    )
    contents = [
        to_binary_array(payload[unresolved], lengths_to_offsets(sizes)),
        pa.array([_pack_bitmap(resolved_bits)]),
    ]

    batch_id = xxh3_128_digest(members.tobytes())
    return pa.record_batch(
        {
            "bucket": np.append(
                target_buckets.astype(np.int64), int.from_bytes(batch_id) % buckets
            ),
            "batch": pa.repeat(batch_id, len(target_buckets) + 1),
            "members": pa.array([None] * len(target_buckets) + [members.tobytes()]),
            "content": pa.concat_arrays(contents),
        }
    )


def _find_duplicate_windows(level: _Level, blocks: pa.Table) -> pa.Table:
    """Replace the windows in a bucket's shuffle blocks with match records for the duplicates.

    More buckets mean fewer windows per block, so on a large corpus most blocks contain no
    duplicates. Those blocks are dropped.
    """
    is_window_block = blocks["members"].is_null()
    window_blocks = blocks.filter(is_window_block)
    dtype = _FULL_WINDOW_DTYPE if level.is_exact else _SHORT_WINDOW_DTYPE
    data, offsets = flatten_bytes(window_blocks["content"].combine_chunks())
    windows = data.view(dtype)
    if level.is_exact:
        earlier, total = _count_occurrences(windows)
        is_duplicate = total > 1
        is_later = earlier[total > 1] > 0
    else:
        is_duplicate = _has_duplicate_hash(windows)
        is_later = False
    match_offsets = lengths_to_offsets(is_duplicate)[offsets // dtype.itemsize]
    matches = to_binary_array(
        _build_matches(windows["slot"][is_duplicate], is_later), match_offsets
    )
    match_blocks = window_blocks.drop_columns("content").append_column(
        "content", matches
    )
    match_blocks = match_blocks.filter(pa.array(np.diff(match_offsets) > 0))
    return pa.concat_tables([match_blocks, blocks.filter(blocks["members"].is_valid())])


def _extend_candidates(level: _Level, blocks: pa.Table) -> pa.Table:
    """Return bitmaps of later occurrences and next-level candidates per document with a match."""
    metadata_block, *_ = blocks.filter(blocks["members"].is_valid()).to_pylist()
    bucket_matches = (
        blocks["content"].filter(blocks["members"].is_null()).combine_chunks()
    )
    local_matches = _build_matches(
        _bitmap_to_positions(metadata_block["content"]), True
    )
    matches = np.concatenate(
        [local_matches, flatten_bytes(bucket_matches)[0].view(_MATCH_DTYPE)]
    )
    members = np.frombuffer(metadata_block["members"], _MEMBER_DTYPE)
    offsets = lengths_to_offsets(members["n_words"])
    is_duplicate, is_later = np.zeros((2, offsets[-1]), bool)
    is_duplicate[matches["slot"]] = True
    is_later[matches["slot"][matches["is_later"]]] = True

    step = level.next_length - level.length
    matched_indices = np.flatnonzero(np.diff(lengths_to_offsets(is_duplicate)[offsets]))
    spans = [slice(*offsets[i : i + 2]) for i in matched_indices]
    candidates = [
        is_duplicate[span][:-step] & is_duplicate[span][step:] for span in spans
    ]
    key = {field: members[field][matched_indices] for field in ("doc_id", "edition")}
    return pa.table(
        {
            "key": pa.record_batch(key).to_struct_array(),
            "later": pa.array(
                [_pack_bitmap(is_later[span]) for span in spans], pa.binary()
            ),
            "candidates": pa.array(map(_pack_bitmap, candidates), pa.binary()),
            "n_candidates": pa.array([bits.sum() for bits in candidates], pa.int64()),
        }
    )


def _run_level(pending: DataFrame, level: _Level, n_windows: int) -> DataFrame:
    buckets = get_bucket_count(pending.sparkSession, n_windows, WINDOWS_PER_BUCKET)
    # Sort so that a task's batches are identical across retries, even after a shuffle.
    sorted_df = pending.sortWithinPartitions("key.doc_id", "key.edition")
    blocks = map_texts(
        sorted_df, partial(_partition_windows, level, buckets), _SHUFFLE_BLOCK_SCHEMA
    )
    matches = blocks.groupBy("bucket").applyInArrow(
        lambda rows: _find_duplicate_windows(level, rows), _SHUFFLE_BLOCK_SCHEMA
    )
    findings = matches.groupBy("batch").applyInArrow(
        lambda rows: _extend_candidates(level, rows), _FINDINGS_SCHEMA
    )
    return checkpoint_to_scratch(findings, "repeats")


def _run_prefix_doubling(
    docs: DataFrame, levels: Iterable[_Level]
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's window length and findings until no candidates remain."""
    texts = select_keyed_texts(docs).where("key.doc_id IS NOT NULL")
    n_texts, n_bytes = texts.agg(F.count("*"), F.sum(octet_length("text"))).first()
    n_windows = (n_bytes or 0) // BYTES_PER_WORD
    pending = texts.withColumn("candidates", lit(None).cast("binary"))
    for level in levels:
        findings = _run_level(pending, level, n_windows)
        yield level.length, findings
        remaining = findings.where("n_candidates > 0")
        n_remaining, n_windows = remaining.agg(
            F.count("*"), F.sum("n_candidates")
        ).first()
        if not n_remaining:
            return
        pending = texts.join(remaining.select("key", "candidates"), "key")
        if n_remaining < COPY_FRACTION * n_texts:
            pending = checkpoint_to_scratch(pending, "repeating-texts")
            texts = pending.drop("candidates")
            n_texts = n_remaining


def find_longest_repeats(docs: DataFrame, shortest: int = 5) -> DataFrame:
    """Return the longest repeated window length per ``doc_id``, doubling from ``shortest`` words.

    ``longest_repeat`` is the largest ``shortest * 2**k`` for which a window of the document also
    occurs at another position. Documents without repeats are omitted. Null values and duplicate
    rows are handled as in ``remove_duplicate_substrings``.
    """
    levels = (
        _Level(shortest << depth, 2 * shortest << depth, True) for depth in count()
    )
    level_dfs = [
        findings.select("key.doc_id", lit(length).alias("length"))
        for length, findings in _run_prefix_doubling(docs, levels)
    ]
    return (
        union_all(level_dfs)
        .groupBy("doc_id")
        .agg(F.max("length").alias("longest_repeat"))
    )


def _build_levels(window: int) -> list[_Level]:
    levels = [_Level(window, 2 * window, is_exact=True)]
    while (length := levels[0].length) > MAX_INITIAL_WINDOW:
        levels.insert(0, _Level((length + 1) // 2, length, is_exact=False))
    return levels


def _remove_duplicate_spans(
    text: bytes, later: bytes | None, window: int
) -> tuple[int, int, bytes | None]:
    """Return the word count, the removed word count and the remaining text (None if unchanged)."""
    n_words = len(text.split())
    starts = _bitmap_to_positions(later or b"")
    if not len(starts):
        return n_words, 0, None
    coverage_deltas = np.zeros(n_words + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window] -= 1
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    remaining_text = b"".join(
        compress(re.findall(rb"\S+\s*", text), keep_mask.tolist())
    ).rstrip()
    return n_words, n_words - int(keep_mask.sum()), remaining_text


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, counts: str | None = None
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs earlier in ``docs``.

    Earlier means a smaller ``doc_id``, or an earlier start in the same text; windows are matched
    against the original input. Retained words keep their trailing whitespace, and ``n_chars``, if
    present, is updated for changed texts. ``counts`` names a struct column to add, with
    ``n_words`` and ``n_removed``.

    No rows are dropped, even if their text becomes empty, and rows with nothing to remove are
    unchanged, including null texts. Rows with a null id cannot be ordered, so they are excluded
    from matching. Duplicate rows count once, and different texts with the same id are ordered by
    hash. Other columns pass through, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    *_, (length, findings) = _run_prefix_doubling(docs, _build_levels(window))
    findings = findings.where(lit(length == window)).select("key", "later")
    result_type = pa.struct(
        {"n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.string()}
    )

    @arrow_udf("n_words bigint, n_removed bigint, text string")
    def remove_spans(texts: pa.Array, later: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.large_binary()), later)
        return pa.array(
            [
                _remove_duplicate_spans(text.as_py(), bitmap.as_py(), window)
                for text, bitmap in pairs
            ],
            result_type,
        )

    ship_package(docs.sparkSession)
    deduplicated = remove_spans(sanitize_text(col("row.text")), "later")
    result = join_findings(docs, findings).select("row", deduplicated.alias("cut"))
    updated_row = with_text(col("row"), col("cut.text"), docs.columns)
    row = when(col("cut.n_removed") > 0, updated_row).otherwise(col("row"))
    if counts:
        row = row.withField(counts, col("cut").dropFields("text"))
    return result.select(row.alias("row")).select("row.*")
