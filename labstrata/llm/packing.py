"""Build training sequences by power-of-two decomposition.

A document of 2,600 tokens becomes chunks of 2,048, 512, 32 and 8. Each chunk is a separate
sequence, and sequences of equal length form a bucket from which batches are drawn. No sequence
crosses documents or needs padding. See Pouransari et al., "Dataset Decomposition" (2024).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from labstrata.llm.arrays import to_binary_array, lengths_to_offsets
from labstrata.llm.corpus import select_texts
from labstrata.llm.ordering import MAX_RANGES, with_prefix_sum
from labstrata.llm.tasks import checkpoint_to_scratch, ship_package, slice_batches
from labstrata.llm.tokenizing import broadcast_tokenizer, worker_encoder

CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, place bigint"


def split_power_of_two_chunks(
    doc_lengths: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and length, longest first within each document."""
    lengths = longest >> np.arange(longest.bit_length())
    counts = doc_lengths[:, None] // lengths
    counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(lengths, len(doc_lengths)), counts.ravel())


def _assign_chunk_indices(
    lengths: np.ndarray, counts_by_length: dict[int, int]
) -> np.ndarray:
    """Index chunks per length, continuing from ``counts_by_length`` and updating it in place."""
    indices = np.empty(len(lengths), np.int64)
    for length, count in zip(*np.unique(lengths, return_counts=True)):
        indices[lengths == length] = counts_by_length.get(length, 0) + np.arange(count)
        counts_by_length[length] = counts_by_length.get(length, 0) + count
    return indices


def _chunk_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, longest: int
) -> DataFrame:
    """Return token chunks with their partition id (``task``) and per-length index (``place``)."""
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_broadcast.value)
        counts_by_length = {}
        for batch in slice_batches(batches):
            ids, doc_offsets = encoder.encode_ended(batch["text"], end_id)
            doc_lengths = np.diff(doc_offsets)
            doc_indices, lengths = split_power_of_two_chunks(doc_lengths, longest)
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": offsets[:-1] - doc_offsets[doc_indices],
                    "length": lengths,
                    "ids": to_binary_array(ids, offsets),
                    "doc_tokens": doc_lengths[doc_indices],
                    "place": _assign_chunk_indices(lengths, counts_by_length),
                }
            )

    ship_package(docs.sparkSession)
    chunks = (
        select_texts(docs)
        .coalesce(MAX_RANGES)
        .mapInArrow(chunk_partition, CHUNK_SCHEMA)
    )
    return chunks.withColumn("task", spark_partition_id())


def pack(
    docs: DataFrame, tokenizer_file: str, end_id: int, longest: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into sequences of power-of-two lengths.

    Each sequence has ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` (contiguous from 0,
    ordered by length, then input order), ``offset`` (always 0) and ``bucket_position`` (zero-based
    within its length bucket). Batch ``n`` of a bucket is the rows where ``bucket_position div size``
    is ``n``. Each task indexes its own chunks, so only counts are shuffled, never the token ids.

    A null or empty text produces one sequence containing only the end id. A long text produces as
    many sequences of ``longest`` tokens as fit. Rows with null or duplicate ids are chunked
    normally, other columns are ignored, and an empty table produces no sequences.
    """
    if longest < 1 or longest.bit_count() != 1:
        raise ValueError("the longest sequence must be a power of two")
    chunks = checkpoint_to_scratch(
        _chunk_documents(docs, tokenizer_file, end_id, longest), "pieces"
    )
    bucketed = with_prefix_sum(chunks, ["length"], lit(1))
    bucketed = bucketed.withColumnRenamed("total_before", "bucket_start")
    return with_prefix_sum(bucketed, ["length", "task"], lit(1)).selectExpr(
        *("doc_id", "start", "length", "ids", "doc_tokens"),
        "total_before + place AS sequence_id",
        "0L AS offset",
        "total_before + place - bucket_start AS bucket_position",
    )
