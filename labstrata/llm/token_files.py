"""Storage for a tokenized corpus as directly addressable code (DAC) files with a Parquet index.

``<folder>/codes/*.dac`` hold all token ids, in ascending ``doc_id`` order when sorted by file name.
``<folder>/index`` has one row per document: ``doc_id``, ``start`` (its global token offset),
``n_tokens``, ``file`` and ``file_start``. The index is written last, and the folder is not
readable without it. Executors access the files through PyArrow, so the folder may be on a shared
mount, HDFS, S3 or GCS.
"""

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from labstrata.llm import direct_codes
from labstrata.llm.arrays import to_binary_array, lengths_to_offsets
from labstrata.llm.corpus import select_texts
from labstrata.llm.ordering import get_range_count, with_prefix_sum
from labstrata.llm.tasks import checkpoint_to_scratch, ship_package, slice_batches
from labstrata.llm.tokenizing import broadcast_tokenizer, worker_encoder
from labstrata.warehouse.files import Folder

INDEX_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, file string, file_start bigint"
)
WRITE_RESULT_SCHEMA = "doc_id bigint, n_tokens bigint, file string, file_start bigint, part int, start bigint"
TOKENS_PER_FILE = 2**22

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_atomic(uri: str, content: bytes) -> None:
    """Write a file atomically. Task retries are idempotent because they write the same bytes."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def _group_into_files(
    encoded: Iterator[EncodedBatch], tokens_per_file: int
) -> Iterator[list[EncodedBatch]]:
    buffer, n_tokens = [], 0
    for batch in encoded:
        buffer.append(batch)
        n_tokens += len(batch[1])
        if n_tokens >= tokens_per_file:
            yield buffer
            buffer, n_tokens = [], 0
    if buffer:
        yield buffer


def _write_range(
    encoded: Iterator[EncodedBatch], codes_uri: str, tokens_per_file: int
) -> Iterator[pa.RecordBatch]:
    """Write one range partition and yield its index rows, with partition-relative ``start``."""
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for file_index, batches in enumerate(_group_into_files(encoded, tokens_per_file)):
        doc_ids, token_ids, offsets = zip(*batches)
        file_name = f"part-{partition_id:05d}-{file_index:06d}.dac"
        _write_atomic(
            f"{codes_uri}/{file_name}", direct_codes.encode(np.concatenate(token_ids))
        )
        sizes = np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
        starts = lengths_to_offsets(sizes)
        yield pa.record_batch(
            {
                "doc_id": pa.concat_arrays(doc_ids),
                "n_tokens": sizes,
                "file": pa.repeat(file_name, len(sizes)),
                "file_start": starts[:-1],
                "part": np.full(len(sizes), partition_id, np.int32),
                "start": tokens_written + starts[:-1],
            }
        )
        tokens_written += starts[-1]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each text, append ``end_id`` and write all token ids to a new ``folder``.

    The texts are range-partitioned by ``doc_id`` in a single shuffle. Files roll over once they
    reach ``tokens_per_file``; a document is never split across files.

    A null or empty text is stored as just ``end_id``. Null ids sort first, and rows with the same
    id are all stored, ordered by text. Other columns are ignored. Empty input gives an empty
    index. Raises ``FileExistsError`` if the folder is not empty.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.find("*"):
        raise FileExistsError(f"{folder} is not empty")
    codes_uri = target.qualified("codes")
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_broadcast.value)
        encoded = (
            (batch["doc_id"], *encoder.encode_ended(batch["text"], end_id))
            for batch in slice_batches(batches, tokens_per_file // 2 + 1)
        )
        return _write_range(encoded, codes_uri, tokens_per_file)

    ship_package(spark)
    partitioned_df = select_texts(docs).repartitionByRange(
        get_range_count(docs), "doc_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    write_results = checkpoint_to_scratch(
        sorted_df.mapInArrow(write_partition, WRITE_RESULT_SCHEMA), "token-index"
    )
    index = with_prefix_sum(write_results, ["part"], col("n_tokens")).selectExpr(
        "doc_id", "total_before + start AS start", "n_tokens", "file", "file_start"
    )
    index.write.parquet(target.qualified("index"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that maps each document to its token file and offsets."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _read_token_ranges(
    codes_uri: str, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Add ``ids`` to each row, coalescing contiguous ranges in a file into a single read."""
    files = batch["file"].to_numpy(zero_copy_only=False)
    starts = batch["file_start"].to_numpy()
    sizes = batch["n_tokens"].to_numpy()
    stops = starts + sizes
    filesystem, folder = _resolve_filesystem(codes_uri)
    for rows in np.split(
        np.arange(len(files)), np.flatnonzero(files[1:] != files[:-1]) + 1
    ):
        with filesystem.open_input_file(f"{folder}/{files[rows[0]]}") as file:
            reader = direct_codes.CodeReader(file)
            for run in np.split(
                rows, np.flatnonzero(starts[rows[1:]] != stops[rows[:-1]]) + 1
            ):
                token_ids = reader.read(int(starts[run[0]]), int(stops[run[-1]]))
                result = batch.slice(run[0], len(run)).drop_columns(
                    ["file", "file_start"]
                )
                yield result.append_column(
                    "ids", to_binary_array(token_ids, lengths_to_offsets(sizes[run]))
                )


def _with_token_ids(spans: DataFrame, folder: str) -> DataFrame:
    spark = spans.sparkSession
    codes_uri = Folder(spark, folder).qualified("codes")
    schema = spans.drop("file", "file_start").withColumn("ids", lit(b"")).schema

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _read_token_ranges(codes_uri, batch)

    ship_package(spark)
    # Set the partition count explicitly: index rows are small but expensive to process.
    partitioned_df = spans.repartition(get_range_count(spans), "file")
    return partitioned_df.sortWithinPartitions("file", "file_start").mapInArrow(
        read_partition, schema
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    return _with_token_ids(read_index(spark, folder), folder)


def read_spans(requests: DataFrame, folder: str) -> DataFrame:
    """Read ``length`` token ids starting at ``position`` in document ``doc_id`` for each request.

    Returns ``doc_id``, ``position``, ``n_tokens`` and ``ids``. Spans are truncated at the end of
    the document. Requests that contain a null or fall outside every document are dropped.
    """
    spans = (
        requests.select("doc_id", "position", "length")
        .join(read_index(requests.sparkSession, folder), "doc_id")
        .filter("position >= 0 AND position < n_tokens AND length > 0")
        .selectExpr(
            "doc_id",
            "position",
            "least(length, n_tokens - position) AS n_tokens",
            "file",
            "file_start + position AS file_start",
        )
    )
    return _with_token_ids(spans, folder)
