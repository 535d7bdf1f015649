"""Utilities for running Arrow batch functions on executors and checkpointing their results."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from labstrata.session import materialize, make_temp_path, get_shuffle_partitions
from labstrata.warehouse.files import Folder

SLICE_BYTES = 2**21
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_package = weakref.WeakSet()


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a uniquely named file to shared scratch space and return its path."""
    folder = Folder(spark, make_temp_path(spark, "file"))
    path = folder.qualified(f"{uuid.uuid4().hex}-{name}")
    folder.create(path, content)
    return path


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to Python workers, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(
        write_shared_file(spark, "labstrata.zip", buffer.getvalue())
    )
    _contexts_with_package.add(spark.sparkContext)


def checkpoint_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in shared scratch space and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def get_bucket_count(spark: SparkSession, n_items: int, items_per_bucket: int) -> int:
    """Return the bucket count for the target size, with at least one per shuffle partition."""
    return max(get_shuffle_partitions(spark), -(-n_items // items_per_bucket))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes`` of ``text``, not counting the last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts, counts = np.unique(
            (np.cumsum(sizes) - sizes) // max_bytes,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, starts, counts)


def map_texts(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-limited Arrow batches. The ``text`` column must not contain nulls."""
    ship_package(texts.sparkSession)
    return texts.mapInArrow(
        lambda batches: map(func, slice_batches(batches, max_bytes)), schema
    )
