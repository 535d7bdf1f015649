"""Spark session settings, shared temporary storage and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8
# Parquet options for data dominated by hex hashes: Snappy cannot compress it; Zstandard halves it.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Neither feature is needed, and they cost seconds per JVM and milliseconds per expression.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with recommended settings; spark-submit sets master and resources."""
    builder = SparkSession.builder.appName("labstrata")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory, which survives executor loss."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="labstrata-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str = "rows", **options: str) -> DataFrame:
    """Truncate lineage by writing ``rows`` to shared temporary storage and reading them back."""
    spark = rows.sparkSession
    path = make_temp_path(spark, prefix)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def inherit_job_group(
    spark: SparkSession, func: Callable[..., Result]
) -> Callable[..., Result]:
    """Wrap ``func`` so that jobs it submits from another thread inherit the caller's job group."""
    return inheritable_thread_target(spark)(func)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that its Spark jobs run concurrently."""
    items = list(items)
    if len(items) == 1:
        return [func(*items)]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inherit_job_group(spark, func), item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently, raising if any of them fails."""
    map_concurrently(spark, lambda step: step(), steps)
