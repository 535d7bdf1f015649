"""Detect new and deleted rows across a backlog of full snapshots in a single pass."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    coalesce,
    col,
    create_map,
    expr,
    isnotnull,
    lit,
)

from labstrata.functions.times import instant
from labstrata.operators.joins import lookup


def filter_after_watermark(
    df: DataFrame, column: str, watermark: datetime | None
) -> DataFrame:
    """Return rows where ``column`` is after ``watermark``, or all rows if it is None.

    Spark does not skip Parquet row groups on TIMESTAMP_NTZ filters. It does prune partitions, so
    for tables partitioned by ``<column>_date``, dates before the watermark are not scanned.
    """
    if watermark is None:
        return df
    if (date_col := f"{column}_date") in df.columns:
        df = df.filter(col(date_col) >= instant(watermark).cast("date"))
    return df.filter(col(column) > instant(watermark))


def _get_max_time_per_snapshot(
    df: DataFrame, snapshot_col: str, time_col: str
) -> list[tuple[datetime, datetime]]:
    """Collect one (snapshot time, max ``time_col``) pair per snapshot, in chronological order."""
    max_times_df = df.groupBy(snapshot_col).agg(F.max(time_col)).dropna()
    return sorted(map(tuple, max_times_df.collect()))


def _filter_after_snapshot_watermarks(
    df: DataFrame,
    snapshot_col: str,
    time_col: str,
    watermarks: Mapping[datetime, datetime | None],
) -> DataFrame:
    """Return rows where ``time_col`` is non-null and after their snapshot's watermark, if any."""
    map_args = [instant(ts) for pair in watermarks.items() if pair[1] for ts in pair]
    is_newer = (
        col(time_col) > create_map(*map_args)[col(snapshot_col)]
        if map_args
        else lit(None)
    )
    return df.filter(coalesce(is_newer, isnotnull(time_col)))


def filter_new_snapshot_rows(
    df: DataFrame, snapshot_col: str, time_col: str
) -> DataFrame:
    """Return rows where ``time_col`` exceeds its maximum across all earlier snapshots."""
    watermarks, watermark = {}, None
    for snapshot_time, max_time in _get_max_time_per_snapshot(
        df, snapshot_col, time_col
    ):
        watermarks[snapshot_time] = watermark
        watermark = max(watermark or max_time, max_time)
    return _filter_after_snapshot_watermarks(df, snapshot_col, time_col, watermarks)


def compute_snapshot_changes(
    stored_df: DataFrame | None,
    watermark: datetime | None,
    snapshots_df: DataFrame,
    key: str,
    modified_col: str,
) -> DataFrame:
    """Compute the rows to merge into a history table from all snapshots after ``watermark``.

    Each ``load_datetime`` identifies one snapshot. A snapshot contributes its distinct rows whose
    ``modified_col`` is after the time of the last snapshot that contributed any (initially
    ``watermark``). Stored and new rows are permanently soft-deleted (``is_deleted`` = 1) once
    their ``key`` is missing from a later snapshot.
    """
    pending_df = filter_after_watermark(snapshots_df, "load_datetime", watermark)
    watermarks = {}
    for snapshot_time, max_time in _get_max_time_per_snapshot(
        pending_df, "load_datetime", modified_col
    ):
        watermarks[snapshot_time] = watermark
        if watermark is None or max_time > watermark:
            watermark = snapshot_time

    df = _filter_after_snapshot_watermarks(
        pending_df, "load_datetime", modified_col, watermarks
    ).distinct()
    df = df.withColumn("_is_new", lit(True))
    if stored_df is not None:
        df = df.unionByName(
            stored_df.filter("is_deleted = 0"), allowMissingColumns=True
        )

    # Each key's set holds at most one timestamp per pending snapshot, regardless of its row count.
    presence_df = pending_df.groupBy(key).agg(
        expr("collect_set(load_datetime) AS _present")
    )
    snapshot_times = array(*map(instant, watermarks))
    last_missing_at = array_max(
        array_except(snapshot_times, coalesce("_present", array()))
    )
    is_deleted = coalesce(last_missing_at > col("load_datetime"), lit(False))
    return (
        lookup(df, presence_df, [key])
        .withColumn("is_deleted", is_deleted.cast("smallint"))
        .filter("_is_new OR is_deleted = 1")
        .drop("_is_new", "_present")
    )
