"""Shared streaming utilities: checkpoint configuration and idempotent sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from labstrata.operators.joins import lookup, filter_new_keys
from labstrata.operators.ranking import first_per_key, last_per_key
from labstrata.session import materialize, run_concurrently
from labstrata.warehouse import StoredTable, Warehouse

Sink = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Streams:
    """Starts streaming jobs that store their output and checkpoints in a warehouse.

    Without an ``interval``, a job processes all available data and stops, then resumes from its
    checkpoint on the next run. With an interval such as ``"1 minute"``, it keeps running.
    """

    warehouse: Warehouse
    interval: str | None = None

    def writer(self, rows: DataFrame, job_name: str) -> DataStreamWriter:
        """Return a stream writer configured with the job's checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = self.warehouse.path("checkpoints", job_name)
        return rows.writeStream.option("checkpointLocation", checkpoint_path).trigger(
            **trigger
        )

    def start(
        self, rows: DataFrame, job_name: str, sink: Sink, mode: str = "append"
    ) -> StreamingQuery:
        """Pass each micro-batch to ``sink`` with a label that is stable across replays."""
        writer = self.writer(rows, job_name).outputMode(mode)
        return writer.foreachBatch(
            lambda batch_df, batch_id: sink(batch_df, f"{job_name}-{batch_id}")
        ).start()


def append_idempotent(target: StoredTable, rows: DataFrame, label: str) -> None:
    """Append a micro-batch unless it was already committed before the job restarted."""
    if target.last_label != label:
        target.append(rows, label)


def make_dead_letter_sink(
    write_accepted: Sink, dead_letters: StoredTable, reason_column: str = "reason"
) -> Sink:
    """Build a sink that splits each micro-batch into accepted and rejected rows.

    Rows with a non-null ``reason_column`` go to ``dead_letters``, the rest to ``write_accepted``.
    """

    def sink(batch_df: DataFrame, label: str) -> None:
        batch_df.persist()
        try:
            run_concurrently(
                batch_df.sparkSession,
                lambda: write_accepted(
                    batch_df.filter(isnull(reason_column)).drop(reason_column), label
                ),
                lambda: append_idempotent(
                    dead_letters, batch_df.filter(isnotnull(reason_column)), label
                ),
            )
        finally:
            batch_df.unpersist()

    return sink


def insert_if_absent(
    target: StoredTable, rows: DataFrame, label: str, date_column: str
) -> None:
    """Append rows whose key is not in the target. The input must be unique by key.

    Duplicates share the same ``date_column`` value, so only files with those dates are scanned.
    """
    if target.exists:
        key_columns = target.table.key
        batch_dates = [
            row[date_column] for row in rows.select(date_column).distinct().collect()
        ]
        existing_df = target.read().filter(col(date_column).isin(batch_dates))
        rows = filter_new_keys(rows, existing_df, key_columns)
    target.append(rows, label)


def merge_winners(
    target: StoredTable,
    rows: DataFrame,
    label: str,
    order: Column,
    first_wins: bool = False,
) -> None:
    """Upsert the last row per key by ``order``, or the first if ``first_wins`` is set.

    The result is the same if rows arrive out of order or more than once.
    """
    key_columns = target.table.key
    updates_df = (first_per_key if first_wins else last_per_key)(
        rows, key_columns, order
    )
    if target.exists:
        updates_df = materialize(updates_df, "winners")
        existing_df = target.with_keys_of(updates_df).select(
            *key_columns, order.alias("_standing")
        )
        updates_df = (
            lookup(updates_df.withColumn("_order", order), existing_df, key_columns)
            .filter(
                f"_standing IS NULL OR _order {'<' if first_wins else '>'} _standing"
            )
            .drop("_order", "_standing")
        )
    target.merge(updates_df, label)
