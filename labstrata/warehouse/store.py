"""Crash-safe append, merge and replace operations on plain Parquet.

Every write goes to a new batch folder, which becomes visible only once it is in the table's commit
log. Nothing is overwritten or deleted, so an interrupted write leaves the table unchanged and
concurrent readers are unaffected. Upserts use merge-on-read: only changed rows are written, and
they override older rows with the same key at read time. A large merge also records the keys it
overrides, so readers need not shuffle the table to compare it with newly inserted rows.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import takewhile
from threading import Thread

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import TimestampNTZType

from labstrata.operators.constraints import require_columns, validate_primary_key
from labstrata.operators.joins import lookup, matching, build_key_overlap_filter
from labstrata.operators.ranking import last_per_key
from labstrata.operators.rows import create_literal_df, union_all
from labstrata.session import COMPRESSION_OPTIONS, materialize
from labstrata.warehouse.files import Folder
from labstrata.warehouse.log import (
    APPEND,
    FULL,
    LOG,
    MERGE,
    Batch,
    CommitLog,
    Summary,
    in_force,
)
from labstrata.warehouse.table import Table

WRITE_OPTIONS = {
    **COMPRESSION_OPTIONS,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    "parquet.bloom.filter.adaptive.enabled": True,
}

# Tiered compaction: this many recent batches of one tier become one batch of the next tier. This
# keeps both the rewrites per row and the batches per table logarithmic.
BATCHES_PER_FOLD = 8
# Run a full compaction instead once the ratio of delta rows to base rows exceeds this threshold.
COMPACTION_THRESHOLD_RATIO = 0.2
OBSERVATION_TIMEOUT_SECONDS = 30
# A merge of more rows than this writes the keys it overrides to a folder that scans skip.
LARGE_MERGE_ROWS = 10_000
OVERRIDDEN_KEYS_PATH = "_overridden/keys"


def _observed(observation: Observation) -> dict:
    """Return a finished write's metrics, or ``{}`` if Spark dropped the event under load."""
    metrics = {}
    thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    thread.start()
    thread.join(OBSERVATION_TIMEOUT_SECONDS)
    return metrics


def _split_at_first_merge(batches: Sequence[Batch]) -> tuple[list[Batch], list[Batch]]:
    base_batches = list(takewhile(lambda batch: batch.mode != MERGE, batches))
    return base_batches, list(batches[len(base_batches) :])


class StoredTable:
    """A snapshot of a table taken when it was opened, plus the writes made through this object.

    A table supports one writer at a time. Every write first validates the rows against the declared
    and stored schemas; with ``check_key`` it also validates the primary key before committing.
    ``inputs`` is recorded in each commit summary.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        check_key: bool = False,
        inputs="",
    ):
        self.spark = spark
        self.table = table
        self._check_key = check_key
        self._inputs = inputs
        self._folder = Folder(spark, path)
        self._log = CommitLog(self._folder)
        self._batches = in_force(self._log.batches())
        self.summary = (
            self._log.summary(self._batches[-1]) if self._batches else Summary()
        )

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return bool(self._batches)

    @property
    def last_label(self) -> str | None:
        """The label of the latest write."""
        return self._batches[-1].label if self._batches else None

    def greatest(self, column: str) -> datetime | None:
        """Return the maximum value written to a timestamp column, without scanning the table."""
        timestamp_str = self.summary.greatest.get(column)
        return timestamp_str and datetime.fromisoformat(timestamp_str)

    def read(self, partition: str | None = None) -> DataFrame:
        """Read the whole table, or a single ``split_by`` partition."""
        rows = self._rows(self._batches)
        return (
            rows
            if partition is None
            else rows.filter(col(self.table.split_by) == partition)
        )

    def with_keys_of(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows that share a key with ``rows``, which should be materialized.

        Materializing gives Spark size statistics, so it can broadcast a small key set instead of
        shuffling the table. Merges are resolved only for those keys.
        """
        return self._rows(
            self._batches, lambda scan: matching(scan, rows, self.table.key, True)
        )

    def written_after(self, label: str) -> DataFrame:
        """Return rows written with a label greater than ``label``, plus any compacted with them."""
        return self._rows([batch for batch in self._batches if batch.label > label])

    def as_sql(self, merged: bool = False) -> str:
        """Build a SQL query that any session can run to read the rows committed at query time.

        Set ``merged`` if the table has received merges or may receive them later.
        """
        columns = ", ".join(self.table.schema.names)
        source = f"parquet.`{self._folder.qualified('')}`"
        if (
            self._log.summary(self._log.batches()[0]).declaration
            != self.summary.declaration
        ):
            source += " WITH (mergeSchema = true)"
        batches = self._log.in_force_sql()
        if not merged:
            return (
                f"SELECT {columns} FROM {source} WHERE array_contains({batches}, batch)"
            )
        join_condition = " AND ".join(
            f"base.{name} <=> later.{name}" for name in self.table.key
        )
        delta_query = (
            f"SELECT * FROM {source} WHERE array_position({batches}, batch) > 1"
        )
        return f"""
            SELECT {columns} FROM (SELECT * FROM {source} WHERE batch = {batches}[0]) base
            LEFT ANTI JOIN ({delta_query}) later ON {join_condition}
            UNION ALL
            SELECT newest.* FROM (
                SELECT max_by(struct({columns}), batch) AS newest FROM ({delta_query})
                GROUP BY {", ".join(self.table.key)})"""

    def members(self) -> list[str]:
        """Return the sorted values of the non-empty ``split_by`` partitions."""
        if not self.table.split_by:
            return []
        folders = self._folder.find(f"batch=*/{self.table.split_by}=*")
        active_dirs = tuple(f"{self._path(batch)}/" for batch in self._batches)
        return sorted(
            {
                path.rpartition("=")[2]
                for path in folders
                if path.startswith(active_dirs)
            }
        )

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``, allowing the stored schema to change."""
        require_columns(self.table.name, rows.schema, self.table.schema)
        self._commit(rows, FULL, label)

    def reload(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``, rejecting changes to the stored schema."""
        self._require_columns(rows)
        self._commit(rows, FULL, label)

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append ``rows`` to the table."""
        self._require_columns(rows)
        self._commit(rows, APPEND, label)

    def insert_new(self, rows: DataFrame, label: str = "") -> None:
        """Insert rows with new keys, leaving existing rows unchanged."""
        self._require_columns(rows)
        if self.exists:
            rows = materialize(rows, "offered", **COMPRESSION_OPTIONS)
            rows = self._by_key(rows, self.with_keys_of(rows), "left_anti")
        self._commit(rows, APPEND, label)

    def merge(
        self, rows: DataFrame, label: str = "", update: Sequence[str] | None = None
    ) -> None:
        """Upsert ``rows``; for existing keys, overwrite the ``update`` columns (default: all)."""
        self._require_columns(rows)
        if self.exists and update is not None:
            key, rows = self.table.key, materialize(
                rows, "offered", **COMPRESSION_OPTIONS
            )
            preserved = f"struct({', '.join(c for c in rows.columns if c not in (*key, *update))})"
            existing = self._rows(self._batches, self._overlap_with(rows))
            existing = materialize(existing, "standing").selectExpr(
                *key, f"{preserved} AS _kept"
            )
            rows = (
                self._by_key(rows, existing, "left")
                .selectExpr(*key, *update, f"coalesce(_kept, {preserved}) AS _kept")
                .select(*key, *update, "_kept.*")
            )
        self._commit(rows, MERGE, label)

    def compact(self) -> None:
        """Rewrite the table as one batch, preserving its rows and last label."""
        if len(self._batches) > 1:
            self._fold(self._batches, FULL)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders for a retention job to delete once reads finish."""
        latest = self._batches[-1].number if self._batches else 0
        found = (
            Batch.named(path.rpartition("=")[2])
            for path in self._folder.find("batch=*")
        )
        unused = [
            batch
            for batch in found
            if batch.number <= latest and batch not in self._batches
        ]
        # Also retain the commit after each active one, so a stale writer cannot reuse its number.
        retained = {
            batch.number + offset for batch in self._batches for offset in (0, 1)
        }
        commits = (
            batch.number for batch in self._log.batches() if batch.number <= latest
        )
        return [
            *map(self._path, unused),
            *(self._log.entry(n) for n in commits if n not in retained),
        ]

    def _path(self, batch: Batch) -> str:
        return self._folder.qualified(f"batch={batch.name}")

    def _by_key(self, rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
        """Join on the key; it has no skew, so a plain join may reuse ``rows``' partitioning."""
        if self.table.nullable_key:
            return lookup(rows, other, self.table.key, how)
        return rows.join(other, list(self.table.key), how)

    def _overlap_with(self, rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
        return build_key_overlap_filter(self._scan(self._batches), rows, self.table.key)

    def _list_overridden_keys(self, batch: Batch) -> None:
        keys = self._scan([batch]).select(*self.table.key)
        writer = keys.transform(self._overlap_with(keys)).write
        writer.parquet(f"{self._path(batch)}/{OVERRIDDEN_KEYS_PATH}")

    def _overridden_keys(self, batches: Sequence[Batch]) -> DataFrame:
        """Return each batch's recorded overridden keys, or all its keys if it has no key list."""
        key_paths = {
            batch: self._folder.find(f"batch={batch.name}/{OVERRIDDEN_KEYS_PATH}")
            for batch in batches
        }
        batches_without_key_list = [batch for batch in batches if not key_paths[batch]]
        keys = self._scan(batches_without_key_list).select(*self.table.key)
        key_dfs = [keys] if batches_without_key_list else []
        if paths := [
            path for batch_paths in key_paths.values() for path in batch_paths
        ]:
            key_dfs.append(self.spark.read.schema(keys.schema).parquet(*paths))
        return union_all(key_dfs)

    def _require_columns(self, rows: DataFrame) -> None:
        require_columns(self.table.name, rows.schema, self.table.schema)
        if self.exists:
            stored_definition = Table.from_json(self.summary.declaration)
            require_columns(self.table.name, rows.schema, stored_definition.schema)

    def _next_batch(self, mode: str, label: str) -> Batch:
        number = self._batches[-1].number + 1 if self._batches else 1
        return Batch(
            number, 0 if mode == FULL else number, 0, mode, uuid.uuid4().hex[:8], label
        )

    def _write(self, rows: DataFrame, batch: Batch) -> tuple[int, dict[str, str]]:
        """Write a batch and return its row count and the maximum of each timestamp column."""
        ts_cols = [
            field.name
            for field in self.table.schema
            if field.dataType == TimestampNTZType()
        ]
        agg_exprs = [
            "count(1) AS _rows",
            *(f"string(max({name})) AS {name}" for name in ts_cols),
        ]
        observation = Observation()
        rows = rows.select(*self.table.schema.names).observe(
            observation, *map(expr, agg_exprs)
        )
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": True
            for name in self.table.looked_up_by
        }
        writer = rows.write.options(**WRITE_OPTIONS, **bloom_options)
        writer.parquet(self._path(batch), partitionBy=self.table.split_by)
        metrics = (
            _observed(observation) or self._scan([batch]).selectExpr(*agg_exprs).first()
        )
        return metrics["_rows"], {
            name: metrics[name] for name in ts_cols if metrics[name]
        }

    def _record(self, batch: Batch, row_count: int, summary: Summary) -> None:
        batches = in_force([*self._batches, batch])
        counts = {**summary.rows, batch.name: row_count}
        summary = replace(summary, rows={b.name: counts[b.name] for b in batches})
        self._log.commit(batch, summary)
        self._batches, self.summary = batches, summary

    def _commit(self, rows: DataFrame, mode: str, label: str) -> None:
        if not re.fullmatch(r"[\w.-]*", label, re.ASCII):
            raise ValueError(f"label {label!r} cannot be part of a folder name")
        batch = self._next_batch(mode if self.exists else FULL, label)
        row_count, watermarks = self._write(rows, batch)
        if row_count and self._check_key and self.table.key:
            self._require_key(batch)
        if batch.mode == MERGE and row_count > LARGE_MERGE_ROWS:
            self._list_overridden_keys(batch)

        previous = Summary(first_label=label) if batch.mode == FULL else self.summary
        for name, timestamp in previous.greatest.items():
            watermarks[name] = max(timestamp, watermarks.get(name, timestamp))
        version = batch.name if row_count or batch.mode == FULL else previous.version
        metadata = {"declaration": self.table.to_json(), "inputs": self._inputs}
        self._record(
            batch,
            row_count,
            replace(previous, greatest=watermarks, version=version, **metadata),
        )
        self._fold_recent()

    def _fold(self, batches: Sequence[Batch], mode: str) -> None:
        """Compact the trailing ``batches`` into one equivalent batch."""
        batch = self._next_batch(mode, self.last_label)
        batch = batch._replace(
            replaces_from=batches[0].replaces_from, tier=batches[0].tier + 1
        )
        self._record(batch, self._write(self._rows(batches), batch)[0], self.summary)

    def _fold_recent(self) -> None:
        while len(recent := self._batches[1:][-BATCHES_PER_FOLD:]) == BATCHES_PER_FOLD:
            if recent[0].tier != recent[-1].tier:
                return
            base_row_count, delta_row_count = (
                sum(self.summary.rows[batch.name] for batch in batch_group)
                for batch_group in _split_at_first_merge(self._batches)
            )
            if delta_row_count > COMPACTION_THRESHOLD_RATIO * base_row_count:
                self.compact()
            else:
                self._fold(
                    recent, MERGE if any(b.mode == MERGE for b in recent) else APPEND
                )

    def _require_key(self, batch: Batch) -> None:
        """Validate the primary key within the batch and, for appends, against existing rows."""
        key = self.table.key
        keys = self._scan([batch]).select(*key)
        if batch.mode == APPEND:
            keys = keys.union(self.with_keys_of(keys).select(*key))
        validate_primary_key(self.table.name, keys, key, self.table.nullable_key)

    def _scan(self, batches: Sequence[Batch]) -> DataFrame:
        ddl = f"{self.table.ddl}, batch string"
        if not batches:
            return create_literal_df(self.spark, [], ddl)
        reader = self.spark.read.schema(ddl).option("basePath", self._folder.path)
        return reader.parquet(*map(self._path, batches))

    def _rows(
        self,
        batches: Sequence[Batch],
        scan_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        non_empty_batches = [
            batch for batch in batches if self.summary.rows[batch.name]
        ]
        base_batches, delta_batches = _split_at_first_merge(non_empty_batches)
        rows = scan_filter(self._scan(base_batches))
        if delta_batches:
            changes = scan_filter(self._scan(delta_batches))
            rows = self._by_key(
                rows, scan_filter(self._overridden_keys(delta_batches)), "left_anti"
            )
            if len(delta_batches) > 1:
                changes = last_per_key(changes, self.table.key, col("batch"))
            rows = rows.unionByName(changes)
        return rows.selectExpr(*self.table.schema.names)


@dataclass(frozen=True)
class Warehouse:
    """The root folder for all tables, with one subfolder per layer."""

    spark: SparkSession
    root: str

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([str(self.root).rstrip("/"), *parts])

    def open(
        self, table: Table, check_key: bool = False, inputs: str = ""
    ) -> StoredTable:
        """Open a table, whether or not it exists in storage yet."""
        path = self.path(table.layer.value, table.name)
        return StoredTable(self.spark, path, table, check_key, inputs)

    def tables(self) -> list[StoredTable]:
        """Open every stored table using the definition recorded in its latest commit."""
        paths = Folder(self.spark, self.root).find(f"*/*/{LOG}")
        logs = (CommitLog(Folder(self.spark, path.removesuffix(LOG))) for path in paths)
        summaries = (log.summary(batch) for log in logs for batch in log.batches()[-1:])
        return [
            self.open(Table.from_json(summary.declaration)) for summary in summaries
        ]
