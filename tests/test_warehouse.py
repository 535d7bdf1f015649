"""Tests for writes to stored tables, including atomicity when a write is interrupted."""

import shutil
from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest

from labstrata.operators.constraints import KeyViolation, SchemaDrift
from labstrata.quality.drift import try_merge_batches
from labstrata.session import make_temp_path
from labstrata.warehouse import Layer, Table
from labstrata.warehouse.files import Folder
from labstrata.warehouse.store import BATCHES_PER_FOLD
from tests.support import parse_timestamp, create_df, values

SAMPLE_TABLE = Table(
    "things", Layer.VAULT, "id int, colour string, size int", ("id",), nullable_key=True
)


@pytest.fixture
def things(spark):
    return lambda *rows: create_df(spark, SAMPLE_TABLE.ddl, rows)


def test_unwritten_table_is_empty(warehouse):
    table = warehouse.open(SAMPLE_TABLE)
    assert not table.exists
    assert table.read().columns == ["id", "colour", "size"] and table.read().isEmpty()


def test_insert_new_preserves_existing_rows(warehouse, things):
    warehouse.open(SAMPLE_TABLE).insert_new(things((1, "red", 1), (None, "red", 1)))
    warehouse.open(SAMPLE_TABLE).insert_new(
        things((1, "blue", 2), (None, "blue", 2), (2, "blue", 2))
    )
    assert values(warehouse.open(SAMPLE_TABLE).read(), "id", "colour") == Counter(
        [(1, "red"), (None, "red"), (2, "blue")]
    )


def test_merge_updates_only_specified_columns(warehouse, things):
    table = warehouse.open(SAMPLE_TABLE)
    table.merge(things((1, "red", 1), (2, None, 1), (None, "red", 1), (4, "red", 1)))
    table.merge(
        things((1, "blue", None), (2, "blue", 2), (3, "blue", 2)), update=["size"]
    )
    table.merge(things((None, "green", 3), (3, "green", 3)))
    table.append(things((5, "grey", 4)))
    assert values(warehouse.open(SAMPLE_TABLE).read()) == Counter(
        [(1, "red", None), (2, None, 2), (None, "green", 3), (3, "green", 3)]
        + [(4, "red", 1), (5, "grey", 4)]
    )


def test_readers_have_snapshot_isolation(warehouse, things):
    table = warehouse.open(SAMPLE_TABLE)
    table.replace(things((1, "red", 1)))
    snapshot_df = table.read()
    table.replace(things((2, "blue", 2)))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == ({1: 1}, {2: 1})
    batch_path, commit_path = table.unused_folders()
    assert "/batch=000000001_" in batch_path and commit_path.endswith("/_log/000000001")


def test_failure_before_commit_leaves_table_unchanged(warehouse, things, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped")

    warehouse.open(SAMPLE_TABLE).append(things((1, "red", 1)), "first")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "create", fail_commit)
        warehouse.open(SAMPLE_TABLE).append(things((2, "blue", 2)), "second")

    table = warehouse.open(SAMPLE_TABLE)
    assert (table.last_label, values(table.read(), "id")) == ("first", {1: 1})
    table.append(things((2, "blue", 2)), "second")
    assert values(table.read(), "id") == {1: 1, 2: 1}
    assert len(table.unused_folders()) == 1


def test_accumulated_merges_are_compacted(warehouse, things):
    table = warehouse.open(SAMPLE_TABLE)
    for size in range(BATCHES_PER_FOLD + 1):
        table.merge(things((size % 2, "red", size)), f"load-{size}")
    assert values(table.read(), "size") == Counter(
        [BATCHES_PER_FOLD, BATCHES_PER_FOLD - 1]
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert table.last_label == f"load-{BATCHES_PER_FOLD}"


def test_compacting_small_appends_leaves_old_files_untouched(
    warehouse, things, monkeypatch
):
    monkeypatch.setattr("labstrata.warehouse.store.BATCHES_PER_FOLD", 3)
    table = warehouse.open(SAMPLE_TABLE)
    dirs_by_load = []
    for i in range(11):
        table.append(things((i, "red", 1)), f"load-{i:02d}")
        dirs_by_load.append({Path(file).parent for file in table.read().inputFiles()})
    assert list(map(len, dirs_by_load)) == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert dirs_by_load[0] < dirs_by_load[10] and dirs_by_load[3] < dirs_by_load[8]
    assert values(warehouse.open(SAMPLE_TABLE).read(), "id") == Counter(range(11))
    assert values(table.written_after("load-09"), "id") == {10: 1}
    assert {9, 10} <= set(values(table.written_after("load-08"), "id"))


def test_compacting_small_merges_preserves_base_files_and_updates(
    warehouse, things, monkeypatch
):
    monkeypatch.setattr("labstrata.warehouse.store.BATCHES_PER_FOLD", 2)
    table = warehouse.open(SAMPLE_TABLE)
    table.merge(things(*((i, "red", 0) for i in range(50))))
    base_files = set(table.read().inputFiles())
    for size in (1, 2, 3):
        table.merge(things((0, "red", size), (size, "red", size)))
    assert base_files < set(table.read().inputFiles())
    assert values(warehouse.open(SAMPLE_TABLE).read(), "size") == {
        0: 46,
        1: 1,
        2: 1,
        3: 2,
    }


@pytest.mark.parametrize("is_observed", [True, False])
def test_commits_record_max_timestamps(is_observed, spark, warehouse, monkeypatch):
    if not is_observed:
        monkeypatch.setattr(
            "labstrata.warehouse.store._observed", lambda observation: {}
        )
    table_def = Table("timed", Layer.VAULT, "seen timestamp_ntz, never timestamp_ntz")
    for timestamps in (["2025-10-05 02:30:00.25"], [], ["2025-10-05 02:30"]):
        warehouse.open(table_def).append(
            create_df(
                spark, table_def.ddl, [(parse_timestamp(ts),) for ts in timestamps]
            )
        )
    table = warehouse.open(table_def)
    assert (table.greatest("seen"), table.greatest("never")) == (
        parse_timestamp("2025-10-05 02:30:00.25"),
        None,
    )


def test_table_partitions_are_stored_separately(warehouse, things):
    partitioned_table = warehouse.open(replace(SAMPLE_TABLE, split_by="colour"))
    partitioned_table.append(things((1, "red", 1), (2, "blue", 1)))
    partitioned_table.append(things())
    partitioned_table.merge(things((1, "red", 2)))
    assert partitioned_table.members() == ["blue", "red"]
    assert values(partitioned_table.read("red")) == {(1, "red", 2): 1}
    assert [stored.table for stored in warehouse.tables()] == [partitioned_table.table]


@pytest.mark.parametrize(
    "write", ["append", "insert_new", "merge", "reload", "replace"]
)
def test_all_write_modes_reject_schema_drift_before_writing(write, warehouse, things):
    with pytest.raises(SchemaDrift, match="size is missing"):
        getattr(warehouse.open(SAMPLE_TABLE), write)(things((1, "red", 1)).drop("size"))
    assert not Path(warehouse.root).exists()


def test_rejected_batches_are_reported_and_leave_table_unchanged(warehouse, things):
    df = things((1, "red", 1), (2, None, None))
    batches = {
        "wider": df.selectExpr("*", "1 AS weight"),
        "reordered": df.select("size", "id", "colour"),
        "retyped": df.selectExpr(
            "id + 2 AS id", "colour", "CAST(size AS bigint) AS size"
        ),
        "overlapping": things((2, "red", 1), (3, "red", 1)),
    }
    assert values(try_merge_batches(warehouse.open(SAMPLE_TABLE), batches)) == Counter(
        [("wider", False, "weight", 0), ("reordered", True, None, 2)]
        + [("retyped", False, "size", 2), ("overlapping", True, None, 3)]
    )


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_key_validation_rejects_duplicates_and_nulls(ids, warehouse, things):
    strict_table = replace(SAMPLE_TABLE, nullable_key=False)
    with pytest.raises(KeyViolation):
        warehouse.open(strict_table, check_key=True).merge(
            things(*((id_, "red", 1) for id_ in ids))
        )
    assert not warehouse.open(strict_table).exists


def test_lookup_columns_get_bloom_filters(spark, warehouse):
    table = warehouse.open(replace(SAMPLE_TABLE, looked_up_by=("id",)))
    ids_df = spark.range(1000, numPartitions=1).selectExpr("CAST(id AS int) AS id")
    table.replace(ids_df.selectExpr("id", "'red' AS colour", "id AS size"))
    [file] = Path(warehouse.root).rglob("*.parquet")
    bloom_columns_sql = f"SELECT path_in_schema FROM parquet_metadata('{file}') WHERE bloom_filter_offset > 0"
    assert duckdb.sql(bloom_columns_sql).fetchall() == [("id",)]


def test_temp_path_on_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_temp_path(SimpleNamespace(conf={}, sparkContext=spark_context), "test")


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_path = make_temp_path(spark, "test")
    second_path = make_temp_path(spark, "test")
    assert first_path.startswith(checkpoint_dir) and first_path != second_path
