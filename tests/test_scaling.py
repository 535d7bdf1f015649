"""Query plan tests: skewed keys are split across tasks, and scans read only the data they need."""

import re
import uuid
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from labstrata.analytics.attribution import project_costs
from labstrata.marts.files import fastq_files
from labstrata.operators.joins import lookup, matching, salted_lookup, without
from labstrata.operators.timeline import with_validity_intervals
from labstrata.plans.build import Build
from labstrata.plans.load import Load
from labstrata.plans.replay import with_shortcuts
from labstrata.sources.schemas import SOURCES
from labstrata.sources.tables import Sources
from labstrata.staging.usage import usage_history
from labstrata.streaming.jobs import merge_winners
from labstrata.vault.costs import run_usage
from labstrata.vault.hubs import library_hub, object_hub
from labstrata.vault.integrity import OBJECT, Reference, orphan_report
from labstrata.vault.metadata_service import get_library_entities
from labstrata.vault.objects import event_history, run_ids_in_paths, version_timeline
from labstrata.warehouse import Layer, Table
from tests.support import parse_timestamp, create_df, settings, values, write_sources

# Makes Spark treat a few hundred thousand rows as too large for a broadcast or a single task.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}
NUM_ROWS = 300_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows share the same key and timestamp."""
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(NUM_ROWS, numPartitions=8).selectExpr(
            "id",
            "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 1 THEN id END AS key",
            "TIMESTAMP_NTZ '2025-01-01' AS effective_from",
        )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_max_task_share(df):
    """Return the fraction of all ids processed by the busiest task."""
    per_task_df = df.groupBy(spark_partition_id()).agg(
        count_distinct("id").alias("ids")
    )
    return max(values(per_task_df, "ids")) / NUM_ROWS


def test_timeline_distributes_skewed_key_across_tasks(skewed):
    timeline_df = with_validity_intervals(skewed, ["key"], ["id"])
    assert get_max_task_share(timeline_df.filter("effective_to IS NOT NULL")) < 0.08
    assert timeline_df.filter("key = 0 AND is_current = 1").count() == 1


@pytest.mark.parametrize("join", [lookup, matching, without])
def test_join_to_aggregate_splits_skewed_key(join, skewed):
    counts_df = skewed.groupBy("key").count()
    right_df = counts_df.filter("count = 1") if join is without else counts_df
    assert get_max_task_share(join(skewed, right_df, ["key"])) < 0.08


def test_salting_splits_skewed_key_without_aqe(spark, skewed):
    counts_df = skewed.groupBy("key").count().filter("key IS NULL OR key < 1000")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        salted_df = salted_lookup(skewed, counts_df, ["key"], spread_by=["id"])
        assert get_max_task_share(salted_df) < 0.08
        assert salted_df.count() == NUM_ROWS
        assert salted_df.exceptAll(lookup(skewed, counts_df, ["key"])).isEmpty()


def test_plain_join_to_aggregate_stays_skewed(skewed):
    assert (
        get_max_task_share(
            skewed.join(skewed.groupBy("key").count().filter("count > 0"), "key")
        )
        > 0.3
    )


@pytest.fixture
def build(spark, warehouse, sample_dir):
    return Build(warehouse, Sources(spark, sample_dir), parse_timestamp("2026-04-02"))


def test_hub_scan_prunes_unused_columns(build, plan_of):
    plan = plan_of(build.read(with_shortcuts(library_hub)))
    read_schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == {
        "library_id",
        "run_date",
        "exported_at",
    }


def test_incremental_load_prunes_earlier_date_partitions(spark, warehouse, tmp_path):
    sources = Sources(spark, str(tmp_path))
    events_dir = tmp_path / "object_events.parquet"

    def land_and_load(day):
        event = {
            "s3_object_id": day,
            "event_time": parse_timestamp(day),
            "landed_at": parse_timestamp(day),
        }
        df = create_df(spark, SOURCES["object_events"].ddl, [event])
        df.write.parquet(f"{events_dir}/landed_at_date={day}")
        Build(warehouse, sources, parse_timestamp(day)).run([version_timeline])

    land_and_load("2025-01-01")
    land_and_load("2025-01-02")
    # Deliberately corrupt test file: the load fails unless its partition is pruned.
    (events_dir / "landed_at_date=2025-01-01" / "broken.parquet").write_text(
        "not Parquet"
    )
    land_and_load("2025-01-03")
    assert values(warehouse.open(version_timeline.table).read(), "is_current") == {
        0: 2,
        1: 1,
    }


def test_file_mart_pushes_filters_down_to_stored_timeline_without_shuffle(
    build, plan_of
):
    build.run([version_timeline])
    plan = plan_of(build.read(fastq_files))
    assert "Exchange" not in plan
    assert (
        "EqualTo(is_current,1)" in plan and "StringContains(object_key,fastq.)" in plan
    )


def test_cost_allocation_does_not_broadcast_unbounded_tables(
    spark, warehouse, awkward_dir, plan_of
):
    build = Build(warehouse, Sources(spark, awkward_dir), parse_timestamp("2026-04-02"))
    plan = plan_of(build.read(with_shortcuts(project_costs)))
    broadcasts = re.findall(r"\) BroadcastExchange\nInput.*", plan)
    # A timeline has a bounded number of cut points, so they are safe to broadcast.
    assert broadcasts and all("_cuts" in columns for columns in broadcasts)
    entities_df = get_library_entities(
        build.read("library_changes"), build.read("metadata_records")
    )
    assert "Broadcast" not in plan_of(entities_df)


def find_shuffled_batch_scans(plan):
    """Yield scans of full or merge batches that feed a shuffle before any broadcast join."""
    ancestors = []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        ancestors = [
            (depth, name) for depth, name in ancestors if depth < len(line) - len(node)
        ]
        if node.startswith(("Exchange", "BroadcastHashJoin")):
            ancestors.append((len(line) - len(node), node.split()[0]))
        elif (
            re.match("FileScan.*_(full|merge)_", node)
            and ancestors
            and ancestors[-1][1] == "Exchange"
        ):
            yield node


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Return a function that runs an action and lists the table scans its writes fully shuffle."""
    shuffled_scans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plan = spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "simple"
        )
        shuffled_scans.extend(find_shuffled_batch_scans(plan))
        original_parquet(writer, *args, **kwargs)

    def run(action):
        shuffled_scans.clear()
        # At this threshold the incremental batches can be broadcast, but the stored tables cannot.
        conf = {"spark.sql.autoBroadcastJoinThreshold": "30k"}
        conf["spark.sql.maxMetadataStringLength"] = "5000"
        with settings(spark, conf):
            action()
        return shuffled_scans

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return run


def test_small_load_does_not_shuffle_stored_tables(
    spark, warehouse, tmp_path, shuffled
):
    models = [version_timeline, event_history, object_hub, run_ids_in_paths]
    models += [usage_history, run_usage]

    def load(day, num_rows):
        timestamps = dict.fromkeys(
            ["event_time", "landed_at", "delivered_at"], parse_timestamp(day)
        )
        defaults = {"bucket": "b", "version_id": "v", "billing_date": day, **timestamps}
        rows = [
            defaults
            | {
                "s3_object_id": f"{day} {key}",
                "object_key": key,
                "usage_id": key,
                "metadata": key,
            }
            for key in (
                f"id:{uuid.uuid5(uuid.NAMESPACE_OID, str(n))}" for n in range(num_rows)
            )
        ]
        source_dir = write_sources(
            tmp_path / day, object_events=rows, usage_report=rows
        )
        sources = Sources(spark, write_sources(source_dir, portal_objects=[]))
        return shuffled(
            lambda: Build(warehouse, sources, parse_timestamp(day), audited=True).run(
                models
            )
        )

    assert load("2025-01-01", 20_000)
    assert not load("2025-01-02", 5)
    assert not load("2025-01-03", 5)
    assert (
        warehouse.open(version_timeline.table).read().filter("is_current = 0").count()
        == 10
    )


def test_small_micro_batch_does_not_shuffle_base_or_merge_batches(
    spark, warehouse, shuffled
):
    target = warehouse.open(
        Table("latest", Layer.REPLICA, "name string, step int", ("name",))
    )

    def upsert(step, num_rows):
        df = spark.range(num_rows).selectExpr(
            "md5(string(id)) AS name", f"{step} AS step"
        )
        return shuffled(lambda: merge_winners(target, df, str(step), col("step")))

    upsert(1, 20_000)
    assert upsert(2, 10_000)
    assert not upsert(3, 5)
    assert values(target.read(), "step") == {1: 10_000, 2: 9995, 3: 5}


def get_shuffled_columns(plan):
    """Return the input column names of each shuffle in a formatted plan."""
    inputs = re.findall(r"\) Exchange\nInput.*", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_orphan_report_shuffles_once_and_matches_keys_exactly(spark, plan_of):
    known_hash, orphan_hash = (sha256(name).hexdigest() for name in (b"known", b"lost"))
    # Deliberately malformed test hashes.
    malformed_hashes = [
        known_hash.upper(),
        f"{known_hash}\n",
        known_hash[:32],
        "x" * 32,
        "é",
        "",
    ]
    hashes_by_model = {
        object_hub: [known_hash, known_hash, "no hash", None],
        event_history: [
            known_hash,
            orphan_hash,
            orphan_hash,
            "no hash",
            None,
            *malformed_hashes,
        ],
        version_timeline: [known_hash, orphan_hash],
    }
    references = [Reference(event_history, OBJECT), Reference(version_timeline, OBJECT)]
    report = orphan_report("orphans", references)
    input_dfs = (
        create_df(spark, "s3object_hk string", zip(hashes_by_model[model]))
        for model in report.inputs
    )
    with settings(spark, LARGE_SCALE_CONF):
        orphans_df = report.rows(Load(parse_timestamp("2025-01-01")), *input_dfs)
        assert len(get_shuffled_columns(plan_of(orphans_df))) == 1
    expected = [(event_history.name, hash_key, 1) for hash_key in malformed_hashes]
    expected += [
        (event_history.name, orphan_hash, 2),
        (version_timeline.name, orphan_hash, 1),
    ]
    assert values(
        orphans_df, "child_table", "missing_hk", "child_rows"
    ) == dict.fromkeys(expected, 1)


def test_version_timeline_does_not_shuffle_derived_columns(spark, plan_of):
    events_df = create_df(spark, SOURCES["object_events"].ddl, [{"s3_object_id": "a"}])
    timeline_df = version_timeline.rows(Load(parse_timestamp("2025-01-01")), events_df)
    [shuffled_columns] = [
        names
        for names in get_shuffled_columns(plan_of(timeline_df))
        if "e_tag" in names
    ]
    assert not shuffled_columns & {"s3object_hk", "hash_diff", "_position"}


def test_stored_hashes_compress_to_near_binary_size(spark, warehouse):
    target = warehouse.open(Table("hashes", Layer.VAULT, "name string"))
    target.append(
        spark.range(20_000, numPartitions=1).selectExpr("sha2(string(id), 256) AS name")
    )
    assert (
        sum(file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet"))
        < 800_000
    )


def test_read_after_large_insert_heavy_merge_does_not_shuffle(
    spark, warehouse, plan_of
):
    table = Table(
        "latest", Layer.REPLICA, "name string, step int", ("name",), nullable_key=True
    )
    target = warehouse.open(table)

    def merge(step, start, end, **options):
        name_expr = "md5(string(nullif(id, 19999))) AS name"
        target.merge(
            spark.range(start, end).selectExpr(name_expr, f"{step} AS step"), **options
        )

    merge(1, 0, 20_000)
    merge(2, 19_995, 40_000, update=["step"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "30k"}):
        assert not get_shuffled_columns(plan_of(warehouse.open(table).read()))
    merge(3, 0, 5)
    merge(4, 39_990, 60_000)
    expected = {1: 19_990, 2: 19_995, 3: 5, 4: 20_010}
    assert values(target.read(), "step") == expected
    assert values(spark.sql(target.as_sql(merged=True)), "step") == expected
