"""Tests that stream output is unaffected by out-of-order data, a restart or a replayed batch."""

import json
from collections import Counter
from pathlib import Path
from random import Random

import pytest

from labstrata.cli import STREAMING_JOBS
from labstrata.sources.envelopes import stream_envelopes
from labstrata.sources.lake import ChangeLake
from labstrata.sources.tables import Sources
from labstrata.specs import build_spec_sql
from labstrata.staging.sites import STAGED_SITES
from labstrata.streaming import changes, consumers, routing
from labstrata.streaming.jobs import Streams
from labstrata.streaming.replication import Feed
from labstrata.streaming.routes import ROUTES
from labstrata.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    create_df,
    values,
    write_sources,
)

FEEDS = ("bus_events", "library_changes", "object_events")
TABLES = {
    **{
        f"stream_{consumer.route.name}": consumer.table
        for consumer in consumers.CONSUMERS
    },
    "stream_variant_sites": STAGED_SITES,
    "stream_reject_alerts": routing.REJECT_ALERTS,
    "cdc_current_libraries": changes.CURRENT_LIBRARIES,
}
DELIVERY_COLUMNS = "event_id, detail_type, event_source, event_time, detail"


def run_streams_to_completion(warehouse, source_dir):
    sources = Sources(warehouse.spark, source_dir)
    queries = [
        start_query(Streams(warehouse), sources.stream(feed, files_per_batch=1))
        for feed, start_query in STREAMING_JOBS.values()
    ]
    for query in queries:
        query.awaitTermination()


def uncommit_last_batch(warehouse):
    """Delete each checkpoint's latest commit to simulate a crash right after the sink write."""
    for commits_dir in Path(warehouse.root).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("feeds"))


@pytest.fixture(scope="module")
def streamed(spark, feed_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("streamed")))
    tables = generate_edge_case_tables(seed=2)
    shuffled_feeds = {
        feed: Random(0).sample(tables[feed], len(tables[feed])) for feed in FEEDS
    }

    def write_batch(batch_index):
        write_sources(
            feed_dir,
            **{feed: rows[batch_index::3] for feed, rows in shuffled_feeds.items()},
        )

    write_batch(0)
    write_batch(1)
    run_streams_to_completion(warehouse, feed_dir)
    uncommit_last_batch(warehouse)
    write_batch(2)
    run_streams_to_completion(warehouse, feed_dir)
    return warehouse


@pytest.mark.parametrize("name", TABLES)
def test_table_matches_sql_spec(name, streamed, feed_dir):
    assert_matches_sql(
        streamed.open(TABLES[name]).read().collect(), feed_dir, build_spec_sql(name)
    )


def test_late_create_event_does_not_restore_deleted_version(streamed, feed_dir):
    live_objects = changes.read_live_inventory(streamed).collect()
    assert_matches_sql(live_objects, feed_dir, build_spec_sql("stream_live_objects"))


def test_every_delivery_is_routed_exactly_once(streamed, feed_dir):
    outcomes = routing.get_event_outcomes(streamed).collect()
    assert_matches_sql(outcomes, feed_dir, build_spec_sql("stream_event_routing"))
    partitions = streamed.open(routing.ROUTED_EVENTS).members()
    assert set(partitions) == {routing.UNROUTED, *(route.name for route in ROUTES)}


def test_rejected_deliveries_are_dead_lettered_unchanged(streamed, feed_dir):
    rejected_sql = f"SELECT {DELIVERY_COLUMNS} FROM ({build_spec_sql('judged_events')}) WHERE outcome = 'rejected'"
    router_dead_letters = streamed.open(routing.DEAD_LETTERS).read().collect()
    assert_matches_sql(router_dead_letters, feed_dir, rejected_sql)
    assert len({row.reason for row in router_dead_letters}) == 4

    tables = (
        consumers.dead_letter_table(f"dead_letters_{route.name}") for route in ROUTES
    )
    consumer_dead_letters = [
        row for table in tables for row in streamed.open(table).read().collect()
    ]
    assert Counter(consumer_dead_letters) == Counter(router_dead_letters)


def test_changes_land_once_as_gzip_in_date_partitions(spark, streamed, feed_dir):
    lake_path = changes.get_lake_path(streamed, "library_changes")
    assert_matches_sql(
        changes.summarize_landed_feed(spark, lake_path).collect(),
        feed_dir,
        build_spec_sql("cdc_landing"),
    )
    assert list(Path(lake_path).glob("change_date=2025-10-02/*.gz.parquet"))


def test_change_lake_scans_landed_changes(spark, streamed, feed_dir, tmp_path):
    lake = ChangeLake(
        spark, changes.get_lake_path(streamed, "library_changes"), str(tmp_path)
    )
    expected_sql = "SELECT * EXCLUDE project_record_ids FROM library_changes WHERE op IN ('I', 'U')"
    assert_matches_sql(lake.scan().collect(), feed_dir, expected_sql)


def test_consumer_reads_event_bus_envelopes(spark, warehouse, tmp_path):
    envelope = {
        "id": "e1",
        "detail-type": "MetadataStateChange",
        "source": "lab.metadatamanager",
        "time": "2025-01-01T10:00:00+10:00",
        "resources": [],
        "detail": {"model": "LIBRARY", "data": {"coverage": 0.0001, "assay": None}},
    }
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "events.json").write_text(f"{json.dumps(envelope)}\n" * 2)

    consumer = consumers.LIBRARY_METADATA
    consumer.start(
        Streams(warehouse), stream_envelopes(spark, str(input_dir))
    ).awaitTermination()
    landed_df = warehouse.open(consumer.table).read()
    assert values(
        landed_df, "event_time", "coverage", "assay", "quality", "action"
    ) == {(parse_timestamp("2025-01-01"), "0.0001", "None", "", "None"): 1}


def test_custom_feed_replication_is_idempotent_on_batch_replay(
    spark, warehouse, tmp_path
):
    ddl = "name string, step int, reason array<int>, sent timestamp_ntz"
    feed = Feed("gadgets", ddl, key=["name"], order=["step"], dated_by="sent")

    def write_and_replicate(day, *changes):
        df = create_df(
            spark, ddl, [(*change, parse_timestamp(day)) for change in changes]
        )
        df.write.parquet(f"{tmp_path}/gadgets.parquet", mode="append")
        changes = Sources(spark, str(tmp_path)).stream(feed.name, ddl=ddl)
        for query in feed.start(Streams(warehouse), changes):
            query.awaitTermination()

    write_and_replicate("2025-01-01", ("a", 2, [2]), ("", 1, [1]), (None, 1, []))
    uncommit_last_batch(warehouse)
    write_and_replicate("2025-01-02", ("a", 1, [1]), ("", 3, None), ("", 3, None))

    replica_df, rejects_df = (
        warehouse.open(table).read() for table in (feed.replica, feed.rejects)
    )
    assert {row.name: row.reason for row in replica_df.collect()} == {
        "a": [2],
        "": None,
    }
    assert (replica_df.count(), rejects_df.count()) == (2, 1)
    landed_df = spark.read.parquet(changes.get_lake_path(warehouse, feed.name))
    assert sorted(values(landed_df, "change_date").values()) == [3, 3]
    assert all(file.endswith(".gz.parquet") for file in landed_df.inputFiles())
