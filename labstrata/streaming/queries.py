"""Queries that run each streaming job to completion on a source directory and return its output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labstrata.operators.rows import union_all
from labstrata.plans.replay import create_temp_warehouse
from labstrata.sources.tables import Sources
from labstrata.staging.sites import STAGED_SITES
from labstrata.streaming import changes, consumers, routing
from labstrata.streaming.jobs import Streams
from labstrata.streaming.replication import SERVICE_FEEDS
from labstrata.warehouse import Warehouse

Job = Callable[[Streams, DataFrame], StreamingQuery]


def _run_stream_to_completion(
    spark: SparkSession, source_dir: str, source: str, job: Job
) -> Warehouse:
    warehouse = create_temp_warehouse(spark)
    job(
        Streams(warehouse), Sources(spark, source_dir).stream(source)
    ).awaitTermination()
    return warehouse


def _run_consumer(
    spark: SparkSession, source_dir: str, consumer: consumers.Consumer
) -> DataFrame:
    warehouse = _run_stream_to_completion(
        spark, source_dir, "bus_events", consumer.start
    )
    return warehouse.open(consumer.table).read().drop("event_date")


def stream_workflow_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return workflow run state events as staging rows."""
    return _run_consumer(spark, source_dir, consumers.WORKFLOW_STATES)


def stream_fastq_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return FASTQ state events as staging rows, including nested file and quality fields."""
    return _run_consumer(spark, source_dir, consumers.FASTQ_STATES)


def stream_sequence_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sequencing run state events as staging rows."""
    return _run_consumer(spark, source_dir, consumers.SEQUENCE_STATES)


def stream_library_linking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staging rows for events that link libraries to a sequencing run."""
    return _run_consumer(spark, source_dir, consumers.LIBRARY_LINKING)


def stream_library_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return library metadata change events as staging rows."""
    return _run_consumer(spark, source_dir, consumers.LIBRARY_METADATA)


def stream_variant_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first report for each workflow run and monitored variant site."""
    warehouse = _run_stream_to_completion(
        spark, source_dir, "bus_events", consumers.land_variant_sites
    )
    return warehouse.open(STAGED_SITES).read().drop("list_position")


def stream_event_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each event's outcome (accepted, rejected or unrouted) and delivery count."""
    return routing.get_event_outcomes(
        _run_stream_to_completion(spark, source_dir, "bus_events", routing.route_events)
    )


def stream_reject_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rejected delivery counts per event type and one-minute window."""
    warehouse = _run_stream_to_completion(
        spark, source_dir, "bus_events", routing.alert_on_rejects
    )
    return warehouse.open(routing.REJECT_ALERTS).read()


def stream_live_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the live object versions after applying events, which may arrive out of order."""
    return changes.read_live_inventory(
        _run_stream_to_completion(
            spark, source_dir, "object_events", changes.track_objects
        )
    )


def cdc_current_libraries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current version of each library record."""
    warehouse = _run_stream_to_completion(
        spark, source_dir, "library_changes", changes.apply_library_changes
    )
    current_df = warehouse.open(changes.CURRENT_LIBRARIES).read()
    return current_df.selectExpr(
        "record_id", "* EXCEPT (record_id, project_record_ids)"
    )


def cdc_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the library CDC feed and summarize its date-partitioned output."""
    feed = "library_changes"
    warehouse = _run_stream_to_completion(
        spark, source_dir, feed, partial(changes.land_changes, feed=feed)
    )
    return changes.summarize_landed_feed(spark, changes.get_lake_path(warehouse, feed))


def cdc_replicate_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replicate three service tables and return each row's key, last change and selected values."""
    warehouse = create_temp_warehouse(spark)
    sources = Sources(spark, source_dir)
    feed_queries = [
        feed.start(Streams(warehouse), sources.stream(feed.name))
        for feed in SERVICE_FEEDS
    ]
    for query in (query for queries in feed_queries for query in queries):
        query.awaitTermination()
    replicas_df = union_all(
        warehouse.open(feed.replica)
        .read()
        .selectExpr(
            "*",
            f"'{feed.name}' AS table_name",
            *(f"{name} AS key_{i}" for i, name in enumerate(feed.key, 1)),
            f"{feed.order[0]} AS changed_at",
            f"string({feed.order[1]}) AS change_id",
        )
        for feed in SERVICE_FEEDS
    )
    return replicas_df.selectExpr(
        *"table_name key_1 key_2 changed_at change_id e_tag size_bytes status".split(),
        "payload.payload_data",
        "array_size(libraries) AS library_count",
    )
