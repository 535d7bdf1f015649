"""Streaming jobs that write change feeds to the lake and apply them to current-state tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from labstrata.operators.ranking import nulls_first_key, nulls_last_key
from labstrata.sources.lake import DATE_COLUMN, repartition_by_date
from labstrata.sources.schemas import SOURCES
from labstrata.streaming.jobs import Streams, merge_winners
from labstrata.vault.metadata_service import CHANGE_ORDER
from labstrata.vault.objects import EVENT_ORDER, IS_LIVE, VERSION_KEY
from labstrata.warehouse import Layer, Table, Warehouse

CURRENT_LIBRARIES = Table(
    "current_libraries",
    Layer.REPLICA,
    SOURCES["library_changes"].ddl,
    key=("record_id",),
)
OBJECT_INVENTORY = Table(
    "object_inventory",
    Layer.REPLICA,
    """bucket string, object_key string, version_id string, s3_object_id string,
    event_time timestamp_ntz, size_bytes bigint, storage_class string, sequencer string,
    is_live boolean""",
    key=VERSION_KEY,
)


def get_lake_path(warehouse: Warehouse, feed: str) -> str:
    """Return a feed's output path in the data lake."""
    return warehouse.path("lake", feed)


def land_by_date(
    streams: Streams, changes: DataFrame, feed: str, time_column: str
) -> StreamingQuery:
    """Write a feed exactly once as GZIP Parquet, partitioned by the date of ``time_column``."""
    writer = streams.writer(
        repartition_by_date(changes, time_column), f"landing_{feed}"
    )
    lake_path = get_lake_path(streams.warehouse, feed)
    return writer.partitionBy(DATE_COLUMN).start(
        lake_path, format="parquet", compression="gzip"
    )


def land_changes(streams: Streams, changes: DataFrame, feed: str) -> StreamingQuery:
    """Write the inserts and updates of a CDC feed to the data lake."""
    return land_by_date(
        streams, changes.filter("op IN ('I', 'U')"), feed, "cdc_timestamp"
    )


def summarize_landed_feed(spark: SparkSession, lake_path: str) -> DataFrame:
    """Return a landed feed's row count, record count and time range per date and operation."""
    ddl = (
        f"op string, cdc_timestamp timestamp_ntz, record_id string, {DATE_COLUMN} date"
    )
    feed_df = spark.read.schema(ddl).parquet(lake_path)
    return feed_df.groupBy(DATE_COLUMN, "op").agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT record_id) AS record_count"),
        expr("min(cdc_timestamp) AS first_change"),
        expr("max(cdc_timestamp) AS last_change"),
    )


def apply_library_changes(streams: Streams, changes: DataFrame) -> StreamingQuery:
    """Upsert the latest change for each library record, ignoring stale late-arriving changes."""
    target = streams.warehouse.open(CURRENT_LIBRARIES)
    sink = partial(merge_winners, target, order=nulls_first_key(*CHANGE_ORDER))
    return streams.start(changes, CURRENT_LIBRARIES.name, sink)


def track_objects(streams: Streams, events: DataFrame) -> StreamingQuery:
    """Upsert the latest event for each object version.

    Deleted versions are kept as tombstones so a late-arriving create event cannot restore them.
    """
    target = streams.warehouse.open(OBJECT_INVENTORY)
    states_df = events.withColumn("is_live", expr(IS_LIVE)).select(
        *OBJECT_INVENTORY.schema.names
    )
    sink = partial(merge_winners, target, order=nulls_last_key(*EVENT_ORDER))
    return streams.start(states_df, OBJECT_INVENTORY.name, sink)


def read_live_inventory(warehouse: Warehouse) -> DataFrame:
    """Read the live object versions from the inventory maintained by ``track_objects``."""
    return (
        warehouse.open(OBJECT_INVENTORY)
        .read()
        .filter("is_live")
        .drop("sequencer", "is_live")
    )
