"""Routing of event bus deliveries and alerting on rejected events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, window
from pyspark.sql.streaming import StreamingQuery

from labstrata.operators.rows import union_all
from labstrata.sources.schemas import SOURCES
from labstrata.streaming.consumers import dead_letter_table
from labstrata.streaming.jobs import Streams, append_idempotent, make_dead_letter_sink
from labstrata.streaming.routes import classify_events
from labstrata.warehouse import Layer, Table, Warehouse

UNROUTED = "unrouted"
ALERT_WINDOW = "60 seconds"

ROUTED_EVENTS = Table(
    "routed_events",
    Layer.EVENTS,
    f"{SOURCES['bus_events'].ddl}, route string",
    split_by="route",
)
DEAD_LETTERS = dead_letter_table("dead_letters")
REJECT_ALERTS = Table(
    "reject_alerts",
    Layer.REPORTS,
    "detail_type string, window_start timestamp_ntz, window_end timestamp_ntz, rejected bigint",
    key=("detail_type", "window_start"),
)


def route_events(streams: Streams, events: DataFrame) -> StreamingQuery:
    """Write each delivery to its route (or ``unrouted``), or dead-letter it with a reason."""
    routed_table, dead_letters = map(
        streams.warehouse.open, (ROUTED_EVENTS, DEAD_LETTERS)
    )

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        append_idempotent(
            routed_table, batch_df.fillna(UNROUTED, ["route"]), batch_label
        )

    return streams.start(
        classify_events(events),
        "routing",
        make_dead_letter_sink(append_batch, dead_letters),
    )


def get_event_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the outcome and delivery count of each event processed by ``route_events``."""
    routed_outcome = expr(f"if(route = '{UNROUTED}', route, 'accepted')")
    deliveries_df = union_all(
        [
            warehouse.open(ROUTED_EVENTS).read().withColumn("outcome", routed_outcome),
            warehouse.open(DEAD_LETTERS).read().withColumn("outcome", lit("rejected")),
        ]
    )
    group_columns = ["event_id", "detail_type", "event_source", "event_time", "outcome"]
    return deliveries_df.groupBy(*group_columns).agg(expr("count(*) AS deliveries"))


def alert_on_rejects(streams: Streams, events: DataFrame) -> StreamingQuery:
    """Maintain a running count of rejected deliveries per event type and one-minute window.

    No watermark is set, so arbitrarily late events still count in their event-time window. State is
    one counter per route and window with a rejection, so it grows with time, not event volume.
    """
    counts_df = (
        classify_events(events)
        .filter("reason IS NOT NULL")
        .groupBy("detail_type", window("event_time", ALERT_WINDOW))
        .count()
        .select("detail_type", "window.*", "count")
        .toDF(*REJECT_ALERTS.schema.names)
    )
    return streams.start(
        counts_df, "alerts", streams.warehouse.open(REJECT_ALERTS).merge, "update"
    )
