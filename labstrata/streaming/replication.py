"""Declarative table replication from CDC feeds that carry full row images."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when
from pyspark.sql.streaming import StreamingQuery

from labstrata.operators.ranking import nulls_first_key
from labstrata.sources.schemas import SOURCES
from labstrata.streaming.changes import land_by_date
from labstrata.streaming.jobs import Streams, merge_winners, make_dead_letter_sink
from labstrata.warehouse import Layer, Table

REJECTION_REASON_COLUMN = "_rejected_for"


@dataclass(frozen=True)
class Feed:
    """A CDC feed of inserts and updates for one table.

    Attributes:
        ddl: Column definitions in ``CREATE TABLE`` syntax.
        key: Primary key columns of the replica.
        order: Sort columns used to select the latest change per key. Nulls sort lowest.
        dated_by: Timestamp column that determines the date partition a change lands in.
    """

    name: str
    ddl: str
    key: Sequence[str]
    order: Sequence[str]
    dated_by: str

    @property
    def replica(self) -> Table:
        """The replica table, which holds the current row for each key."""
        return Table(f"current_{self.name}", Layer.REPLICA, self.ddl, tuple(self.key))

    @property
    def rejects(self) -> Table:
        """The dead-letter table for changes with a null in any key column."""
        return Table(
            f"unkeyed_{self.name}",
            Layer.REPORTS,
            f"{self.ddl}, {REJECTION_REASON_COLUMN} string",
        )

    def start(self, streams: Streams, changes_df: DataFrame) -> list[StreamingQuery]:
        """Land and upsert changes, tolerating duplicates, late data and any batch boundaries."""
        replica, dead_letters = map(
            streams.warehouse.open, (self.replica, self.rejects)
        )
        has_null_key = expr(" OR ".join(f"{name} IS NULL" for name in self.key))
        flagged_df = changes_df.withColumn(
            REJECTION_REASON_COLUMN, when(has_null_key, "null key")
        )
        upsert = partial(merge_winners, replica, order=nulls_first_key(*self.order))
        return [
            land_by_date(streams, changes_df, self.name, self.dated_by),
            streams.start(
                flagged_df,
                self.replica.name,
                make_dead_letter_sink(upsert, dead_letters, REJECTION_REASON_COLUMN),
            ),
        ]


def source_feed(name: str, key_columns: Sequence[str], order: Sequence[str]) -> Feed:
    """Create a feed for a declared source table, with landed data partitioned by arrival date."""
    return Feed(name, SOURCES[name].ddl, key_columns, order, SOURCES[name].arrival)


SERVICE_FEEDS = (
    source_feed(
        "portal_objects",
        ["bucket", "object_key"],
        ["exported_at", "id", "last_modified_date", "e_tag", "size_bytes"],
    ),
    source_feed("workflow_states", ["run_record_id"], ["state_time", "state_id"]),
    source_feed("sequencing_runs", ["instrument_run_id"], ["landed_at", "sequence_id"]),
)
