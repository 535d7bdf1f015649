"""Reconcile workflow states from the event bus against the workflow manager's replica."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, struct

from labstrata.functions.json_fields import (
    allow_duplicate_keys,
    parse_object,
    get_string_field,
)
from labstrata.operators.rows import union_all
from labstrata.streaming.routes import WORKFLOW_STATES

RECONCILIATION_STATUS_SQL = """CASE
    WHEN replica_count = 0 THEN 'bus_only'
    WHEN bus_count = 0 THEN 'replica_only'
    WHEN bus_count = replica_count THEN 'equal'
    ELSE 'counts_differ'
END"""


def reconcile_states(
    events_df: DataFrame, runs_df: DataFrame, states_df: DataFrame
) -> DataFrame:
    """Compare bus and replica counts per run and status, ignoring case and duplicate events."""
    allow_duplicate_keys(events_df.sparkSession)
    fields = struct(
        get_string_field("document", "$.portalRunId").alias("portal_run_id"),
        get_string_field("document", "$.status").alias("status"),
        expr("1 AS on_bus"),
    )
    # Unpack with a generator so the null filter does not re-parse each document for every field.
    bus_states_df = (
        events_df.filter(WORKFLOW_STATES.condition)
        .select("event_id", parse_object("detail").alias("document"))
        .select("event_id", inline(array(fields)))
        .dropna()
        .distinct()
    )
    replica_counts_df = (
        states_df.groupBy("run_record_id", "status")
        .agg(expr("count(*) AS in_replica"))
        .join(runs_df.select("run_record_id", "portal_run_id"), "run_record_id")
    )
    return (
        union_all([bus_states_df, replica_counts_df])
        .groupBy("portal_run_id", expr("upper(status) AS status"))
        .agg(
            expr("count(on_bus) AS bus_count"),
            expr("coalesce(sum(in_replica), 0) AS replica_count"),
        )
        .withColumn("verdict", expr(RECONCILIATION_STATUS_SQL))
    )
