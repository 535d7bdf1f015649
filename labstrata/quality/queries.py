"""Routine data quality audits for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from labstrata.operators.constraints import ForeignKey, profile_key, find_orphans
from labstrata.operators.rows import explode_structs, union_all
from labstrata.quality.lateness import count_missed_rows
from labstrata.quality.reconciliation import reconcile_states
from labstrata.sources.tables import Sources

PRIMARY_KEYS = {
    "object_events": ["s3_object_id"],
    "portal_objects": ["bucket", "object_key", "exported_at"],
    "usage_report": ["usage_id", "billing_date"],
    "workflow_runs": ["portal_run_id"],
    "sequencing_runs": ["instrument_run_id"],
    "library_changes": ["history_id"],
    "tracking_sheet": ["library_id", "exported_at"],
}
EVENT_TIME_COLUMNS = {"object_events": "event_time", "workflow_states": "state_time"}


def _with_table_name(name: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(f"'{name}' AS table_name", "*")


def primary_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report null and duplicate keys in each source table that should have a primary key."""
    read = Sources(spark, source_dir).read
    return union_all(
        _with_table_name(name, profile_key(read(name), key))
        for name, key in PRIMARY_KEYS.items()
    )


def foreign_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orphaned foreign keys in the service tables."""
    read = Sources(spark, source_dir).read
    runs_df, changes_df, records_df = map(
        read, ("workflow_runs", "library_changes", "metadata_records")
    )
    states_df = read("workflow_states")
    workflow_libs_df = explode_structs(runs_df, "libraries")
    sequencing_libs_df = explode_structs(read("sequencing_runs"), "libraries")
    external_id_col = "external_sample_id"
    return find_orphans(
        [
            ForeignKey(
                "state_run", states_df, "run_record_id", runs_df, "run_record_id"
            ),
            ForeignKey(
                "library_sample",
                changes_df,
                "sample_record_id",
                records_df,
                "record_id",
            ),
            ForeignKey(
                "workflow_library",
                workflow_libs_df,
                "library_id",
                changes_df,
                "library_id",
            ),
            ForeignKey(
                "sequencing_library",
                sequencing_libs_df,
                "library_id",
                changes_df,
                "library_id",
            ),
            ForeignKey(
                "trimmed_external_sample",
                records_df,
                f"trim({external_id_col})",
                records_df,
                external_id_col,
            ),
        ]
    )


def late_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the file events and workflow states missed by the daily loads, per day."""
    read = Sources(spark, source_dir).read
    return union_all(
        _with_table_name(name, count_missed_rows(read(name), time_col))
        for name, time_col in EVENT_TIME_COLUMNS.items()
    )


def event_replica_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report workflow states missing from the event bus or the workflow manager's replica."""
    read = Sources(spark, source_dir).read
    return reconcile_states(
        read("bus_events"), read("workflow_runs"), read("workflow_states")
    )
