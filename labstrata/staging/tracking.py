"""Change history of the tracking workbook, derived from its full snapshots."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from labstrata.functions.times import instant
from labstrata.operators.cleaning import any_populated, remove_line_breaks
from labstrata.operators.rows import union_all
from labstrata.operators.snapshots import filter_after_watermark
from labstrata.plans.load import Load
from labstrata.plans.model import APPEND, incremental, full_refresh, view
from labstrata.sources.schemas import TRACKING_COLUMNS, string_columns_ddl
from labstrata.staging.landing import tracking_exports
from labstrata.warehouse import Layer, Table

TRACKING_SOURCE = "Library_Tracking_MetaData"
TRACKING_ROW_COLUMNS = ("sheet_name", *TRACKING_COLUMNS)
TRACKING_ID_COLUMNS = TRACKING_COLUMNS[: TRACKING_COLUMNS.index("project_owner") + 1]

TRACKING_HISTORY = Table(
    "stage_tracking_changes",
    Layer.STAGING,
    f"{string_columns_ddl(TRACKING_ROW_COLUMNS)}, load_datetime timestamp_ntz, record_source string",
)
TRACKED_ROWS = replace(TRACKING_HISTORY, name="tracked_rows")
TRACKED_IDS = Table(
    "tracked_ids",
    Layer.STAGING,
    f"{string_columns_ddl(TRACKING_ID_COLUMNS)}, load_datetime timestamp_ntz",
)


def _get_rows_first_seen_after(
    watermark: datetime | None, df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return distinct rows whose earliest export time (``load_datetime``) is after ``watermark``.

    Existing rows are included in the aggregation, which identifies new rows without a join.
    """
    df = df if existing_df is None else union_all([existing_df, df])
    first_seen_df = df.groupBy(*TRACKING_ROW_COLUMNS).agg(
        expr("min(load_datetime) AS load_datetime")
    )
    return filter_after_watermark(first_seen_df, "load_datetime", watermark).withColumn(
        "record_source", lit(TRACKING_SOURCE)
    )


def _clean_exports(exports: DataFrame) -> DataFrame:
    cleaned_df = remove_line_breaks(
        exports.filter(any_populated(TRACKING_COLUMNS)), TRACKING_ROW_COLUMNS
    )
    return cleaned_df.withColumnRenamed("exported_at", "load_datetime")


@incremental(TRACKING_HISTORY, APPEND, [tracking_exports])
def tracking_history(load: Load, exports: DataFrame) -> DataFrame:
    """Stage every version of each workbook row, timestamped by the export it first appeared in.

    The initial export is loaded in full, including duplicates. A backlog of exports is staged in
    one pass, with the same result as staging them sequentially.
    """
    watermark = load.greatest()
    pending_df = _clean_exports(
        filter_after_watermark(exports, "exported_at", watermark)
    )
    if watermark is not None:
        return _get_rows_first_seen_after(watermark, pending_df, load.stored)

    first_exported_at = exports.agg(F.min("exported_at")).collect()[0][0] or load.time
    initial_snapshot_df = pending_df.filter(
        col("load_datetime") == instant(first_exported_at)
    )
    changes_df = _get_rows_first_seen_after(first_exported_at, pending_df)
    return changes_df.unionByName(
        initial_snapshot_df.withColumn("record_source", lit(TRACKING_SOURCE))
    )


@full_refresh(TRACKED_ROWS, [tracking_exports])
def _get_distinct_export_rows(exports: DataFrame) -> DataFrame:
    return _get_rows_first_seen_after(None, _clean_exports(exports))


@view(TRACKED_ROWS, [tracking_history], shortcut=_get_distinct_export_rows)
def tracked_rows(history: DataFrame) -> DataFrame:
    """Expose workbook rows with their first export time, for models that ignore duplicates."""
    return history


@view(TRACKED_IDS, [tracking_exports])
def _get_export_ids(exports: DataFrame) -> DataFrame:
    ids_df = remove_line_breaks(exports, TRACKING_ID_COLUMNS)
    return ids_df.withColumnRenamed("exported_at", "load_datetime")


@view(TRACKED_IDS, [tracking_history], shortcut=_get_export_ids)
def tracked_ids(history: DataFrame) -> DataFrame:
    """Expose the history's IDs, for models that need only ID combinations and first-seen times."""
    return history
