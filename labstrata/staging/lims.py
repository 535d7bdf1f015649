"""Incremental staging of the sequencing log, using a high-water mark on the run date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from labstrata.functions.parsing import parse_unsigned_int, parse_iso_date
from labstrata.operators.cleaning import remove_line_breaks
from labstrata.operators.snapshots import (
    filter_after_watermark,
    filter_new_snapshot_rows,
)
from labstrata.plans.load import Load
from labstrata.plans.model import APPEND, incremental, full_refresh, view
from labstrata.session import materialize
from labstrata.sources.schemas import LIMS_COLUMNS, string_columns_ddl
from labstrata.staging.landing import clean_sheet_rows, lims_exports
from labstrata.warehouse import Layer, Table

LIMS_SOURCE = "Google_LIMS"

# The log records only the run date, so the load timestamp is a fixed time on that date.
LOGGED_AT_SQL = "CAST(run_date AS timestamp_ntz) + INTERVAL 11 HOURS"

LIMS_HISTORY = Table(
    "stage_lims_rows",
    Layer.STAGING,
    f"""{string_columns_ddl(LIMS_COLUMNS, run="int", run_date="date")},
    sheet_name string, load_datetime timestamp_ntz, record_source string""",
)
LOGGED_IDS = Table(
    "logged_ids",
    Layer.STAGING,
    """illumina_id string, library_id string, sample_id string, external_sample_id string,
    subject_id string, external_subject_id string, project_name string, project_owner string,
    load_datetime timestamp_ntz, record_source string""",
)
LIMS_PROBLEMS = Table(
    "lims_row_problems",
    Layer.REPORTS,
    f"problem string, exported_at timestamp_ntz, {string_columns_ddl(LIMS_COLUMNS)}",
)


@incremental(LIMS_PROBLEMS, APPEND, [lims_exports])
def lims_problems(load: Load, exports: DataFrame) -> DataFrame:
    """Report rows rejected for lacking a valid run date and rows with an unparseable run number."""
    cleaned_df = clean_sheet_rows(
        filter_after_watermark(exports, "exported_at", load.greatest("exported_at")),
        LIMS_COLUMNS,
    )
    problem = when(isnull(parse_iso_date("run_date")), "no valid run_date").when(
        (col("run") != "") & isnull(parse_unsigned_int("run")), "unreadable run"
    )
    return cleaned_df.withColumn("problem", problem).filter("problem IS NOT NULL")


@incremental(LIMS_HISTORY, APPEND, [lims_exports], reports=[lims_problems])
def lims_history(load: Load, exports: DataFrame) -> DataFrame:
    """Stage log rows dated after all rows of earlier exports, ignoring backdated edits."""
    typed_df = (
        remove_line_breaks(exports, LIMS_COLUMNS)
        .withColumns(
            {"run_date": parse_iso_date("run_date"), "run": parse_unsigned_int("run")}
        )
        .withColumns(
            {"load_datetime": expr(LOGGED_AT_SQL), "record_source": lit(LIMS_SOURCE)}
        )
    )
    pending_df = filter_after_watermark(typed_df, "load_datetime", load.greatest())
    if load.stored is not None:
        # Materialize the few rows past the watermark because the next step reads them twice.
        pending_df = materialize(pending_df, "pending")
    return filter_new_snapshot_rows(pending_df, "exported_at", "load_datetime")


@full_refresh(LOGGED_IDS, [lims_history])
def _select_ids(history: DataFrame) -> DataFrame:
    return history


@view(LOGGED_IDS, [lims_history], shortcut=_select_ids)
def logged_ids(history: DataFrame) -> DataFrame:
    """Expose the history's IDs. If nothing is persisted, downstream models share this projection."""
    return history
