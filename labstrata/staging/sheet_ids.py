"""IDs from all manually maintained sheets, used to load hubs and links.

Labs that still have the legacy portal's copies of the two sheets supply those as optional sources.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from labstrata.operators.rows import union_all
from labstrata.plans.model import view
from labstrata.sources.schemas import string_columns_ddl
from labstrata.staging.lims import logged_ids
from labstrata.staging.tracking import TRACKING_ID_COLUMNS, tracked_ids
from labstrata.warehouse import Layer, Table

SHEET_IDS = Table("sheet_ids", Layer.STAGING, string_columns_ddl(TRACKING_ID_COLUMNS))
LOGGED_RUNS = Table(
    "logged_runs", Layer.STAGING, "library_id string, sequencing_run_id string"
)


def _filter_available_sheets(sheets: Iterable[DataFrame | None]) -> list[DataFrame]:
    return [sheet_df for sheet_df in sheets if sheet_df is not None]


@view(SHEET_IDS, [tracked_ids, logged_ids, "portal_lab_metadata", "portal_lims_rows"])
def sheet_ids(*sheets: DataFrame | None) -> DataFrame:
    """Union the ID columns of all available sheets. The sequencing logs have no experiment ID."""
    return union_all(
        sheet_df.selectExpr(
            *(name for name in TRACKING_ID_COLUMNS if name in sheet_df.columns)
        )
        for sheet_df in _filter_available_sheets(sheets)
    )


@view(LOGGED_RUNS, [logged_ids, "portal_lims_rows"])
def logged_runs(*logs: DataFrame | None) -> DataFrame:
    """Return the library ID and sequencing run ID of every row in the sequencing logs."""
    id_exprs = ("library_id", "illumina_id AS sequencing_run_id")
    return union_all(
        log_df.selectExpr(*id_exprs) for log_df in _filter_available_sheets(logs)
    )
