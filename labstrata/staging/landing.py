"""The untyped landing tables that feed the staging layer.

A build reads each table from the warehouse if an ingestion job has loaded it from CSV. Otherwise
these views apply the same cleaning to the raw exports in the source folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from labstrata.operators.cleaning import (
    SHEET_PLACEHOLDERS,
    any_populated,
    remove_line_breaks,
    strip_cells,
)
from labstrata.plans.model import view
from labstrata.sources.schemas import LIMS_COLUMNS, TRACKING_COLUMNS, USAGE_COLUMNS
from labstrata.sources.sheets import LANDED_LIMS, LANDED_TRACKING, LIMS_TAB
from labstrata.sources.usage import LANDED_USAGE


@view(LANDED_TRACKING, ["tracking_sheet"])
def tracking_exports(sheet: DataFrame) -> DataFrame:
    """Trim whitespace and clear placeholder values in the tracking workbook exports."""
    return strip_cells(sheet, ["sheet_name", *TRACKING_COLUMNS], SHEET_PLACEHOLDERS)


@view(LANDED_LIMS, ["lims_sheet"])
def lims_exports(sheet: DataFrame) -> DataFrame:
    """Trim whitespace and clear placeholder values in the sequencing log exports."""
    cleaned_df = strip_cells(sheet, LIMS_COLUMNS, SHEET_PLACEHOLDERS)
    return cleaned_df.withColumn("sheet_name", lit(LIMS_TAB))


@view(LANDED_USAGE, ["usage_report"])
def usage_deliveries(report: DataFrame) -> DataFrame:
    """Trim whitespace and normalize empty values in the usage reports."""
    return strip_cells(report, USAGE_COLUMNS)


def clean_sheet_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where all ``columns`` are blank and remove line breaks from those columns."""
    return remove_line_breaks(df.filter(any_populated(columns)), columns)
