"""Satellites sourced from the legacy portal's copies of the tracking workbook and sequencing log.

The portal tables contain only current rows and bypass staging. These satellites are loaded only
if those tables exist in the source directory.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from labstrata.functions.hashing import hash_key
from labstrata.operators.cleaning import clean_whitespace
from labstrata.operators.ranking import first_per_key, nulls_last_key
from labstrata.operators.snapshots import filter_after_watermark
from labstrata.plans.load import Load
from labstrata.plans.model import APPEND, INSERT_NEW, incremental
from labstrata.staging.lims import LOGGED_AT_SQL
from labstrata.vault import libraries
from labstrata.vault.libraries import (
    LIMS_ATTRIBUTES,
    RUN_DETAIL_COLUMNS,
    TRACKING_ATTRIBUTES,
)

PORTAL_ATTRIBUTES = replace(
    libraries.TRACKING_SATELLITE,
    name="sat_library_portal",
    key=("library_hk", "hash_diff"),
)
PORTAL_DAILY = replace(libraries.DAILY_SATELLITE, name="sat_library_portal_daily")
PORTAL_RUN_DETAILS = replace(
    libraries.RUN_DAILY_SATELLITE,
    name="sat_library_run_portal",
    key=("library_sequencing_run_hk", "hash_diff"),
)


def _to_staging_schema(log: DataFrame) -> DataFrame:
    """Convert portal log rows that have a run date and library ID to the staging schema."""
    string_columns = [
        "library_id",
        *LIMS_ATTRIBUTES,
        *(name for name in RUN_DETAIL_COLUMNS if name != "run"),
    ]
    valid_df = clean_whitespace(
        log.filter("run_date IS NOT NULL"), string_columns
    ).filter("library_id <> ''")
    return valid_df.withColumns(
        {
            "load_datetime": expr(LOGGED_AT_SQL),
            "record_source": lit("data_portal_limsrow"),
        }
    )


@incremental(PORTAL_ATTRIBUTES, INSERT_NEW, ["portal_lab_metadata"])
def portal_attributes(load: Load, metadata: DataFrame) -> DataFrame:
    """Load each new combination of library attributes from the legacy portal."""
    valid_df = clean_whitespace(metadata, ["library_id", *TRACKING_ATTRIBUTES]).filter(
        "library_id <> ''"
    )
    hashed_df = valid_df.withColumns(
        {
            "library_hk": hash_key("library_id"),
            "hash_diff": hash_key(*TRACKING_ATTRIBUTES),
        }
    )
    deduplicated_df = first_per_key(
        hashed_df, PORTAL_ATTRIBUTES.key, nulls_last_key(*TRACKING_ATTRIBUTES)
    )
    return load.stamp(deduplicated_df, "data_portal_labmetadata")


@incremental(PORTAL_DAILY, APPEND, ["portal_lims_rows"])
def portal_daily_attributes(load: Load, log: DataFrame) -> DataFrame:
    """Load library attributes for each sequencing date from the legacy portal log."""
    return libraries.daily_attributes.rows(load, _to_staging_schema(log))


@incremental(PORTAL_RUN_DETAILS, APPEND, ["portal_lims_rows"])
def portal_run_details(load: Load, log: DataFrame) -> DataFrame:
    """Load distinct run details from the legacy portal log, allowing multiple rows per day."""
    pending_df = filter_after_watermark(
        _to_staging_schema(log), "load_datetime", load.greatest()
    ).filter("illumina_id <> ''")
    hashed_df = libraries.with_run_link_key(pending_df)
    hashed_df = hashed_df.withColumn(
        "hash_diff", hash_key("run_date", *RUN_DETAIL_COLUMNS)
    )
    return first_per_key(
        hashed_df, PORTAL_RUN_DETAILS.key, nulls_last_key(*RUN_DETAIL_COLUMNS)
    )
