"""Exception-report marts for investigating missing or misplaced libraries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from labstrata.functions import identifiers as ids
from labstrata.marts.lims import DESCRIPTION_DDL, ID_COLUMNS
from labstrata.operators.joins import prefilter_by_keys
from labstrata.operators.ranking import last_per_key, nulls_first_key
from labstrata.operators.rows import explode_structs, union_all
from labstrata.plans.model import full_refresh
from labstrata.staging.tracking import TRACKING_ROW_COLUMNS, tracked_rows
from labstrata.vault.hubs import library_hub
from labstrata.vault.metadata_service import CHANGE_ORDER, current_libraries
from labstrata.warehouse import Layer, Table

ALIAS_NOTES = Table(
    "mart_library_aliases",
    Layer.MART,
    """alias_library_id string, library_id string, run string, sheet_name string, comments string,
    load_datetime timestamp_ntz, record_source string""",
    key=("alias_library_id",),
)
DO_NOT_SEQUENCE = Table(
    "mart_do_not_sequence",
    Layer.MART,
    f"""library_id string, alias_library_id string, sheet_name string, run string, comments string,
    {DESCRIPTION_DDL}, load_datetime timestamp_ntz""",
    key=("library_id", "alias_library_id"),
    nullable_key=True,
)
LIBRARY_SERVICES = Table(
    "mart_library_services",
    Layer.MART,
    """library_id string, metadata_manager smallint, workflow_manager smallint,
    sequence_run_manager smallint""",
    key=("library_id",),
)


def _get_latest_rows(history: DataFrame) -> DataFrame:
    """Return the latest staged workbook row for each library, breaking ties by column values."""
    return last_per_key(
        history, ["library_id"], nulls_first_key("load_datetime", *TRACKING_ROW_COLUMNS)
    )


@full_refresh(ALIAS_NOTES, [tracked_rows])
def alias_notes(history: DataFrame) -> DataFrame:
    """Top-up and rerun libraries with their base library and the lab's latest notes."""
    return (
        _get_latest_rows(history.filter(ids.is_library_alias("library_id")))
        .withColumnRenamed("library_id", "alias_library_id")
        .withColumn("library_id", ids.library_id("alias_library_id"))
    )


@full_refresh(DO_NOT_SEQUENCE, [tracked_rows])
def do_not_sequence(history: DataFrame) -> DataFrame:
    """Libraries whose latest workbook row is marked do-not-sequence, with aliases resolved.

    Rows without a library id count as one library.
    """
    alias_id = when(ids.is_library_alias("library_id"), col("library_id"))
    is_flagged = "run RLIKE '(?i)dns' OR comments RLIKE '(?i)dns'"
    flagged_history = prefilter_by_keys(
        history, history.filter(is_flagged), ["library_id"]
    )
    return (
        _get_latest_rows(flagged_history)
        .filter(is_flagged)
        .withColumn("alias_library_id", alias_id)
        .withColumn(
            "library_id", coalesce(ids.library_id("alias_library_id"), "library_id")
        )
        .withColumnsRenamed(ID_COLUMNS)
    )


@full_refresh(
    LIBRARY_SERVICES,
    [library_hub, "library_changes", "workflow_runs", "sequencing_runs"],
)
def library_services(
    hub: DataFrame,
    changes: DataFrame,
    workflow_runs: DataFrame,
    sequencing_runs: DataFrame,
) -> DataFrame:
    """Which of the three services knows each library in the hub."""
    sources = {
        "hub": hub,
        "metadata_manager": current_libraries(
            changes.select("record_id", "library_id", *CHANGE_ORDER)
        ),
        "workflow_manager": explode_structs(
            workflow_runs.filter("origin = 'manager'"), "libraries"
        ),
        "sequence_run_manager": explode_structs(sequencing_runs, "libraries"),
    }
    presence_df = union_all(
        df.selectExpr("library_id", f"1S AS {name}") for name, df in sources.items()
    )
    flags = (expr(f"coalesce(max({name}), 0S) AS {name}") for name in sources)
    return presence_df.groupBy("library_id").agg(*flags).filter("hub = 1")
