"""Data Vault hubs, with one row per distinct business key seen in any source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from labstrata.functions.hashing import hash_key
from labstrata.operators.rows import union_all, unpivot_ids
from labstrata.plans.load import Load
from labstrata.plans.model import INSERT_NEW, incremental, make_partial_merge
from labstrata.staging.lists import curated_lists
from labstrata.staging.sheet_ids import logged_runs, sheet_ids
from labstrata.staging.tracking import TRACKING_ID_COLUMNS
from labstrata.vault.metadata_service import extract_entity_ids
from labstrata.vault.shapes import (
    LAB_SOURCE,
    OBJECT_STORE_SOURCE,
    WORKFLOW_SYSTEMS_SOURCE,
    hub,
)

# The seven entity types linked to a library, named after their ID columns in the sheets.
ENTITIES = tuple(name for name in TRACKING_ID_COLUMNS if name != "library_id")
OBJECT_BUSINESS_KEY = ("bucket", "object_key")

LIBRARY_HUB = hub("hub_library", ["library_hk", "library_id"], ["library_id"])
ENTITY_HUBS = hub(
    "hub_lab_entities",
    ["entity", "entity_id", "entity_hk"],
    ["entity", "entity_id"],
    split_by="entity",
)
SEQUENCING_RUN_HUB = hub(
    "hub_sequencing_run",
    ["sequencing_run_hk", "sequencing_run_id"],
    ["sequencing_run_id"],
)
WORKFLOW_RUN_HUB = hub(
    "hub_workflow_run", ["workflow_run_hk", "portal_run_id"], ["portal_run_id"]
)
OBJECT_HUB = hub(
    "hub_object", ["s3object_hk", *OBJECT_BUSINESS_KEY], OBJECT_BUSINESS_KEY
)

REFRESH_LAST_SEEN = make_partial_merge("last_seen_datetime")


def build_hub_rows(
    load: Load, key_dfs: list[DataFrame], hash_key_column: str, record_source: str
) -> DataFrame:
    """Deduplicate the business keys in ``key_dfs`` and add the hash key and load metadata."""
    distinct_df = union_all(key_dfs).distinct()
    business_key = [name for name in distinct_df.columns if name != "entity"]
    return load.stamp(distinct_df, record_source).withColumns(
        {
            hash_key_column: hash_key(*business_key),
            "last_seen_datetime": col("load_datetime"),
        }
    )


@incremental(LIBRARY_HUB, INSERT_NEW, [sheet_ids, "library_changes"], news_only=True)
def library_hub(load: Load, *sources: DataFrame) -> DataFrame:
    """Load library IDs from both sheets and the metadata service."""
    key_dfs = [
        source.select("library_id").filter("library_id <> ''") for source in sources
    ]
    return build_hub_rows(load, key_dfs, "library_hk", LAB_SOURCE)


@incremental(ENTITY_HUBS, INSERT_NEW, [sheet_ids, "metadata_records"], news_only=True)
def entity_hubs(load: Load, sheets: DataFrame, records: DataFrame) -> DataFrame:
    """Load the seven sample, subject, project, owner and experiment hubs in one pass."""
    key_dfs = [unpivot_ids(sheets, ENTITIES), extract_entity_ids(records)]
    return build_hub_rows(load, key_dfs, "entity_hk", LAB_SOURCE)


@incremental(
    SEQUENCING_RUN_HUB, INSERT_NEW, [logged_runs, "sequencing_runs"], news_only=True
)
def sequencing_run_hub(load: Load, logged: DataFrame, runs: DataFrame) -> DataFrame:
    """Load sequencing run IDs from the sequencing log and run service, regardless of status."""
    service_df = runs.selectExpr("instrument_run_id AS sequencing_run_id")
    key_dfs = [
        logged.select("sequencing_run_id")
        .union(service_df)
        .filter("sequencing_run_id <> ''")
    ]
    return build_hub_rows(load, key_dfs, "sequencing_run_hk", LAB_SOURCE)


@incremental(
    WORKFLOW_RUN_HUB,
    REFRESH_LAST_SEEN,
    ["workflow_runs", "workflow_states", curated_lists],
)
def workflow_run_hub(
    load: Load, runs: DataFrame, states: DataFrame, lists: DataFrame
) -> DataFrame:
    """Load workflow run IDs and aliases, skipping runs with no activity since the previous load."""
    active_dfs = [runs]
    if load.mark:
        changed_df = (
            load.past_mark(states, "state_time").select("run_record_id").distinct()
        )
        active_dfs = [
            load.past_mark(runs.filter("origin = 'portal'"), "started_at"),
            runs.filter("origin = 'manager'").join(
                changed_df, "run_record_id", "left_semi"
            ),
        ]
    aliases_df = (
        lists.filter("list_name = 'run_alias'")
        .selectExpr("explode(array(left_id, right_id)) AS portal_run_id")
        .dropna()
    )
    key_dfs = [df.select("portal_run_id") for df in [*active_dfs, aliases_df]]
    return build_hub_rows(load, key_dfs, "workflow_run_hk", WORKFLOW_SYSTEMS_SOURCE)


@incremental(OBJECT_HUB, REFRESH_LAST_SEEN, ["object_events", "portal_objects"])
def object_hub(load: Load, events: DataFrame, listing: DataFrame) -> DataFrame:
    """Load bucket and object key pairs, skipping objects unchanged since the previous load."""
    key_dfs = [
        load.past_mark(events, "event_time").select(*OBJECT_BUSINESS_KEY),
        load.past_mark(listing, "last_modified_date").select(*OBJECT_BUSINESS_KEY),
    ]
    return build_hub_rows(load, key_dfs, "s3object_hk", OBJECT_STORE_SOURCE)
