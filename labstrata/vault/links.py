"""Data Vault links, with one row for each distinct pair of business keys ever observed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, trim

from labstrata.functions.hashing import hash_key
from labstrata.operators.rows import explode_structs, union_all, unpivot_ids
from labstrata.plans.load import Load
from labstrata.plans.model import INSERT_NEW, MERGE, incremental
from labstrata.staging.sheet_ids import logged_runs, sheet_ids
from labstrata.vault.hubs import ENTITIES
from labstrata.vault.metadata_service import (
    IS_EXTERNAL,
    get_library_entities,
    get_linked_ids,
)
from labstrata.vault.shapes import LAB_SOURCE, WORKFLOW_SYSTEMS_SOURCE, link

LIBRARY_ENTITY_LINKS = link(
    "link_library_entities",
    ["entity", "library_id", "entity_id"],
    ["link_hk", "library_hk", "entity_hk"],
    split_by="entity",
)
PROJECT_OWNER_LINK = link(
    "link_project_owner",
    ["project_id", "owner_id"],
    ["project_owner_hk", "project_hk", "owner_hk"],
)
INTERNAL_EXTERNAL_LINKS = link(
    "link_internal_external",
    ["entity", "internal_id", "external_id"],
    ["link_hk", "internal_hk", "external_hk"],
    split_by="entity",
)
LIBRARY_SEQUENCING_RUN_LINK = link(
    "link_library_sequencing_run",
    ["library_id", "sequencing_run_id"],
    ["library_sequencing_run_hk", "library_hk", "sequencing_run_hk"],
)
LIBRARY_WORKFLOW_RUN_LINK = link(
    "link_library_workflow_run",
    ["library_id", "portal_run_id"],
    ["library_workflow_run_hk", "library_hk", "workflow_run_hk"],
)


def build_link_rows(
    load: Load, pairs: DataFrame, link_key_col: str, source: str, **hub_keys: str
) -> DataFrame:
    """Deduplicate business key pairs and add hash keys and audit columns.

    ``hub_keys`` maps each hub's hash key column to its business key column. Order matters: the hub
    hash keys are hashed in that order to produce ``link_key_col``.
    """
    keyed = pairs.distinct().withColumns(
        {name: hash_key(key) for name, key in hub_keys.items()}
    )
    return load.stamp(keyed.withColumn(link_key_col, hash_key(*hub_keys)), source)


@incremental(
    LIBRARY_ENTITY_LINKS,
    INSERT_NEW,
    [sheet_ids, "library_changes", "metadata_records"],
    news_only=True,
)
def library_entity_links(
    load: Load, sheets: DataFrame, changes: DataFrame, records: DataFrame
) -> DataFrame:
    """Link libraries to their samples, subjects, projects, owners and experiments."""
    library_entities = get_library_entities(changes, records).drop("cdc_timestamp")
    service_pairs = library_entities.withColumn(
        "entity_id", expr(f"if({IS_EXTERNAL}, trim(entity_id), entity_id)")
    )
    sheet_pairs = unpivot_ids(sheets.filter("library_id <> ''"), ENTITIES, "library_id")
    pairs = union_all([sheet_pairs, service_pairs])
    return build_link_rows(
        load,
        pairs,
        "link_hk",
        LAB_SOURCE,
        entity_hk="entity_id",
        library_hk="library_id",
    )


@incremental(
    PROJECT_OWNER_LINK, INSERT_NEW, [sheet_ids, "metadata_records"], news_only=True
)
def project_owner_link(load: Load, sheets: DataFrame, records: DataFrame) -> DataFrame:
    """Link projects to all their current and former owners and contacts."""
    sheet_pairs = sheets.selectExpr(
        "project_name AS project_id", "project_owner AS owner_id"
    )
    pairs = (
        union_all(
            [sheet_pairs, get_linked_ids(records, "project", "project_id", "owner_id")]
        )
        .filter("project_id <> '' AND owner_id <> ''")
        .selectExpr("trim(project_id) AS project_id", "trim(owner_id) AS owner_id")
    )
    return build_link_rows(
        load,
        pairs,
        "project_owner_hk",
        LAB_SOURCE,
        owner_hk="owner_id",
        project_hk="project_id",
    )


@incremental(
    INTERNAL_EXTERNAL_LINKS, INSERT_NEW, [sheet_ids, "metadata_records"], news_only=True
)
def internal_external_links(
    load: Load, sheets: DataFrame, records: DataFrame
) -> DataFrame:
    """Link internal subject and sample IDs to collaborators' external IDs."""
    unpivot_expr = """stack(2,
        'subject', subject_id, external_subject_id, 'sample', sample_id, external_sample_id
    ) AS (entity, internal_id, external_id)"""
    subjects = get_linked_ids(records, "subject", "external_id", "internal_id")
    source_pairs = [
        sheets.selectExpr(unpivot_expr),
        subjects.withColumn("entity", lit("subject")),
        records.filter("model = 'sample'").selectExpr(
            "model AS entity",
            "business_id AS internal_id",
            "external_sample_id AS external_id",
        ),
    ]
    pairs = (
        union_all(source_pairs)
        .filter("internal_id <> '' AND external_id <> ''")
        .withColumn("external_id", trim("external_id"))
    )
    return build_link_rows(
        load,
        pairs,
        "link_hk",
        LAB_SOURCE,
        external_hk="external_id",
        internal_hk="internal_id",
    )


@incremental(
    LIBRARY_SEQUENCING_RUN_LINK,
    INSERT_NEW,
    [logged_runs, "sequencing_runs"],
    news_only=True,
)
def library_sequencing_run_link(
    load: Load, logged: DataFrame, runs: DataFrame
) -> DataFrame:
    """Link libraries to their sequencing runs."""
    service_pairs = explode_structs(runs, "libraries", "instrument_run_id").selectExpr(
        "library_id", "instrument_run_id AS sequencing_run_id"
    )
    pairs = union_all([logged, service_pairs]).filter(
        "library_id <> '' AND sequencing_run_id <> ''"
    )
    hub_keys = {"sequencing_run_hk": "sequencing_run_id", "library_hk": "library_id"}
    return build_link_rows(
        load, pairs, "library_sequencing_run_hk", LAB_SOURCE, **hub_keys
    )


@incremental(LIBRARY_WORKFLOW_RUN_LINK, MERGE, ["workflow_runs"])
def library_workflow_run_link(load: Load, runs: DataFrame) -> DataFrame:
    """Link libraries to the workflow runs that analysed them, using a watermark on link time."""
    associations = (
        explode_structs(runs, "libraries", "portal_run_id", "origin", "started_at")
        .filter("library_id IS NOT NULL")
        .withColumn(
            "linked_at", expr("if(origin = 'portal', started_at, association_date)")
        )
    )
    pairs = load.due(associations, "linked_at").select("library_id", "portal_run_id")
    hub_keys = {"workflow_run_hk": "portal_run_id", "library_hk": "library_id"}
    return build_link_rows(
        load, pairs, "library_workflow_run_hk", WORKFLOW_SYSTEMS_SOURCE, **hub_keys
    )
