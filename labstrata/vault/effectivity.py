"""Effectivity satellites that track each library's project, sample, subject and owner over time.

Links record that a relationship has existed; these timelines record which one is current. Each
timestamped observation of a key pair (``evidence``) is effective until the next observation for
the same library and entity type.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from labstrata.functions.hashing import fingerprint, hash_key, link_key
from labstrata.operators.joins import lookup
from labstrata.operators.rows import union_all, unpivot_ids
from labstrata.operators.timeline import compute_timeline_upserts
from labstrata.plans.load import Load
from labstrata.plans.model import MERGE, incremental, view
from labstrata.session import COMPRESSION_OPTIONS, materialize
from labstrata.sources.schemas import string_columns_ddl
from labstrata.staging.lims import logged_ids
from labstrata.staging.tracking import tracked_ids, tracked_rows
from labstrata.vault.hubs import ENTITIES
from labstrata.vault.metadata_service import IS_EXTERNAL, get_library_entities
from labstrata.vault.shapes import LAB_SOURCE
from labstrata.warehouse import Layer, Table

SERVICE_SOURCE = "metadata_manager_historicallibrary"
SPECIMEN_ENTITIES = ("sample_id", "external_sample_id", "external_subject_id")
SHEET_ONLY_ENTITIES = ("subject_id", "project_owner")
PAIR_COLUMNS = ("entity", "library_id", "entity_id")

SHEET_SOURCES = [tracked_rows, logged_ids]
ALL_SOURCES = [*SHEET_SOURCES, "library_changes", "metadata_records"]


def _define_timeline_table(
    name: str,
    pair_columns: Sequence[str],
    link_column: str,
    split_by: str | None = None,
) -> Table:
    ddl = f"""{string_columns_ddl(pair_columns)}, effective_from timestamp_ntz, record_source string,
        effective_to timestamp_ntz, is_current smallint, {link_column} string, hash_diff string,
        load_datetime timestamp_ntz"""
    key_columns = (*pair_columns, "effective_from", "record_source")
    return Table(name, Layer.VAULT, ddl, key_columns, split_by=split_by)


PROJECT_TIMELINE = _define_timeline_table(
    "effectivity_project", ["library_id", "project_id"], "library_project_hk"
)
EXPERIMENT_TIMELINE = replace(
    _define_timeline_table(
        "effectivity_experiment",
        ["library_id", "experiment_id"],
        "library_experiment_hk",
    ),
    key=("library_id", "experiment_id"),
)
SPECIMEN_TIMELINES = _define_timeline_table(
    "effectivity_specimen", PAIR_COLUMNS, "link_hk", "entity"
)
SUBJECT_OWNER_TIMELINES = _define_timeline_table(
    "effectivity_subject_owner", PAIR_COLUMNS, "link_hk", "entity"
)
CURRENT_IDS = Table(
    "current_ids",
    Layer.VAULT,
    string_columns_ddl(["library_id", *ENTITIES]),
    key=("library_id",),
)


def _get_sheet_observations(entities: Sequence[str], *sheets: DataFrame) -> DataFrame:
    base_columns = ("library_id", "load_datetime", "record_source")
    df = union_all(
        sheet.filter("library_id <> ''").select(*base_columns, *entities)
        for sheet in sheets
    )
    return unpivot_ids(df, entities, *base_columns).withColumnRenamed(
        "load_datetime", "effective_from"
    )


def _get_service_observations(
    changes_df: DataFrame,
    records_df: DataFrame,
    every_change: bool,
    entities: Sequence[str] = ENTITIES,
) -> DataFrame:
    """Return metadata service observations, excluding external IDs with surrounding spaces."""
    return (
        get_library_entities(changes_df, records_df, every_change, entities)
        .filter(f"NOT {IS_EXTERNAL} OR entity_id = trim(entity_id)")
        .withColumnRenamed("cdc_timestamp", "effective_from")
        .withColumn("record_source", lit(SERVICE_SOURCE))
    )


def _get_observations(
    entities: Sequence[str], tracking: DataFrame, lims: DataFrame, *service: DataFrame
) -> DataFrame:
    service_df = _get_service_observations(
        *service, every_change=True, entities=entities
    )
    return union_all([_get_sheet_observations(entities, tracking, lims), service_df])


def _get_experiment_observations(tracking: DataFrame) -> DataFrame:
    """Return library-experiment pairs, effective from when each experiment was first seen."""
    experiments_df = tracking.filter("experiment_id <> ''").withColumnRenamed(
        "experiment_id", "entity_id"
    )
    first_seen_df = experiments_df.groupBy("entity_id").agg(
        expr("min(load_datetime) AS effective_from")
    )
    pairs_df = experiments_df.filter("library_id <> ''").selectExpr(
        "'experiment_id' AS entity",
        "library_id",
        "entity_id",
        f"'{LAB_SOURCE}' AS record_source",
    )
    return lookup(pairs_df.distinct(), first_seen_df, ["entity_id"])


def _compute_effectivity_upserts(
    load: Load,
    evidence: DataFrame,
    id_column: str = "entity_id",
    link_column: str = "link_hk",
) -> DataFrame:
    """Return new timeline rows and existing rows that new observations end-date.

    New observations are detected by comparing with stored keys rather than by recency, because the
    sequencing log uses the run date, which often precedes the last load. Hashes can be derived from
    the observations, so they are added last to reduce shuffle size.
    """
    driving_keys = [
        name for name in ("entity", "library_id") if name in evidence.columns
    ]
    evidence = evidence.withColumnRenamed("entity_id", id_column).distinct()
    if load.stored is None:
        existing_df = None
        new_df = materialize(evidence, "evidence", **COMPRESSION_OPTIONS)
    else:
        existing_df = load.stored.drop(link_column, "hash_diff")
        new_df = load.unstored(evidence, load.target.table.key)
    upserts_df = compute_timeline_upserts(
        existing_df, load.stamp(new_df), driving_keys, ["record_source", id_column]
    )
    return upserts_df.withColumns(
        {
            link_column: link_key(id_column, "library_id"),
            "hash_diff": fingerprint(
                "record_source", "library_id", id_column, "effective_from"
            ),
        }
    )


@incremental(PROJECT_TIMELINE, MERGE, ALL_SOURCES, news_only=True)
def project_timeline(load: Load, *sources: DataFrame) -> DataFrame:
    """Load each library's project history from both sheets and the metadata service."""
    evidence = _get_observations(["project_name"], *sources).drop("entity")
    return _compute_effectivity_upserts(
        load, evidence, "project_id", "library_project_hk"
    )


@incremental(SPECIMEN_TIMELINES, MERGE, ALL_SOURCES, news_only=True)
def specimen_timelines(load: Load, *sources: DataFrame) -> DataFrame:
    """Load each library's sample, external sample and external subject history."""
    return _compute_effectivity_upserts(
        load, _get_observations(SPECIMEN_ENTITIES, *sources)
    )


@incremental(SUBJECT_OWNER_TIMELINES, MERGE, SHEET_SOURCES, news_only=True)
def subject_owner_timelines(load: Load, *sheets: DataFrame) -> DataFrame:
    """Load each library's internal subject and owner history, which only the sheets provide."""
    return _compute_effectivity_upserts(
        load, _get_sheet_observations(SHEET_ONLY_ENTITIES, *sheets)
    )


@incremental(EXPERIMENT_TIMELINE, MERGE, [tracked_ids])
def experiment_timeline(load: Load, tracking: DataFrame) -> DataFrame:
    """Load each library's experiment history, ordered by when each experiment was first seen."""
    evidence = _get_experiment_observations(tracking).drop("entity")
    upserts_df = _compute_effectivity_upserts(
        load, evidence, "experiment_id", "library_experiment_hk"
    )
    return upserts_df.withColumn("hash_diff", hash_key("library_id", "experiment_id"))


def _pivot_entity_ids(evidence: DataFrame) -> DataFrame:
    """Copy each ``entity_id`` to a column named for its entity type, matching the sheet schema."""
    id_exprs = (
        f"if(entity = '{name}', entity_id, NULL) AS {name}" for name in ENTITIES
    )
    return evidence.selectExpr("*", *id_exprs)


def _get_latest_ids(observations_df: DataFrame) -> DataFrame:
    """Return each library's latest non-empty ID per entity type, using the timeline sort order."""
    latest_id_sql = "max_by({0}, struct(effective_from, record_source, {0})) FILTER (WHERE {0} <> '')"
    by_library = observations_df.filter("library_id <> ''").groupBy("library_id")
    return by_library.agg(
        *(expr(latest_id_sql.format(name)).alias(name) for name in ENTITIES)
    )


@view(CURRENT_IDS, ALL_SOURCES)
def _get_latest_ids_from_sources(
    tracking: DataFrame, lims: DataFrame, *service: DataFrame
) -> DataFrame:
    id_columns = [name for name in ENTITIES if name != "experiment_id"]
    sheet_dfs = (
        sheet.selectExpr(
            "library_id",
            "load_datetime AS effective_from",
            "record_source",
            *id_columns,
        )
        for sheet in (tracking, lims)
    )
    service_df = _get_service_observations(*service, every_change=False)
    unpivoted_df = union_all([service_df, _get_experiment_observations(tracking)])
    return _get_latest_ids(union_all([*sheet_dfs, _pivot_entity_ids(unpivoted_df)]))


@view(
    CURRENT_IDS,
    [
        project_timeline,
        experiment_timeline,
        specimen_timelines,
        subject_owner_timelines,
    ],
    shortcut=_get_latest_ids_from_sources,
)
def current_ids(
    projects: DataFrame, experiments: DataFrame, *families: DataFrame
) -> DataFrame:
    """Return one row per library with its current ID from each of the seven timelines."""
    timeline_dfs = [
        projects.withColumnRenamed("project_id", "project_name"),
        experiments,
        *map(_pivot_entity_ids, families),
    ]
    return _get_latest_ids(union_all(timeline_dfs).filter("is_current = 1"))
