"""Scheduled build of the entire warehouse: lists, staging, vault and marts, followed by views."""

from collections.abc import Iterable, Sequence
from fnmatch import fnmatch

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from labstrata.marts import exceptions, files, lims
from labstrata.marts import workflows as workflow_marts
from labstrata.marts.catalog import CATALOG, PREVIEW, STABLE, build_catalog_rows
from labstrata.marts.groups import DEFAULT_GROUP
from labstrata.operators.rows import create_literal_df, union_all
from labstrata.plans.build import Build
from labstrata.plans.history import LoadHistory
from labstrata.plans.model import Model, with_reports
from labstrata.serving.views import publish, rows_of
from labstrata.sources.tables import Sources
from labstrata.staging.lims import lims_history
from labstrata.staging.lists import curated_lists
from labstrata.staging.tracking import tracking_history
from labstrata.staging.usage import usage_history
from labstrata.vault import (
    costs,
    effectivity,
    hubs,
    legacy,
    libraries,
    links,
    objects,
    same_as,
    sequencing,
    workflows,
)
from labstrata.vault.integrity import AUXILIARY_ORPHAN_REPORTS, core_orphans
from labstrata.warehouse import Warehouse

STAGING = (tracking_history, lims_history, usage_history)
VAULT = (
    hubs.library_hub,
    hubs.entity_hubs,
    hubs.sequencing_run_hub,
    hubs.workflow_run_hub,
    hubs.object_hub,
    links.library_entity_links,
    links.project_owner_link,
    links.internal_external_links,
    links.library_sequencing_run_link,
    links.library_workflow_run_link,
    same_as.library_aliases,
    same_as.workflow_run_aliases,
    effectivity.project_timeline,
    effectivity.specimen_timelines,
    effectivity.subject_owner_timelines,
    effectivity.experiment_timeline,
    libraries.service_attributes,
    libraries.tracking_attributes,
    libraries.daily_attributes,
    libraries.daily_run_details,
    libraries.entity_attributes,
    sequencing.finished_runs,
    sequencing.library_associations,
    sequencing.sample_sheets,
    sequencing.run_comments,
    objects.event_history,
    objects.version_timeline,
    objects.legacy_listing,
    objects.run_ids_in_paths,
    objects.library_ids_in_paths,
    workflows.portal_runs,
    workflows.run_states,
    workflows.run_summaries,
    workflows.monitored_sites,
    costs.run_usage,
)
MARTS = {
    lims.flat_libraries: STABLE,
    lims.accreditation_cohorts: STABLE,
    lims.curation_libraries: PREVIEW,
    lims.external_libraries: PREVIEW,
    files.fastq_files: STABLE,
    files.fastq_history: STABLE,
    files.bam_files: STABLE,
    files.output_locations: STABLE,
    workflow_marts.runs_with_libraries: STABLE,
    workflow_marts.entered_costs: PREVIEW,
    workflow_marts.billed_costs: PREVIEW,
    workflow_marts.monitored_variants: PREVIEW,
    exceptions.alias_notes: STABLE,
    exceptions.do_not_sequence: STABLE,
    exceptions.library_services: STABLE,
    **dict.fromkeys(DEFAULT_GROUP, PREVIEW),
}
CORE = (*STAGING, *VAULT, *MARTS)
SUPPORTING_MODELS = (
    curated_lists,
    lims.external_register,
    costs.cost_entries,
    core_orphans,
)
LEGACY_MODELS = (
    legacy.portal_attributes,
    legacy.portal_daily_attributes,
    legacy.portal_run_details,
)
EXTERNAL_MARTS = (lims.extended_cohorts,)

PUBLIC_VIEWS = {
    "lims": lims.flat_libraries,
    "fastq": files.fastq_files,
    "fastq_history": files.fastq_history,
    "bam": files.bam_files,
    "workflow": workflow_marts.runs_with_libraries,
    "accreditation": lims.accreditation_cohorts,
}
VIEWS = PUBLIC_VIEWS | {
    mart.name: mart for mart in (*MARTS, *EXTERNAL_MARTS) if not mart.write
}


def _get_legacy_satellites(sources: Sources) -> list[Model]:
    return [model for model in LEGACY_MODELS if sources.has(*model.inputs)]


def get_auxiliary_models(sources: Sources) -> list[Model]:
    """Return the non-core vault satellites fed by these sources, and their orphan reports."""
    satellites = [costs.cost_entries, *_get_legacy_satellites(sources)]
    return [*satellites, *map(AUXILIARY_ORPHAN_REPORTS.get, satellites)]


def build_warehouse(
    warehouse: Warehouse,
    sources: Sources,
    history: LoadHistory,
    refresh: Sequence[str] = (),
    extra_marts: Sequence[Model] = (),
) -> DataFrame:
    """Load the warehouse up to ``history.present`` and return the row count of each table.

    Handles both initial and incremental builds, skipping completed loads and tables with unchanged
    inputs. Tables whose names match a glob pattern in ``refresh``, such as ``"*"``, get a full
    refresh. If a table fails, tables that do not depend on it finish the current load, then
    ``BuildFailed`` is raised and no views are published.
    """
    counted_models = [*CORE, *extra_marts, *_get_legacy_satellites(sources)]
    models = with_reports(
        [*counted_models, *SUPPORTING_MODELS, *get_auxiliary_models(sources)]
    )
    to_refresh = {
        model for model in models if any(fnmatch(model.name, glob) for glob in refresh)
    }
    # A full refresh may remove parent rows, so recheck all child rows for orphans.
    reports = (core_orphans, *AUXILIARY_ORPHAN_REPORTS.values())
    to_refresh |= {
        report for report in reports if to_refresh.intersection(report.inputs)
    }
    historical_runs = [
        (
            load_time,
            with_reports(model for model in models if model.name in table_names),
        )
        for load_time, table_names in sorted(history.earlier.items())
    ]
    for load_time, scheduled in [*historical_runs, (history.present, models)]:
        replayed = load_time != history.present
        build = Build(
            warehouse, sources, load_time, replayed, audited=True, skip_unchanged=True
        )
        build.run(scheduled, refresh=to_refresh)
        to_refresh -= set(scheduled)

    mart_statuses = {**MARTS, **dict.fromkeys(extra_marts, PREVIEW)}
    warehouse.open(CATALOG).replace(build_catalog_rows(warehouse.spark, mart_statuses))
    publish_views(warehouse)
    return count_table_rows(build, counted_models)


def publish_views(warehouse: Warehouse) -> None:
    """Register the public views in the warehouse's session. Any reader session can call this."""
    for name, mart in PUBLIC_VIEWS.items():
        publish(rows_of(warehouse, mart), name)


def count_table_rows(build: Build, models: Iterable[Model]) -> DataFrame:
    """Count the rows read back from each table or view, in a single job."""
    labels = {model: (model.name, model.table.layer.value) for model in models}
    zero_counts_df = create_literal_df(
        build.warehouse.spark,
        [(*label, 0) for label in labels.values()],
        "table_name string, layer string, one int",
    )
    labeled_dfs = (
        build.read(model).selectExpr(
            f"'{name}' AS table_name", f"'{layer}' AS layer", "1 AS one"
        )
        for model, (name, layer) in labels.items()
    )
    combined_df = union_all([zero_counts_df, *labeled_dfs])
    return combined_df.groupBy("table_name", "layer").agg(expr("sum(one) AS row_count"))
