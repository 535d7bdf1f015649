"""Queries that build each vault table independently from a directory of source tables.

Columns used only for incremental loading are dropped from the results.
"""

from pyspark.sql import DataFrame, SparkSession

from labstrata.plans.history import RECORDED_HISTORY, LoadHistory
from labstrata.plans.replay import replay
from labstrata.vault import (
    costs,
    effectivity,
    hubs,
    libraries,
    links,
    objects,
    same_as,
    sequencing,
    workflows,
)

_LOAD_METADATA_COLUMNS = ("load_datetime", "hash_diff")


def hub_library(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return every library ID seen in any source."""
    return replay(spark, source_dir, history, hubs.library_hub)


def hub_lab_entities(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return every sample, subject, project, owner and experiment seen in any source."""
    return replay(spark, source_dir, history, hubs.entity_hubs)


def hub_sequencing_run(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return every sequencing run seen in the LIMS or the run service."""
    return replay(spark, source_dir, history, hubs.sequencing_run_hub)


def hub_workflow_run(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return workflow run IDs with their first-seen and last-seen timestamps."""
    return replay(spark, source_dir, history, hubs.workflow_run_hub)


def hub_object(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return object business keys with their first-seen and last-seen timestamps."""
    return replay(spark, source_dir, history, hubs.object_hub)


def link_library_entities(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return links from libraries to their samples, subjects, projects, owners and experiments."""
    return replay(spark, source_dir, history, links.library_entity_links)


def link_project_owner(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return links from projects to their owners and contacts."""
    return replay(spark, source_dir, history, links.project_owner_link)


def link_internal_external(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return links from internal subject and sample IDs to collaborators' external IDs."""
    return replay(spark, source_dir, history, links.internal_external_links)


def link_library_sequencing_run(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return links from libraries to their sequencing runs."""
    return replay(spark, source_dir, history, links.library_sequencing_run_link)


def link_library_workflow_run(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return links from libraries to the workflow runs that analysed them."""
    return replay(spark, source_dir, history, links.library_workflow_run_link)


def same_as_library(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return same-as links from top-up and rerun libraries to their base library."""
    return replay(spark, source_dir, history, same_as.library_aliases)


def same_as_workflow_run(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return same-as links from workflow runs to their manually curated aliases."""
    return replay(spark, source_dir, history, same_as.workflow_run_aliases)


def sat_library_service(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the history of library attributes in the metadata service."""
    return replay(spark, source_dir, history, libraries.service_attributes)


def sat_library_tracking(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the history of library attributes in the tracking workbook."""
    return replay(spark, source_dir, history, libraries.tracking_attributes)


def sat_library_daily(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return LIMS attributes for each library and run date."""
    return replay(spark, source_dir, history, libraries.daily_attributes)


def sat_library_run_daily(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return LIMS sequencing run details for each library and run date."""
    return replay(spark, source_dir, history, libraries.daily_run_details)


def sat_metadata_entities(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the history of project, contact, subject and individual attributes."""
    return replay(spark, source_dir, history, libraries.entity_attributes)


def sat_sequencing_run_detail(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return finished sequencing runs."""
    return replay(spark, source_dir, history, sequencing.finished_runs)


def sat_library_run_association(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the run service's associations between libraries and sequencing runs."""
    return replay(spark, source_dir, history, sequencing.library_associations)


def sat_sample_sheets(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the sample sheets of sequencing runs."""
    return replay(spark, source_dir, history, sequencing.sample_sheets)


def sat_run_comments(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return comments on workflow runs and sequencing runs."""
    return replay(spark, source_dir, history, sequencing.run_comments)


def sat_object_history(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the file service's event history."""
    return replay(spark, source_dir, history, objects.event_history)


def sat_object_versions(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the validity timeline of every object version."""
    internal_cols = (
        *hubs.OBJECT_BUSINESS_KEY,
        "archive_status",
        "sequencer",
        "landed_at",
    )
    timeline = replay(spark, source_dir, history, objects.version_timeline)
    return timeline.drop(*_LOAD_METADATA_COLUMNS, "record_source", *internal_cols)


def sat_object_tombstones(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return objects from the legacy listing, with deleted objects flagged."""
    return replay(spark, source_dir, history, objects.legacy_listing)


def sat_object_run_ids(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return run IDs, file names and extensions extracted from object paths."""
    return replay(spark, source_dir, history, objects.run_ids_in_paths).drop(
        "exported_at"
    )


def sat_object_library_ids(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return library IDs extracted from object paths."""
    return replay(spark, source_dir, history, objects.library_ids_in_paths)


def sat_portal_workflow(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the legacy portal's workflow runs."""
    return replay(spark, source_dir, history, workflows.portal_runs)


def sat_workflow_detail(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the state history of every managed workflow run."""
    return replay(spark, source_dir, history, workflows.run_states)


def sat_workflow_summary(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the current summary of each workflow run."""
    return replay(spark, source_dir, history, workflows.run_summaries).drop(
        *_LOAD_METADATA_COLUMNS
    )


def sat_variant_sites(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return variant monitoring sites per workflow run."""
    return replay(spark, source_dir, history, workflows.monitored_sites).drop(
        "staged_at"
    )


def sat_workflow_usage(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return usage line items attributed to workflow runs."""
    usage = replay(spark, source_dir, history, costs.run_usage)
    return usage.drop(*_LOAD_METADATA_COLUMNS, "record_source", "usage_hash")


def effectivity_project(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the timeline of each library's project."""
    return replay(spark, source_dir, history, effectivity.project_timeline).drop(
        *_LOAD_METADATA_COLUMNS
    )


def effectivity_specimen(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the timelines of each library's sample, external sample and external subject."""
    timelines = replay(spark, source_dir, history, effectivity.specimen_timelines)
    return timelines.drop(*_LOAD_METADATA_COLUMNS, "link_hk")


def effectivity_subject_owner(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the timelines of each library's internal subject and owner."""
    timelines = replay(spark, source_dir, history, effectivity.subject_owner_timelines)
    return timelines.drop(*_LOAD_METADATA_COLUMNS)


def effectivity_experiment(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the timeline of each library's experiment."""
    return replay(spark, source_dir, history, effectivity.experiment_timeline).drop(
        "load_datetime"
    )
