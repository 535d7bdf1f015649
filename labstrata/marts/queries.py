"""Entry points that build each mart independently from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from labstrata.marts import exceptions, files, lims, workflows
from labstrata.marts.groups import DEFAULT_GROUP
from labstrata.plans.history import RECORDED_HISTORY, LoadHistory
from labstrata.plans.replay import replay
from labstrata.serving.views import publish
from labstrata.vault.costs import cost_entries
from labstrata.vault.links import library_workflow_run_link
from labstrata.vault.sequencing import finished_runs
from labstrata.vault.workflows import run_summaries


def mart_lims(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return one row per library and non-failed sequencing run, and publish the ``lims`` view."""
    return publish(
        replay(spark, source_dir, history, lims.flat_libraries, finished_runs), "lims"
    )


def mart_external_lims(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return externally sequenced libraries, using the LIMS schema."""
    return replay(spark, source_dir, history, lims.external_libraries)


def mart_curation(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the libraries that the curation team reviews."""
    return replay(spark, source_dir, history, lims.curation_libraries, finished_runs)


def mart_accreditation(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the labelled accreditation cohorts and publish the ``accreditation`` view."""
    cohorts = replay(
        spark, source_dir, history, lims.accreditation_cohorts, finished_runs
    )
    return publish(cohorts, "accreditation")


def mart_accreditation_with_external(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the accreditation cohorts together with externally sequenced somatic controls."""
    return replay(spark, source_dir, history, lims.extended_cohorts, finished_runs)


def mart_group_lims(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the libraries owned by the default research group."""
    return replay(spark, source_dir, history, DEFAULT_GROUP.libraries, finished_runs)


def mart_group_related_lims(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return all sequencing records for libraries related to the default research group."""
    inputs = (finished_runs, lims.flat_libraries)
    return replay(spark, source_dir, history, DEFAULT_GROUP.related, *inputs)


def mart_group_fastq(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the default research group's live FASTQ files."""
    return replay(spark, source_dir, history, DEFAULT_GROUP.fastq, finished_runs)


def mart_fastq(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return live FASTQ files."""
    return replay(spark, source_dir, history, files.fastq_files)


def mart_fastq_history(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the state history of every FASTQ file and publish the ``fastq_history`` view."""
    return publish(
        replay(spark, source_dir, history, files.fastq_history), "fastq_history"
    )


def mart_bam(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return live BAM files and their indexes."""
    return replay(spark, source_dir, history, files.bam_files)


def mart_output_locations(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return each workflow run's output folder and file count."""
    return replay(spark, source_dir, history, files.output_locations)


def mart_workflow(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return every workflow run with its libraries, status and duration."""
    inputs = (library_workflow_run_link, run_summaries)
    return replay(spark, source_dir, history, workflows.runs_with_libraries, *inputs)


def mart_workflow_cost(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the billing office's cost entries by workflow run."""
    return replay(spark, source_dir, history, workflows.entered_costs, cost_entries)


def mart_workflow_cost_report(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the billed cost per workflow run and billing project."""
    return replay(spark, source_dir, history, workflows.billed_costs)


def mart_variant_monitoring(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return monitored variant sites with their workflow, subject and experiment."""
    mart = workflows.monitored_variants
    return replay(spark, source_dir, history, mart, library_workflow_run_link)


def mart_library_aliases(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return top-up and rerun libraries with the lab's latest notes."""
    return replay(spark, source_dir, history, exceptions.alias_notes)


def mart_do_not_sequence(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return libraries marked do-not-sequence."""
    return replay(spark, source_dir, history, exceptions.do_not_sequence)


def mart_library_services(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Report which services have a record of each library."""
    return replay(spark, source_dir, history, exceptions.library_services)
