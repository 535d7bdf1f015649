"""Analytics queries that run against a directory of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from labstrata.analytics import attribution, durations
from labstrata.plans.history import RECORDED_HISTORY, LoadHistory
from labstrata.plans.replay import replay
from labstrata.sources.tables import Sources
from labstrata.staging.tracking import tracked_ids
from labstrata.vault.effectivity import subject_owner_timelines
from labstrata.vault.links import library_workflow_run_link
from labstrata.vault.objects import live_objects

TRAINING_CUTOFF = datetime(2025, 10, 1)


def _load_successful_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    read = Sources(spark, source_dir).read
    return durations.get_successful_runs(read("workflow_runs"), read("workflow_states"))


def subject_file_manifest(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Build a data release manifest listing each subject's live files."""
    inputs = (library_workflow_run_link, subject_owner_timelines)
    return replay(spark, source_dir, history, attribution.subject_files, *inputs)


def project_cost_allocation(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Allocate billed workflow run costs to projects by month."""
    return replay(
        spark, source_dir, history, attribution.project_costs, library_workflow_run_link
    )


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 run durations for each workflow version."""
    return durations.compute_duration_quantiles(
        _load_successful_runs(spark, source_dir)
    )


def run_duration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return actual and predicted durations for runs that succeeded after the training period."""
    return durations.backtest(_load_successful_runs(spark, source_dir), TRAINING_CUTOFF)
