"""Standalone queries that build each staging table from a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from labstrata.plans.history import RECORDED_HISTORY, LoadHistory
from labstrata.plans.replay import replay
from labstrata.sources.tables import Sources
from labstrata.staging.lims import lims_history
from labstrata.staging.tracking import tracking_history
from labstrata.staging.usage import parse_usage_metadata, usage_history


def stage_tracking_changes(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Build the change history of the tracking workbook."""
    return replay(spark, source_dir, history, tracking_history)


def stage_lims_rows(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Build the typed history of the sequencing log."""
    return replay(spark, source_dir, history, lims_history)


def stage_usage_rows(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Build the typed history of usage line items."""
    return replay(spark, source_dir, history, usage_history)


def usage_metadata_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse workflow run references from the metadata of usage line items."""
    return parse_usage_metadata(Sources(spark, source_dir).read("usage_report"))
