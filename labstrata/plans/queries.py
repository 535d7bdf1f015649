"""Entry points that run a full or vault build from a source directory into a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from labstrata.plans.daily import STAGING, build_warehouse, get_auxiliary_models
from labstrata.plans.history import RECORDED_HISTORY, LoadHistory
from labstrata.plans.replay import replay, create_temp_warehouse
from labstrata.sources.tables import Sources
from labstrata.vault.integrity import core_orphans


def daily_warehouse_build(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Build a new warehouse and return the row count of each table."""
    return build_warehouse(
        create_temp_warehouse(spark), Sources(spark, source_dir), history
    )


def vault_orphans(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return link and satellite hash keys that are missing from their parent hub or link."""
    materialized = [
        *STAGING,
        *core_orphans.upstream,
        *get_auxiliary_models(Sources(spark, source_dir)),
    ]
    return replay(spark, source_dir, history, core_orphans, *materialized)
