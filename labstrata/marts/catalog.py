"""Catalog of the data marts available to consumers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from labstrata.operators.rows import create_literal_df
from labstrata.plans.model import Model
from labstrata.warehouse import Layer, Table

STABLE, PREVIEW = "STABLE", "PREVIEW"

CATALOG = Table(
    "mart_catalog",
    Layer.LISTS,
    "table_name string, table_description string, table_remark string",
    key=("table_name",),
)


def build_catalog_rows(
    spark: SparkSession, status_by_mart: Mapping[Model, str]
) -> DataFrame:
    """Return one row per mart with its name, model description and stability status."""
    entries = [
        (mart.name, mart.description, status) for mart, status in status_by_mart.items()
    ]
    return create_literal_df(spark, entries, CATALOG.ddl)
