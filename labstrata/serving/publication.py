"""Publish marts and shares as permanent catalog views that persist across sessions.

Views resolve their tables' committed batches at query time, so they pick up later loads without
being republished, and consumers only need Spark. The view definitions are also stored in the
warehouse for applications that do not share the publisher's metastore.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, create_map, explode, lit

from labstrata.operators.rows import create_literal_df, union_all
from labstrata.plans.model import APPEND, INSERT_NEW, REPLACE, Model
from labstrata.serving.shares import Share
from labstrata.warehouse import Layer, Table, Warehouse


def _view_definitions_table(database: str) -> Table:
    return Table(
        f"views_of_{database}", Layer.LISTS, "name string, statement string", ("name",)
    )


def build_model_sql(warehouse: Warehouse, model: Model) -> str:
    """Build SQL that reads a materialized table, or a view over such tables, as of query time."""
    if model.write:
        return warehouse.open(model.table).as_sql(
            model.write not in (APPEND, INSERT_NEW, REPLACE)
        )
    if not model.statement:
        raise ValueError(f"{model.name} is neither stored nor defined in SQL")
    subqueries = (
        f"({build_model_sql(warehouse, upstream)})" for upstream in model.inputs
    )
    return f"SELECT {', '.join(model.table.schema.names)} FROM ({model.statement(*subqueries)})"


def _create_views(
    warehouse: Warehouse, database: str, statements: Mapping[str, str]
) -> None:
    location = warehouse.path("databases", database).replace("'", r"\'")
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'"
    )
    for name, statement in statements.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {statement}"
        )


def publish_catalog(
    warehouse: Warehouse,
    database: str,
    marts: Mapping[str, Model],
    shares: Iterable[tuple[Share, str]] = (),
) -> None:
    """Create a view for each mart and each (share, query) pair, and upsert the definitions."""
    statements = {
        name: build_model_sql(warehouse, mart) for name, mart in marts.items()
    }
    for share, query in shares:
        statements[share.name] = share.as_sql(query, warehouse.spark.sql(query).columns)
    _create_views(warehouse, database, statements)

    definitions_table = warehouse.open(_view_definitions_table(database))
    existing = dict(definitions_table.read().collect())
    if not statements.items() <= existing.items():
        definitions_table.replace(
            create_literal_df(
                warehouse.spark,
                (existing | statements).items(),
                definitions_table.table.ddl,
            )
        )


def attach_catalog(warehouse: Warehouse, database: str) -> None:
    """Register all views published under ``database`` in the calling application's catalog."""
    statements = warehouse.open(_view_definitions_table(database)).read().collect()
    _create_views(warehouse, database, dict(statements))


def profile_catalog(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count and non-null count for each column of every published view."""

    def profile_view(name: str) -> DataFrame:
        df = spark.table(f"`{database}`.`{name}`")
        non_null_counts = create_map(
            *(expr for c in df.columns for expr in (lit(c), count(c)))
        )
        return df.agg(
            count("*").alias("row_count"), non_null_counts.alias("filled")
        ).select(
            lit(name).alias("published_name"),
            "row_count",
            explode("filled").alias("column_name", "filled_count"),
        )

    views = spark.sql(f"SHOW VIEWS IN `{database}`").filter("NOT isTemporary").collect()
    profile_df = union_all(profile_view(view.viewName) for view in views)
    return profile_df.select(
        "published_name", "column_name", "row_count", "filled_count"
    )
