"""Named views for SQL consumers."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from labstrata.plans.model import Model
from labstrata.warehouse import Warehouse


def publish(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temp view ``name`` and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def rows_of(warehouse: Warehouse, model: Model) -> DataFrame:
    """Read a materialized table, or compute a view over such tables, without reading sources."""
    if model.write:
        return warehouse.open(model.table).read()
    input_dfs = (rows_of(warehouse, upstream) for upstream in model.inputs)
    return model.compute(*input_dfs).select(*model.table.schema.names)


def build_readers(
    warehouse: Warehouse, views: Iterable[tuple[str, Model]]
) -> dict[str, Callable]:
    """Return a reader for each stored table, table family member and named model.

    Family members are keyed as ``<family>__<member>``, e.g. ``hub_lab_entities__sample_id``.
    """
    readers = {name: partial(rows_of, warehouse, model) for name, model in views}
    for stored_table in warehouse.tables():
        readers[stored_table.table.name] = stored_table.read
        for member in stored_table.members():
            readers[f"{stored_table.table.name}__{member}"] = partial(
                stored_table.read, member
            )
    return readers
