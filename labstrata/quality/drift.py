"""Merge a backlog of batches that may contain schema drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from labstrata.operators.constraints import SchemaDrift
from labstrata.operators.rows import union_all
from labstrata.warehouse import StoredTable


def try_merge_batches(
    target: StoredTable, batches: Mapping[str, DataFrame]
) -> DataFrame:
    """Merge the named batches in order, skipping any that are rejected for schema drift.

    Returns one row per batch: whether it was accepted, the drifted column if not, and the
    target table's row count afterwards.
    """
    results = []
    for name, batch_df in batches.items():
        drifted_col = None
        try:
            target.merge(batch_df)
        except SchemaDrift as error:
            drifted_col = error.column
        results.append(
            target.read().select(
                lit(name).alias("batch_name"),
                lit(drifted_col is None).alias("accepted"),
                lit(drifted_col).cast("string").alias("column_name"),
                expr("count(*) AS target_rows"),
            )
        )
    return union_all(results)
