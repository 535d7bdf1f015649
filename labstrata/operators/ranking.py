"""Operators for deduplicating by key and assigning global row numbers.

Deduplication uses aggregation instead of a ranking window, so map-side partial aggregation reduces
a hot key to one row per input task before the shuffle.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from labstrata.session import materialize

# monotonically_increasing_id() stores the row offset in the low 33 bits and the partition ID above.
_ROW_BITS = 33


def nulls_first_key(*columns: str) -> Column:
    """Build a struct sort key over the given columns, with nulls first."""
    fields = ", ".join(f"{column} AS _{index}" for index, column in enumerate(columns))
    return expr(f"struct({fields})")


def nulls_last_key(*columns: str) -> Column:
    """Build a struct sort key over the given columns, with nulls last.

    Each column remains accessible as a struct field of the same name.
    """
    fields = ", ".join(f"{name} IS NULL AS _no_{name}, {name}" for name in columns)
    return expr(f"struct({fields})")


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(agg_fn(values, order).alias("_winner"))
        .select(*keys, "_winner.*")
    )


def last_per_key(rows: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order`` value."""
    return _select_row_per_key(rows, keys, order, max_by)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order`` value."""
    return _select_row_per_key(rows, keys, order, min_by)


def with_row_numbers(sorted_df: DataFrame, output_col: str) -> tuple[DataFrame, int]:
    """Add 1-based row numbers as ``output_col`` and return the DataFrame and its row count.

    Each partition is numbered independently. Only partition sizes are collected to the driver.
    """
    indexed_df = materialize(
        sorted_df.withColumn("_id", monotonically_increasing_id()), "sorted"
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    row_number = partition_offset + col("_id") % 2**_ROW_BITS + 1
    return indexed_df.withColumn(output_col, row_number).drop("_id"), offsets[-1]
