"""Prefix sums over ordered groups, without moving all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit

from labstrata.session import get_shuffle_partitions

MAX_RANGES = 2**16


def get_range_count(df: DataFrame) -> int:
    """Return the number of sort ranges: one per shuffle partition, capped at ``MAX_RANGES``."""
    return min(get_shuffle_partitions(df.sparkSession), MAX_RANGES)


def with_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Add ``total_before``, the sum of ``value`` over all groups that sort before the row's group.

    One row per group is broadcast, so ``group_cols`` must have bounded cardinality, like range ids.
    """
    preceding = Window.orderBy(*group_cols).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*group_cols).agg(F.sum(value).alias("total"))
    prefix_sum = coalesce(F.sum("total").over(preceding), lit(0)).alias("total_before")
    return df.join(broadcast(totals.select(*group_cols, prefix_sum)), list(group_cols))
