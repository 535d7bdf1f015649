"""Mitigate window skew by splitting hot keys into ordered slices that can run in parallel.

A window partitioned by key sends all rows for that key to one task. This module range-partitions
hot keys using split points from a small sample, so slices are similar in size whether the rows
span years or share a timestamp. Sampling only affects how work is distributed: results are the
same for any choice of split points.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull, lit, xxhash64

from labstrata.operators.joins import lookup
from labstrata.session import get_shuffle_partitions

ROWS_PER_SAMPLE = 1000
SPLIT_POINTS_PER_PARTITION = 30
MAX_SPLIT_POINTS = 2**14 - 1


def _sample_split_points(
    rows: DataFrame, keys: Sequence[str], position: str, most: int
) -> DataFrame:
    """Sample up to ``most`` rows and return sorted positions for keys sampled more than once."""
    sample_df = (
        rows.select(*keys, position)
        .withColumn("_draw", xxhash64(*keys, position))
        .filter(f"pmod(_draw, {ROWS_PER_SAMPLE}) = 0")
        # Each partition sends up to ``most`` rows to a single task, so use few partitions.
        .repartition(most.bit_length(), "_draw")
        .orderBy("_draw", *keys, position)
        .limit(most)
    )
    splits_df = sample_df.groupBy(*keys).agg(
        expr(f"sort_array(collect_list({position})) AS _cuts")
    )
    return splits_df.filter("size(_cuts) > 1")


def with_slices(rows: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Assign slice numbers to the rows of each hot key, ordered by the ``position`` column.

    Adds ``_is_cut``, ``_slice`` and ``_next_slice_start`` (the position of the first row in the
    key's next slice). Filter only on ``_is_cut``: the optimizer would push a predicate on the
    other two through every binary search step, doubling the expression size each time.
    """
    depth = min(
        SPLIT_POINTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
        MAX_SPLIT_POINTS,
    ).bit_length()
    splits_df = _sample_split_points(rows, keys, position, 2**depth - 1)

    # The sample limit bounds the broadcast size. The binary search is unrolled to keep it in
    # generated code, which reads the split points in place instead of copying them for every row.
    sliced_df = lookup(rows, broadcast(splits_df), keys)
    sliced_df = sliced_df.withColumns({"_is_cut": isnotnull("_cuts"), "_slice": lit(0)})
    for step in (2**level for level in reversed(range(depth))):
        reached_split = f"get(_cuts, _slice + {step - 1}) <= {position}"
        sliced_df = sliced_df.withColumn(
            "_slice", expr(f"_slice + if({reached_split}, {step}, 0)")
        )
    return sliced_df.withColumn("_next_slice_start", expr("get(_cuts, _slice)")).drop(
        "_cuts"
    )
