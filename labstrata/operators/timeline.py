"""SCD Type 2 timelines: each row is valid until the next row for the same key takes effect."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    isnull,
    lead,
    when,
    xxhash64,
)

from labstrata.functions.times import instant
from labstrata.operators.joins import lookup, salted_lookup
from labstrata.operators.ranking import nulls_last_key
from labstrata.operators.rows import union_all
from labstrata.operators.slicing import with_slices
from labstrata.session import COMPRESSION_OPTIONS, materialize

OPEN_END_DATE = datetime(9999, 12, 31)


def with_validity_intervals(
    df: DataFrame, keys: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``effective_to`` and ``is_current`` to rows that have an ``effective_from``.

    Rows are ordered by ``effective_from`` and then ``tiebreakers``, nulls last. Together, these
    columns must be unique within a key. The last row is current and ends at ``OPEN_END_DATE``.
    """
    order_cols = ("effective_from", *tiebreakers)
    positioned_df = df.withColumn("_position", nulls_last_key(*order_cols))
    # Ordering by ``_position`` would shuffle a second copy of its columns.
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        *map(asc_nulls_last, order_cols)
    )
    lead_cols = {
        "_ends_slice": isnull(lead("_slice").over(slice_window)),
        "_next_from": lead("effective_from").over(slice_window),
    }
    is_last = col("_ends_slice") & isnull("_next_slice_start")
    effective_to = (
        when(is_last, instant(OPEN_END_DATE))
        .when(col("_ends_slice"), col("_next_slice_start.effective_from"))
        .otherwise(col("_next_from"))
    )
    return (
        with_slices(positioned_df, keys, "_position")
        .withColumns(lead_cols)
        .withColumns(
            {"effective_to": effective_to, "is_current": is_last.cast("smallint")}
        )
        .drop("_position", "_is_cut", "_slice", "_next_slice_start", *lead_cols)
    )


def _get_affected_rows(
    stored_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
) -> DataFrame:
    """For each key in ``new_df``, return stored rows that did not end before its earliest new row.

    Appending to a key with a long history therefore reprocesses only the end of that history.
    """
    # Materializing the hashes gives Spark size statistics, so it can choose a broadcast join and
    # avoid shuffling the stored table. A hash collision only causes extra rows to be reprocessed.
    key_hash = xxhash64(*keys).alias("_key")
    affected_keys_df = new_df.groupBy(key_hash).agg(
        expr("min(effective_from) AS _since")
    )
    affected_keys_df = materialize(affected_keys_df, "touched-keys")
    # Most keys in a large backlog are new, so the subset already stored may still be small.
    existing_keys_df = lookup(
        stored_df.select(key_hash), affected_keys_df, ["_key"], "inner"
    )
    affected_keys_df = materialize(existing_keys_df.distinct(), "known-keys")
    return (
        stored_df.select("*", key_hash)
        .transform(
            salted_lookup,
            affected_keys_df,
            ["_key"],
            ["effective_from", *tiebreakers],
            "inner",
        )
        .filter("is_current = 1 OR effective_to IS NULL OR effective_to >= _since")
        .drop("_key", "_since")
    )


def compute_timeline_upserts(
    stored_df: DataFrame | None,
    new_df: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Compute the upserts that add ``new_df`` to a stored timeline, including late-arriving rows.

    Only keys with new rows are reprocessed. Their stored rows are returned only if
    ``effective_to`` or ``is_current`` changes, with all other columns unchanged.
    """
    if stored_df is None:
        return with_validity_intervals(new_df, keys, tiebreakers)
    new_df = materialize(new_df, "new-states", **COMPRESSION_OPTIONS)
    affected_df = _get_affected_rows(
        stored_df, new_df, keys, tiebreakers
    ).withColumnsRenamed({"effective_to": "_was_until", "is_current": "_was_current"})
    return (
        with_validity_intervals(
            union_all([materialize(affected_df, "open-states"), new_df]),
            keys,
            tiebreakers,
        )
        .filter("NOT (effective_to <=> _was_until AND is_current <=> _was_current)")
        .drop("_was_until", "_was_current")
    )
