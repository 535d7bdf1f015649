"""As-of (point-in-time) join: look up the state in effect for a key at a given time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, greatest

from labstrata.operators.rows import union_all
from labstrata.operators.slicing import with_slices
from labstrata.session import materialize


def _pack_join_side(
    df: DataFrame, keys: Sequence[str], time_col: str, side: str, columns: Sequence[str]
) -> DataFrame:
    """Pack ``columns`` into the struct ``side``; on equal timestamps, states sort before probes."""
    columns_sql = ", ".join(columns)
    position = f"{time_col} AS time, {side == '_probe'} AS is_probe, xxhash64({columns_sql}) AS spread"
    return df.selectExpr(
        *keys, f"struct({position}) AS _position", f"struct({columns_sql}) AS {side}"
    )


def _get_carry_forward_states(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last state before each slice of a hot key (at most two rows per split point)."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_slice = sliced.filter("_is_cut").groupBy(*keys, "_slice")
    return per_slice.agg(
        F.max(F.max("_state")).over(preceding_window).alias("_inherited")
    )


def asof_join(
    probes: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    state_order: Sequence[str],
) -> DataFrame:
    """Join each probe row to the latest state for its key at or before ``probe_time_col``.

    ``state_order`` lists the state timestamp column followed by any tie-breakers. A probe with a
    null key, a null timestamp or no prior state gets nulls. Probes and states are unioned, sorted
    and scanned once, so no probe is ever paired with more than one state.
    """
    state_time_col = state_order[0]
    probe_columns = [name for name in probes.columns if name not in keys]
    attributes = [name for name in states.columns if name not in (*keys, *state_order)]

    valid_states = states.dropna(subset=[*keys, state_time_col])
    combined = union_all(
        [
            _pack_join_side(
                valid_states,
                keys,
                state_time_col,
                "_state",
                [*state_order, *attributes],
            ),
            _pack_join_side(probes, keys, probe_time_col, "_probe", probe_columns),
        ]
    )
    sliced = with_slices(materialize(combined, "asof"), keys, "_position")
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced.withColumn("_state", F.max("_state").over(running_window))
        .filter("_position.is_probe")
        .join(
            broadcast(_get_carry_forward_states(sliced, keys)),
            [*keys, "_slice"],
            "left",
        )
        .withColumn("_state", greatest("_state", "_inherited"))
        .select(*keys, "_probe.*", "_state.*")
    )
