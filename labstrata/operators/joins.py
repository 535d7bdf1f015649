"""Skew-tolerant joins that distribute the rows of a hot key across tasks.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
a shuffle. A plain join to a table just grouped by the same key reuses that partitioning, so the
hot key stays in one task. These joins use null-safe equality, which gives each side its own
shuffle. Null keys therefore match each other; filter them out of ``other`` if they should not.

AQE measures skew in compressed bytes, so it can miss a hot key whose rows compress well.
``salted_lookup`` uses row counts instead, and is for joins followed by expensive per-row work.

Always pass the potentially skewed side as ``rows``. Nothing here forces a broadcast join: Spark
chooses one when ``other`` turns out to be small.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from labstrata.session import materialize, get_shuffle_partitions

SAMPLE_FRACTION = 0.002
ROWS_PER_SALT = 5000
SALTS_PER_PARTITION = 8
MAX_HOT_KEYS = 100


def lookup(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``other`` on ``keys`` using null-safe equality."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return rows.join(other.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so the next join shuffles instead of broadcasting through the driver.

    Spark estimates the size of a few columns, or of a grouping by them, from their share of the
    compressed files. For a wide table that compresses well, the estimate is many times too small.
    """
    return df.hint("merge")


def _get_hot_key_salt_counts(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt buckets, estimated from a sample."""
    key_counts = (
        rows.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*keys))
        .count()
    )
    samples_per_salt = round(ROWS_PER_SALT * SAMPLE_FRACTION)
    hot_keys = (
        key_counts.filter(f"count >= {2 * samples_per_salt}")
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    return {
        key_hash: min(count // samples_per_salt, max_salts)
        for key_hash, count in hot_keys
    }


def salted_lookup(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup``, salting hot keys by a hash of ``spread_by``.

    Matching rows in ``other`` are replicated for each salt. Hot keys are detected by sampling
    ``rows``; pass ``sample`` to use a cheaper DataFrame with a similar key distribution instead.
    Hot key detection affects only performance, not the result.
    """
    salt_counts = _get_hot_key_salt_counts(rows if sample is None else sample, keys)
    if not salt_counts:
        return lookup(rows, other, keys, how)
    cases = " ".join(
        f"WHEN {key_hash}L THEN {count}" for key_hash, count in salt_counts.items()
    )
    num_salts = expr(f"CASE xxhash64({', '.join(keys)}) {cases} ELSE 1 END")
    rows = rows.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    other = other.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup(rows, other, [*keys, "_salt"], how).drop("_salt")


def _select_join_keys(other: DataFrame, keys: Sequence[str], unique: bool) -> DataFrame:
    keys_df = other.select(*keys)
    return keys_df if unique else keys_df.distinct()


def matching(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Left semi join to ``other``. Set ``unique`` if its keys are already deduplicated."""
    return lookup(rows, _select_join_keys(other, keys, unique), keys, "left_semi")


def without(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Left anti join to ``other``. Set ``unique`` if its keys are already deduplicated."""
    return lookup(rows, _select_join_keys(other, keys, unique), keys, "left_anti")


def prefilter_by_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join a large table to the keys of a typically small incoming batch.

    The incoming keys are materialized first so Spark knows their size when it plans the join. If
    they are small enough to broadcast, ``existing`` is scanned but not shuffled.
    """
    return matching(
        existing,
        materialize(_select_join_keys(incoming, keys, False), "keys"),
        keys,
        unique=True,
    )


def filter_new_keys(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join ``incoming`` to ``existing``, prefiltered so only its matching rows shuffle."""
    incoming = materialize(incoming, "offered")
    return without(incoming, matching(existing, incoming, keys, unique=True), keys)


def build_key_overlap_filter(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps rows whose keys are in both tables, with very rare false positives.

    Use it when the incoming batch may be large but few of its rows match existing ones. Only 64-bit
    key hashes are shuffled. The common hashes are materialized, so Spark can broadcast them if
    there are few.
    """
    key_hash = xxhash64(*keys)
    existing_hashes, incoming_hashes = (
        rows.select(key_hash.alias("_digest")) for rows in (existing, incoming)
    )
    # A semi join would be pushed down below the hash projection and shuffle the full keys.
    common_hashes = lookup(
        existing_hashes, incoming_hashes.distinct(), ["_digest"], "inner"
    )
    common_hashes = materialize(common_hashes.distinct(), "common-keys")
    return lambda rows: rows.join(
        common_hashes, key_hash == col("_digest"), "left_semi"
    )
