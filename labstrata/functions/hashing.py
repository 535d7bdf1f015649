"""Hash keys for business keys and change-detection hashes for attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    sha2,
    substr,
    unhex,
    when,
)

HASH_BYTES = 32


def hash_key(*parts: Column | str) -> Column:
    """Return the hex SHA-256 of the non-null parts, concatenated without a separator.

    This is the warehouse's public key format, which other systems can reproduce in plain SQL.
    ``("ab", "c")`` and ``("a", "bc")`` collide, so loads match on the business key itself.
    """
    return sha2(concat_ws("", *parts), 256)


def nullable_hash_key(business_key: Column | str) -> Column:
    """Return the hash key of an optional parent, or null if its business key is null."""
    return sha2(business_key, 256)


def link_key(first_id: Column | str, second_id: Column | str) -> Column:
    """Compute the link key between two hubs by hashing their hash keys together."""
    return hash_key(hash_key(first_id), hash_key(second_id))


def fingerprint(*columns: str) -> Column:
    """Hash typed columns to hex SHA-256, preserving column boundaries and null versus ''."""
    casts_sql = ", ".join(f"CAST({name} AS string)" for name in columns)
    return expr(f"sha2(to_json(array({casts_sql})), 256)")


def packed(column: str) -> Column:
    """Convert a hex hash to binary, halving its shuffle size since hex digits compress poorly.

    Other strings get a prefix of zero bytes longer than a hash, so distinct values never collide.
    """
    text = col(column)
    is_hash = text.rlike(rf"^[0-9a-f]{{{2 * HASH_BYTES}}}\z")
    fallback = concat(unhex(lit("00" * (HASH_BYTES + 1))), text.cast("binary"))
    return when(is_hash, unhex(text)).otherwise(fallback).alias(column)


def unpacked(column: str) -> Column:
    """Restore the original string from a column encoded by ``packed``."""
    is_hash = length(column) == HASH_BYTES
    fallback = substr(column, lit(HASH_BYTES + 2)).cast("string")
    return when(is_hash, lower(F.hex(column))).otherwise(fallback).alias(column)
