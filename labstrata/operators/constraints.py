"""Schema, primary key and foreign key validation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when, xxhash64
from pyspark.sql.types import StructType

from labstrata.operators.joins import without
from labstrata.operators.rows import union_all


class SchemaDrift(ValueError):
    """Raised when column names or types do not match the target table's schema."""

    def __init__(self, table: str, column: str, reason: str):
        super().__init__(f"{table}: column {column} {reason}")
        self.column = column


class KeyViolation(ValueError):
    """Raised when rows would introduce a null or duplicate key into a table."""


def require_columns(table: str, actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaDrift`` unless column names and types match, ignoring column order."""
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    for field in actual:
        actual_type = field.dataType.simpleString()
        if field.name not in expected_types:
            raise SchemaDrift(table, field.name, "is not expected")
        if actual_type != (expected_type := expected_types.pop(field.name)):
            raise SchemaDrift(
                table, field.name, f"is {actual_type} instead of {expected_type}"
            )
    if expected_types:
        raise SchemaDrift(table, next(iter(expected_types)), "is missing")


def profile_key(
    df: DataFrame, key: Sequence[str], allow_nulls: bool = False
) -> DataFrame:
    """Return a single row of null and duplicate statistics for a candidate primary key."""
    null_check = (
        "false" if allow_nulls else " OR ".join(f"`{name}` IS NULL" for name in key)
    )
    key_counts = df.groupBy(*key).agg(expr("count(*) AS _rows"))
    return (
        key_counts.selectExpr("_rows", f"if({null_check}, 0, _rows) AS _keyed")
        .selectExpr(
            "coalesce(sum(_rows), 0) AS row_count",
            "coalesce(sum(_rows - _keyed), 0) AS null_key_rows",
            "count_if(_keyed > 1) AS repeated_keys",
            "coalesce(sum(greatest(_keyed - 1, 0)), 0) AS surplus_rows",
            "coalesce(max(_keyed), 0) AS most_rows",
        )
        .selectExpr("*", "null_key_rows = 0 AND repeated_keys = 0 AS passed")
    )


def validate_primary_key(
    table: str, df: DataFrame, key: Sequence[str], allow_nulls: bool
) -> None:
    """Raise ``KeyViolation`` unless ``key`` uniquely identifies every row.

    Distinct hashes imply distinct keys, so the full keys are shuffled only if the hash check fails.
    """
    not_null_check = (
        "true" if allow_nulls else " AND ".join(f"`{name}` IS NOT NULL" for name in key)
    )
    key_hashes = df.select(when(expr(not_null_check), xxhash64(*key)).alias("digest"))
    if profile_key(key_hashes, ["digest"]).collect()[0].passed:
        return
    [profile] = profile_key(df, key, allow_nulls).collect()
    if not profile.passed:
        raise KeyViolation(
            f"{table}: key ({', '.join(key)}) is null in {profile.null_key_rows} rows "
            f"and has {profile.repeated_keys} repeated values"
        )


@dataclass(frozen=True)
class ForeignKey:
    """Every non-null ``child_value`` must occur as a ``parent_value``; both are SQL expressions."""

    name: str
    child: DataFrame
    child_value: str
    parent: DataFrame
    parent_value: str


def find_orphans(checks: Sequence[ForeignKey]) -> DataFrame:
    """Return one row per check and orphaned foreign key value, with its child row count.

    All checks share one aggregation and one join. A parent used by several checks is read once.
    """
    parent_ids: dict[tuple[int, str], int] = {}
    children, parents = [], []
    for check in checks:
        parent_ref = (id(check.parent), check.parent_value)
        if parent_ref not in parent_ids:
            parent_ids[parent_ref] = len(parent_ids)
            parents.append(
                _tagged_values(check.parent, check.parent_value, parent_ids[parent_ref])
            )
        values = _tagged_values(check.child, check.child_value, parent_ids[parent_ref])
        children.append(values.withColumn("check_name", lit(check.name)))
    child_counts = (
        union_all(children)
        .groupBy("check_name", "_parent", "missing_value")
        .agg(expr("count(*) AS child_rows"))
    )
    return without(child_counts, union_all(parents), ["_parent", "missing_value"]).drop(
        "_parent"
    )


def _tagged_values(df: DataFrame, value_sql: str, parent_id: int) -> DataFrame:
    values = df.selectExpr(
        f"{parent_id} AS _parent", f"CAST({value_sql} AS string) AS missing_value"
    )
    return values.filter("missing_value IS NOT NULL")
