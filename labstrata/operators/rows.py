"""Helpers for creating, combining and reshaping DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, from_json, inline, isnull, lit, when
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_structs(df: DataFrame, column: str, *keep_cols: str) -> DataFrame:
    """Explode an array into one row per non-null struct, with its fields and ``keep_cols``."""
    exploded_df = df.selectExpr(*keep_cols, f"explode({column}) AS _entry")
    return exploded_df.filter("_entry IS NOT NULL").select(*keep_cols, "_entry.*")


def unpivot_ids(
    df: DataFrame, entity_cols: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Unpivot ``entity_cols`` into ``(entity, entity_id)`` rows, dropping null and empty IDs."""
    unpivoted_df = df.unpivot(list(keep_cols), list(entity_cols), "entity", "entity_id")
    return unpivoted_df.filter("entity_id <> ''")


def find_unparseable_rows(df: DataFrame, parsed: Mapping[str, Column]) -> DataFrame:
    """Return rows where non-empty text parses to null, listing those columns in ``unreadable``."""
    failed = [
        when((col(name) != "") & isnull(value), name) for name, value in parsed.items()
    ]
    return df.withColumn("unreadable", concat_ws(",", *failed)).filter(
        "unreadable <> ''"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from a literal expression to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    payload = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(payload), ArrayType(schema)))
    )
