"""Helpers for reading corpus tables and joining per-text findings back to their source rows.

Operators require only the ``doc_id`` and ``text`` columns. Other input columns are passed through
in a single struct to avoid name collisions with an operator's internal columns.

Spark does not validate that strings are UTF-8, and crawled text is often malformed. Every operator
reads invalid bytes as U+FFFD; rows that it does not modify keep their original bytes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

KEY_TYPE = "struct<doc_id: bigint, edition: bigint>"


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from Parquet."""
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def sanitize_text(text: Column) -> Column:
    """Replace null ``text`` with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def sanitized_text_column() -> Column:
    """Return the ``text`` column as non-null, valid UTF-8."""
    return sanitize_text(col("text")).alias("text")


def _row_key() -> Column:
    """Build a join key from the id and text hash, since ids alone may be null or duplicated."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(sanitized_text_column()).alias("edition")).alias(
        "key"
    )


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` for every row."""
    return docs_df.select(col("doc_id").cast("bigint"), sanitized_text_column())


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select a non-null ``key`` and ``text`` for every row."""
    return docs_df.select(_row_key(), sanitized_text_column())


def select_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select each row's join ``key`` and pack its original columns into a ``row`` struct."""
    return docs_df.select(
        _row_key().cast(KEY_TYPE).alias("key"), struct("*").alias("row")
    )


def join_findings(docs_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Left-join ``select_keyed_rows(docs_df)`` with ``findings_df`` on ``key``."""
    return select_keyed_rows(docs_df).join(findings_df, "key", "left")


def with_text(row: Column, text: Column, columns: list[str]) -> Column:
    """Replace ``text`` in the ``row`` struct and update ``n_chars`` if it is in ``columns``."""
    row = row.withField("text", text)
    return row.withField("n_chars", length(text)) if "n_chars" in columns else row
