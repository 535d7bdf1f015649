"""Helpers for creating source tables and comparing results."""

import csv
import json
import math
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labstrata.sources import sheets
from labstrata.sources.schemas import SOURCES

parse_timestamp = datetime.fromisoformat


def _create_arrow_table(ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, ddl, rows):
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    return spark.createDataFrame(
        _create_arrow_table(ddl, rows), StructType.fromDDL(ddl)
    )


def write_sources(source_dir, **tables):
    """Append the rows to each named source table as a Parquet file and return the source directory."""
    for name, rows in tables.items():
        table_dir = Path(source_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _create_arrow_table(SOURCES[name].ddl, rows),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(source_dir)


def write_export(path, headers, *rows, line_end="\r\n"):
    """Write a spreadsheet-style CSV export, padding short rows with empty cells."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        padded_rows = ([*row, *[""] * (len(headers) - len(row))] for row in rows)
        csv.writer(file, lineterminator=line_end).writerows([headers, *padded_rows])
    return str(path)


def get_tab_headers(tab):
    """Return one header per column in the given tab of the tracking workbook."""
    headers = {name: header for header, name in sheets.TRACKING_HEADERS.items()}
    return [
        header
        for name, header in headers.items()
        if name not in sheets.get_missing_columns(tab)
    ]


def values(df, *columns):
    """Collect columns (all by default) into a Counter of tuples, or of scalars for a single column."""
    rows = df.select(*(columns or df.columns)).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def run_sql(source_dir, query):
    """Run a DuckDB query over a directory of source tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _normalize_value(column, value):
    """Normalize `libraries` JSON and round costs, so formatting and summation order are ignored."""
    if column == "libraries":
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    if column.endswith("_cost") and isinstance(value, float):
        # Amounts often fall exactly on a decimal rounding boundary; dividing by pi avoids these ties.
        return round(value / math.pi, 6)
    return value


def _normalize_row(columns, row):
    return tuple(
        _normalize_value(name, value) for name, value in zip(columns, row, strict=True)
    )


def assert_matches_sql(rows, source_dir, query):
    """Assert that collected rows match the query result on the query's columns, ignoring row order."""
    columns, expected_rows = run_sql(source_dir, query)
    actual = Counter(
        _normalize_row(columns, [row[name] for name in columns]) for row in rows
    )
    expected = Counter(_normalize_row(columns, row) for row in expected_rows)
    unexpected, missing = (
        sorted(diff, key=str)[:3] for diff in (actual - expected, expected - actual)
    )
    assert (
        not unexpected and not missing
    ), f"{columns}\nsurplus: {unexpected}\nmissing: {missing}"


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
