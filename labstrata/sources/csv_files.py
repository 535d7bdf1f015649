"""Lossless reading and writing of RFC 4180 CSV.

Fields may contain line breaks, so files are not splittable across tasks. Deliver large exports as
directories of multiple files; every reader here accepts either form.
"""

import csv
import io
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from labstrata.session import map_concurrently
from labstrata.sources.schemas import string_columns_ddl
from labstrata.warehouse import Table, Warehouse
from labstrata.warehouse.files import Folder

TYPICAL_HEADER_BYTES = 16384
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class BadExport(ValueError):
    """Raised when an export is missing or does not have the expected headers or row count."""


class CsvLayout(NamedTuple):
    """The headers and line separator detected from a CSV file's header row."""

    headers: tuple[str, ...]
    line_end: str


def list_csv_files(folder: Folder) -> list[str]:
    """List the non-empty .csv files, raising ``BadExport`` if there are none."""
    files = folder.files(".csv")
    if not files:
        raise BadExport(f"no CSV file at {folder.path}")
    return files


def read_csv_layout(folder: Folder, file: str) -> CsvLayout:
    """Read a file's raw headers and line separator, preserving blank and duplicate names."""
    read_size = TYPICAL_HEADER_BYTES
    while True:
        head_bytes = folder.read_bytes(file, read_size)
        buffer = io.StringIO(
            head_bytes.decode("utf-8-sig", errors="replace"), newline=""
        )
        headers = next(csv.reader(buffer), [])
        header_line = buffer.getvalue()[: buffer.tell()]
        if len(head_bytes) < read_size or len(header_line) < len(buffer.getvalue()):
            return CsvLayout(
                tuple(headers), header_line[len(header_line.rstrip("\r\n")) :] or "\n"
            )
        read_size *= 2


def group_files_by_layout(
    spark: SparkSession, folder: Folder, files: Sequence[str]
) -> dict[CsvLayout, list[str]]:
    """Group files by layout so that each group can be read in one scan."""
    files_by_layout = defaultdict(list)
    layouts = map_concurrently(spark, lambda file: read_csv_layout(folder, file), files)
    for file, layout in zip(files, layouts, strict=True):
        files_by_layout[layout].append(file)
    return files_by_layout


def csv_reader(spark: SparkSession, ddl: str, line_sep: str = "\n") -> DataFrameReader:
    """Return a reader that parses unquoted empty fields as null and quoted ones as ''."""
    # Spark reads both as null unless ``nullValue`` is overridden, so use a sentinel that is not in
    # the data. Setting ``lineSep`` stops Spark from normalizing line breaks inside fields.
    options = {"multiLine": True, "lineSep": line_sep, "nullValue": uuid.uuid4().hex}
    return spark.read.schema(ddl).options(**CSV_OPTIONS, **options)


def read_csv_columns(
    spark: SparkSession,
    files: Sequence[str],
    layout: CsvLayout,
    header_to_column: Mapping[str, str],
    *extra_exprs: str,
) -> DataFrame:
    """Read the columns in ``header_to_column`` as strings, renamed according to the mapping.

    Columns with a blank, duplicate or unmapped header are dropped. A target column with no matching
    header raises ``BadExport``. ``extra_exprs`` are SQL expressions for extra columns.
    """
    columns: list[str] = []
    for index, header in enumerate(layout.headers):
        name = header_to_column.get(header.strip())
        columns.append(name if name and name not in columns else f"_dropped_{index}")
    if missing := [
        header for header, name in header_to_column.items() if name not in columns
    ]:
        raise BadExport(f"{files[0]} lacks the headers {missing}")
    raw_df = csv_reader(spark, string_columns_ddl(columns), layout.line_end).csv(
        list(files)
    )
    return raw_df.selectExpr(*dict.fromkeys(header_to_column.values()), *extra_exprs)


def write_csv(rows: DataFrame, path: str, *partition_columns: str) -> None:
    """Write CSV that round-trips through ``csv_reader``, partitioned by ``partition_columns``."""
    writer = rows.write.options(
        **CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    writer.partitionBy(*partition_columns).csv(path, lineSep="\n")


def keep_as_csv(warehouse: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    """Write an ingestion run's cleaned rows as CSV under ``exports/`` and read them back."""
    path = warehouse.path("exports", table.name, uuid.uuid4().hex)
    write_csv(rows.selectExpr(*table.schema.names), path)
    return csv_reader(warehouse.spark, table.ddl).csv(path)
