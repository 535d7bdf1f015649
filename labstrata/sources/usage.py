"""Ingestion of the cloud provider's folder of usage CSV files."""

from pyspark.sql import DataFrame

from labstrata.functions.times import utc_sql
from labstrata.operators.cleaning import any_populated, strip_cells
from labstrata.operators.rows import union_all
from labstrata.sources.csv_files import (
    BadExport,
    list_csv_files,
    group_files_by_layout,
    keep_as_csv,
    read_csv_columns,
)
from labstrata.sources.schemas import SOURCES, USAGE_COLUMNS
from labstrata.warehouse import Layer, Table, Warehouse
from labstrata.warehouse.files import Folder

LANDED_USAGE = Table("usage_report", Layer.LANDING, SOURCES["usage_report"].ddl)

_FILE_METADATA_EXPRS = (
    "_metadata.file_name AS file_name",
    f"{utc_sql('_metadata.file_modification_time')} AS delivered_at",
)


def ingest_usage_folder(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Reload the untyped landing table from all CSV files in ``source_dir`` and return its rows.

    All files must have the same headers, ignoring case and order. Each row records its source
    file's name as ``file_name`` and modification time as ``delivered_at``.
    """
    spark = warehouse.spark
    folder = Folder(spark, source_dir)
    dfs, column_sets = [], set()
    for layout, files in group_files_by_layout(
        spark, folder, list_csv_files(folder)
    ).items():
        normalized_layout = layout._replace(
            headers=tuple(header.lower() for header in layout.headers)
        )
        column_sets.add(frozenset(normalized_layout.headers))
        if len(column_sets) > 1:
            raise BadExport(
                f"the columns of {files[0]} differ from those of the other files"
            )
        column_mapping = {name: name for name in USAGE_COLUMNS}
        dfs.append(
            read_csv_columns(
                spark, files, normalized_layout, column_mapping, *_FILE_METADATA_EXPRS
            )
        )

    cleaned_df = strip_cells(
        union_all(dfs).filter(any_populated(USAGE_COLUMNS)), USAGE_COLUMNS
    )
    landing_table = warehouse.open(LANDED_USAGE)
    landing_table.reload(keep_as_csv(warehouse, LANDED_USAGE, cleaned_df))
    return landing_table.read()
