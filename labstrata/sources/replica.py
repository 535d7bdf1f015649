"""Load replicas of source system tables from CSV dumps, enforcing types and constraints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from labstrata.sources.csv_files import (
    BadExport,
    list_csv_files,
    csv_reader,
    read_csv_layout,
)
from labstrata.sources.schemas import OBJECT_EVENT_DDL
from labstrata.warehouse import Layer, Table, Warehouse
from labstrata.warehouse.files import Folder


@dataclass(frozen=True)
class Replica:
    """A replicated table and the allowed values for each of its enum columns."""

    table: Table
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def set_aside(self) -> Table:
        """The quarantine table for rows with an invalid enum value."""
        return replace(
            self.table, name=f"{self.table.name}_set_aside", layer=Layer.REPORTS
        )

    def is_allowed(self) -> Column:
        """Return a predicate that is true when every enum column has an allowed value."""
        is_valid = lit(True)
        for column, values in self.allowed.items():
            is_valid &= col(column).isin(*values).eqNullSafe(True)
        return is_valid


OBJECT_EVENTS = Replica(
    Table("object_events", Layer.REPLICA, OBJECT_EVENT_DDL, key=("s3_object_id",)),
    allowed={"event_type": ("Created", "Deleted", "Other")},
)


def load_replica(warehouse: Warehouse, replica: Replica, dump_path: str) -> DataFrame:
    """Reload a replica from a CSV file or directory and return its rows.

    A header mismatch in any file, a malformed value, or a null or duplicate key fails the load and
    leaves the existing data unchanged.
    """
    spark, table = warehouse.spark, replica.table
    folder = Folder(spark, dump_path)
    files = list_csv_files(folder)
    layout = read_csv_layout(folder, files[0])
    if list(layout.headers) != table.schema.names:
        raise BadExport(
            f"the header of {files[0]} is not {','.join(table.schema.names)}"
        )

    reader = csv_reader(spark, table.ddl, layout.line_end)
    df = reader.csv(files, mode="FAILFAST", enforceSchema=False)
    warehouse.open(replica.set_aside).reload(df.filter(~replica.is_allowed()))
    target = warehouse.open(table, check_key=True)
    target.reload(df.filter(replica.is_allowed()))
    return target.read()
