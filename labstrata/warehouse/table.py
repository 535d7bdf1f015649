"""Table definitions: layer, schema and primary key."""

import json
from dataclasses import asdict, dataclass
from enum import StrEnum
from functools import cached_property

from pyspark.sql.types import StructType


class Layer(StrEnum):
    """The warehouse layer a table belongs to, which also names its top-level folder."""

    LANDING = "landing"
    REPLICA = "replica"
    EVENTS = "events"
    LISTS = "lists"
    STAGING = "staging"
    VAULT = "vault"
    MART = "mart"
    REPORTS = "reports"


@dataclass(frozen=True)
class Table:
    """A table definition that every write must conform to.

    Attributes:
        ddl: column names and types, as in ``CREATE TABLE``.
        key: the primary key columns, if any.
        nullable_key: whether null is treated as a regular key value.
        split_by: the partition column for a group of similar tables loaded by one job. Each
            partition is stored in its own folder and can be read independently.
        looked_up_by: columns used for point lookups. They are written with Parquet Bloom
            filters, so a lookup skips nearly all of the table.
    """

    name: str
    layer: Layer
    ddl: str
    key: tuple[str, ...] = ()
    nullable_key: bool = False
    split_by: str | None = None
    looked_up_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        """The declared schema; parsing the DDL requires an active Spark session."""
        return StructType.fromDDL(self.ddl)

    def to_json(self) -> str:
        """Serialize the table definition to the JSON recorded with every commit."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str | bytes) -> "Table":
        """Deserialize a table definition produced by ``to_json``."""
        fields = json.loads(text)
        tuples = {
            name: tuple(value)
            for name, value in fields.items()
            if isinstance(value, list)
        }
        return cls(**{**fields, **tuples, "layer": Layer(fields["layer"])})
