"""Shared schema builders for Data Vault hubs, links and satellites."""

from collections.abc import Sequence

from labstrata.sources.schemas import string_columns_ddl
from labstrata.warehouse import Layer, Table

# Record sources for keys that come from multiple source systems.
LAB_SOURCE = "lab"
OBJECT_STORE_SOURCE = "s3"
WORKFLOW_SYSTEMS_SOURCE = "portal_workflow_manager"

_AUDIT_DDL = "load_datetime timestamp_ntz, record_source string"


def hub(
    name: str, columns: Sequence[str], key: Sequence[str], split_by: str | None = None
) -> Table:
    """Define a hub table. ``columns`` lists its business key and hash key columns."""
    ddl = (
        f"{string_columns_ddl(columns)}, {_AUDIT_DDL}, last_seen_datetime timestamp_ntz"
    )
    return Table(name, Layer.VAULT, ddl, tuple(key), split_by=split_by)


def link(
    name: str,
    business_keys: Sequence[str],
    hash_keys: Sequence[str],
    split_by: str | None = None,
) -> Table:
    """Define a link table. Business keys are stored alongside hash keys to avoid hub joins."""
    ddl = f"{string_columns_ddl([*business_keys, *hash_keys])}, {_AUDIT_DDL}"
    return Table(name, Layer.VAULT, ddl, tuple(business_keys), split_by=split_by)


def satellite(
    name: str,
    parent_key_ddl: str,
    attributes_ddl: str,
    key: Sequence[str] = (),
    nullable_key: bool = False,
    split_by: str | None = None,
) -> Table:
    """Define a satellite table from the DDL of its parent key and attribute columns."""
    ddl = f"{parent_key_ddl}, {_AUDIT_DDL}, hash_diff string, {attributes_ddl}"
    return Table(name, Layer.VAULT, ddl, tuple(key), nullable_key, split_by)


def get_attribute_names(table: Table, but: Sequence[str] = ()) -> list[str]:
    """Return a satellite's attribute names in schema order, excluding those in ``but``."""
    names = table.schema.names
    return [name for name in names[names.index("hash_diff") + 1 :] if name not in but]
