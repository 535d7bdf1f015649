"""Parse the ``name:value|name:value`` metadata on the cloud provider's usage records."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    get,
    lit,
    regexp_extract,
    rlike,
    when,
)

# Patterns for the "reference" value: a full workflow run name, or any text followed by a UUID.
RUN_REFERENCE = (
    r"(?s)^([^-]+)--([^-]+)--(.+)--(.+)--([0-9]{8}[A-Za-z0-9]{8})-([0-9a-fA-F-]{36})\z"
)
UUID_REFERENCE = r"(?s)^(.*)-([0-9a-fA-F-]{36})\z"
RUN_REFERENCE_PARTS = (
    "ref_domain",
    "ref_type",
    "workflow_name",
    "workflow_version",
    "portal_run_id",
)


def _extract_group(text: Column | str, pattern: str, group: int) -> Column:
    """Extract a capture group, or null if empty. Unlike ``nullif``, this runs the regex once."""
    return get(array_remove(array(regexp_extract(text, pattern, group)), ""), 0)


def has_metadata_key(metadata: Column | str, key: str) -> Column:
    """Check whether the metadata contains ``key``, with or without a value."""
    return rlike(metadata, lit(rf"(?:^|\|){re.escape(key)}(?:[:|]|\z)"))


def get_metadata_value(metadata: Column | str, key: str) -> Column:
    """Return the last value for ``key``, or null if that value is empty or the key is missing.

    An entry without a colon is treated as both the key and the value.
    """
    key = re.escape(key)
    return _extract_group(
        metadata, rf"(?s)^(?:.*\|)?(?:{key}:|(?={key}(?:\||\z)))([^|]*)", 1
    )


def extract_run_reference_part(reference: Column | str, part: str) -> Column:
    """Extract one of ``RUN_REFERENCE_PARTS`` from a full workflow run name, otherwise null."""
    return _extract_group(reference, RUN_REFERENCE, RUN_REFERENCE_PARTS.index(part) + 1)


def parse_reference_fields(
    metadata: Column | str, reference: Column | str
) -> dict[str, Column]:
    """Classify the format of a usage record's workflow run reference and extract its fields."""
    is_run_reference = rlike(reference, lit(RUN_REFERENCE))
    has_uuid_suffix = rlike(reference, lit(UUID_REFERENCE))
    return {
        **{
            part: extract_run_reference_part(reference, part)
            for part in RUN_REFERENCE_PARTS
        },
        "ref_format": when(is_run_reference, "workflow_run")
        .when(has_uuid_suffix, "uuid_only")
        .when(has_metadata_key(metadata, "reference"), "unknown")
        .otherwise("no_reference"),
        "reference_raw": when(
            has_uuid_suffix & ~is_run_reference,
            regexp_extract(reference, UUID_REFERENCE, 1),
        ),
        "ref_uuid": _extract_group(reference, UUID_REFERENCE, 2),
    }
