"""Event bus route definitions and validation rules for routed events."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, try_parse_json, when

from labstrata.functions.json_fields import (
    allow_duplicate_keys,
    is_json_object,
    object_size,
    get_string_field,
)


class Route(NamedTuple):
    """A routing rule that matches one event type from one source."""

    name: str
    detail_type: str
    event_source: str

    @property
    def condition(self) -> str:
        """The SQL predicate that matches this route's events."""
        return f"detail_type = '{self.detail_type}' AND event_source = '{self.event_source}'"

    @property
    def record_source(self) -> str:
        """The ``record_source`` value for rows ingested through this route."""
        return f"{self.event_source}:{self.detail_type}"


WORKFLOW_STATES = Route(
    "workflow_states", "WorkflowRunStateChange", "lab.workflowmanager"
)
FASTQ_STATES = Route("fastq_states", "FastqStateChange", "lab.fastqmanager")
SEQUENCE_STATES = Route(
    "sequence_states", "SequenceRunStateChange", "lab.sequencerunmanager"
)
LIBRARY_LINKING = Route(
    "library_linking", "SequenceRunLibraryLinkingChange", "lab.sequencerunmanager"
)
LIBRARY_METADATA = Route(
    "library_metadata", "MetadataStateChange", "lab.metadatamanager"
)
VARIANT_SITES = Route(
    "variant_sites", "VariantMonitoringResult", "lab.variantmonitoring"
)

ROUTES = (
    WORKFLOW_STATES,
    FASTQ_STATES,
    SEQUENCE_STATES,
    LIBRARY_LINKING,
    LIBRARY_METADATA,
    VARIANT_SITES,
)


def classify_events(events: DataFrame) -> DataFrame:
    """Add each event's ``route`` (null if unmatched) and ``reason`` (null unless rejected)."""
    allow_duplicate_keys(events.sparkSession)
    when_clauses = " ".join(
        f"WHEN {route.condition} THEN '{route.name}'" for route in ROUTES
    )
    is_fastq = expr(FASTQ_STATES.condition)
    is_metadata = expr(LIBRARY_METADATA.condition)
    is_library_model = (
        get_string_field("_document", "$.model")
        .rlike(r"(?i)^library\z")
        .eqNullSafe(True)
    )
    rejection_reason = (
        when(isnull("route"), None)
        .when(~is_json_object("detail"), "detail is not a JSON object")
        .when(
            is_fastq & (object_size("_document", "$.library") < 0),
            "library is not an object",
        )
        .when(is_metadata & ~is_library_model, "model is not library")
        .when(
            is_metadata & (object_size("_document", "$.data") < 1),
            "data is not a filled object",
        )
    )
    parsed_detail = when(is_fastq | is_metadata, try_parse_json("detail"))
    return (
        events.withColumns(
            {"route": expr(f"CASE {when_clauses} END"), "_document": parsed_detail}
        )
        .withColumn("reason", rejection_reason)
        .drop("_document")
    )
