"""The six event bus consumers, each flattening one route's events into a staging table."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from labstrata.functions.json_fields import (
    get_json_field,
    object_size,
    parse_numbers_as_strings,
    get_staging_text,
)
from labstrata.functions.times import instant, utc_now
from labstrata.sources.schemas import SOURCES, string_columns_ddl
from labstrata.staging.sites import STAGED_SITES, report_sort_key, explode_site_reports
from labstrata.streaming import routes
from labstrata.streaming.jobs import (
    Sink,
    Streams,
    insert_if_absent,
    merge_winners,
    make_dead_letter_sink,
)
from labstrata.warehouse import Layer, Table


@dataclass(frozen=True)
class TextField:
    """An event field extracted as a string, defaulting to ``absent`` if it is missing."""

    path: str
    absent: str = ""

    def column(self) -> Column:
        """Extract the field from the ``detail`` and ``_verbatim`` columns."""
        return get_staging_text("detail", "_verbatim", f"$.{self.path}", self.absent)


class NestedTextField(TextField):
    """A nested field that is null unless its optional parent is a non-empty JSON object."""

    def column(self) -> Column:
        parent_path = self.path.rpartition(".")[0]
        return when(object_size("_verbatim", f"$.{parent_path}") > 0, super().column())


class JsonField(TextField):
    """An event field extracted as a JSON string."""

    def column(self) -> Column:
        return get_json_field("detail", f"$.{self.path}", self.absent)


def dead_letter_table(name: str) -> Table:
    """Define a dead-letter table that stores rejected events unchanged so they can be replayed."""
    return Table(
        name, Layer.REPORTS, f"{SOURCES['bus_events'].ddl}, route string, reason string"
    )


def _consume(
    streams: Streams, events: DataFrame, route: routes.Route, write_batch: Sink
) -> StreamingQuery:
    """Send a route's accepted events to ``write_batch`` and the rest to its dead-letter table."""
    dead_letters = streams.warehouse.open(
        dead_letter_table(f"dead_letters_{route.name}")
    )

    def write_accepted(accepted_df: DataFrame, label: str) -> None:
        write_batch(
            accepted_df.select("event_id", "event_time", "detail").distinct(), label
        )

    sink = make_dead_letter_sink(write_accepted, dead_letters)
    return streams.start(
        routes.classify_events(events.filter(route.condition)), route.name, sink
    )


@dataclass(frozen=True)
class Consumer:
    """Writes each accepted event of a route exactly once, as one row of string columns."""

    route: routes.Route
    fields: Mapping[str, TextField]
    source_suffix: str = ""

    @cached_property
    def table(self) -> Table:
        """The route's staging table."""
        ddl = f"""event_id string, event_time timestamp_ntz, {string_columns_ddl(self.fields)},
            load_datetime timestamp_ntz, record_source string, event_date date"""
        return Table(self.route.name, Layer.EVENTS, ddl, key=("event_id",))

    def flatten(self, events: DataFrame) -> DataFrame:
        """Flatten accepted events into staging rows."""
        columns = {
            **{name: field.column() for name, field in self.fields.items()},
            "load_datetime": instant(utc_now()),
            "record_source": lit(self.route.record_source + self.source_suffix),
            "event_date": expr("CAST(event_time AS date)"),
        }
        parsed_df = events.withColumn("_verbatim", parse_numbers_as_strings("detail"))
        return parsed_df.withColumns(columns).selectExpr(*self.table.schema.names)

    def start(self, streams: Streams, events: DataFrame) -> StreamingQuery:
        """Start a streaming query that stages the ``events`` matching this route."""
        target = streams.warehouse.open(self.table)

        def write_batch(accepted_df: DataFrame, label: str) -> None:
            insert_if_absent(target, self.flatten(accepted_df), label, "event_date")

        return _consume(streams, events, self.route, write_batch)


WORKFLOW_STATES = Consumer(
    routes.WORKFLOW_STATES,
    {
        "portal_run_id": TextField("portalRunId"),
        "status": TextField("status"),
        "state_timestamp": TextField("timestamp"),
        "workflow_name": TextField("workflowName"),
        "workflow_version": TextField("workflowVersion"),
        "workflow_run_name": TextField("workflowRunName"),
        "libraries": JsonField("linkedLibraries", absent="{}"),
    },
)
FASTQ_STATES = Consumer(
    routes.FASTQ_STATES,
    {
        "record_id": TextField("id", absent="None"),
        "status": TextField("status"),
        "instrument_run_id": TextField("instrumentRunId"),
        "library_id": TextField("library.libraryId"),
        "lane": TextField("lane"),
        "index_sequence": TextField("index"),
        "is_valid": TextField("isValid"),
        "platform": TextField("platform"),
        "center": TextField("center"),
        "read_count": TextField("readCount"),
        "base_count_est": TextField("baseCountEst"),
        "readset_r1": NestedTextField("readSet.r1.ingestId"),
        "readset_r1_rawmd5": NestedTextField("readSet.r1.rawMd5sum"),
        "readset_r1_gzbytes": NestedTextField("readSet.r1.gzipCompressionSizeInBytes"),
        "readset_r2": NestedTextField("readSet.r2.ingestId"),
        "readset_r2_rawmd5": NestedTextField("readSet.r2.rawMd5sum"),
        "readset_r2_gzbytes": NestedTextField("readSet.r2.gzipCompressionSizeInBytes"),
        "qc_insert_size_estimate": NestedTextField("qc.insertSizeEstimate"),
        "qc_raw_wgs_coverage_estimate": NestedTextField("qc.rawWgsCoverageEstimate"),
        "qc_r1_q20_fraction": NestedTextField("qc.r1Q20Fraction"),
        "qc_r2_q20_fraction": NestedTextField("qc.r2Q20Fraction"),
        "qc_r1_gc_fraction": NestedTextField("qc.r1GcFraction"),
        "qc_r2_gc_fraction": NestedTextField("qc.r2GcFraction"),
        "qc_duplication_fraction_estimate": NestedTextField(
            "qc.duplicationFractionEstimate"
        ),
    },
)
SEQUENCE_STATES = Consumer(
    routes.SEQUENCE_STATES,
    {
        "record_id": TextField("id"),
        "status": TextField("status"),
        "instrument_run_id": TextField("instrumentRunId"),
        "start_time": TextField("startTime"),
        "end_time": TextField("endTime"),
        "samplesheet_name": TextField("sampleSheetName"),
    },
)
LIBRARY_LINKING = Consumer(
    routes.LIBRARY_LINKING,
    {
        "record_id": TextField("sequenceRecordId"),
        "instrument_run_id": TextField("instrumentRunId"),
        "sequence_run_id": TextField("sequenceRunId"),
        "link_timestamp": TextField("timeStamp"),
        "libraries": JsonField("linkedLibrary", absent="{}"),
    },
)
LIBRARY_METADATA = Consumer(
    routes.LIBRARY_METADATA,
    {
        "record_id": TextField("refId", absent="None"),
        "action": TextField("action", absent="None"),
        "library_id": TextField("data.libraryId"),
        "phenotype": TextField("data.phenotype"),
        "workflow": TextField("data.workflow"),
        "quality": TextField("data.quality"),
        "library_type": TextField("data.type"),
        "assay": TextField("data.assay"),
        "coverage": TextField("data.coverage"),
        "override_cycles": TextField("data.overrideCycles"),
        "sample_record_id": TextField("data.sample"),
        "subject_record_id": TextField("data.subject"),
    },
    source_suffix=":library",
)
CONSUMERS = (
    WORKFLOW_STATES,
    FASTQ_STATES,
    SEQUENCE_STATES,
    LIBRARY_LINKING,
    LIBRARY_METADATA,
)


def land_variant_sites(streams: Streams, events: DataFrame) -> StreamingQuery:
    """Upsert the earliest report per run and site, even if reports arrive out of order."""
    target = streams.warehouse.open(STAGED_SITES)

    def write_batch(accepted_df: DataFrame, label: str) -> None:
        merge_winners(
            target,
            explode_site_reports(accepted_df),
            label,
            report_sort_key(),
            first_wins=True,
        )

    return _consume(streams, events, routes.VARIANT_SITES, write_batch)
