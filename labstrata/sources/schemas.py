"""Source table schemas and their arrival timestamp columns."""

from collections.abc import Iterable
from typing import NamedTuple

TRACKING_COLUMNS = tuple(
    """library_id sample_id external_sample_id subject_id external_subject_id experiment_id
    project_name project_owner workflow phenotype library_type assay quality sample_source
    truseq_index coverage override_cycles run comments r_rna sample_name samplesheet_sample_id
    qpcr_id study""".split()
)
LIMS_COLUMNS = tuple(
    """illumina_id run run_date subject_id sample_id library_id external_subject_id
    external_sample_id external_library_id sample_name project_owner project_name
    project_custodian library_type assay override_cycles phenotype sample_source quality topup
    secondary_analysis workflow tags fastq number_fastqs results trello notes todo""".split()
)
USAGE_COLUMNS = tuple(
    """usage_id uc_name billable_account_id account_name account_type usage_context
    usage_context_type user_name product usage_type_description quantity usage_unit
    price_per_unit cost cost_unit category usage_timestamp cloud_region metadata
    billing_date""".split()
)


def string_columns_ddl(columns: Iterable[str], **type_overrides: str) -> str:
    """Build a DDL schema in which columns are strings unless specified in ``type_overrides``."""
    return ", ".join(f"{name} {type_overrides.get(name, 'string')}" for name in columns)


class Source(NamedTuple):
    """A source table's schema and point-in-time visibility rules.

    A historical load sees the rows whose ``arrival`` timestamp falls within its cutoff. A table
    without an arrival column is either always fully visible or ``present_only``: a current
    snapshot with no history. Models receive None for an ``optional`` table that is missing from
    the source directory.
    """

    ddl: str
    arrival: str | None = None
    present_only: bool = False
    optional: bool = False


_COMMENTS_TYPE = """array<struct<comment_id: string, comment_text: string, created_at: timestamp_ntz,
    created_by: string, updated_at: timestamp_ntz, is_deleted: boolean>>"""

OBJECT_EVENT_DDL = """
    s3_object_id string, event_type string, bucket string, object_key string, version_id string,
    event_time timestamp_ntz, size_bytes bigint, sha256 string, last_modified_date timestamp_ntz,
    e_tag string, storage_class string, sequencer string, is_delete_marker boolean,
    number_duplicate_events bigint, attributes string, deleted_date timestamp_ntz,
    deleted_sequencer string, number_reordered bigint, ingest_id string, is_current_state boolean,
    reason string, archive_status string, is_accessible boolean"""

SOURCES = {
    "object_events": Source(
        f"{OBJECT_EVENT_DDL}, landed_at timestamp_ntz", "landed_at"
    ),
    "portal_objects": Source(
        """id bigint, bucket string, object_key string, size_bytes bigint,
        last_modified_date timestamp_ntz, e_tag string, exported_at timestamp_ntz""",
        "exported_at",
    ),
    "tracking_sheet": Source(
        f"exported_at timestamp_ntz, sheet_name string, {string_columns_ddl(TRACKING_COLUMNS)}",
        "exported_at",
    ),
    "lims_sheet": Source(
        f"exported_at timestamp_ntz, {string_columns_ddl(LIMS_COLUMNS)}", "exported_at"
    ),
    "usage_report": Source(
        f"file_name string, delivered_at timestamp_ntz, {string_columns_ddl(USAGE_COLUMNS)}",
        "delivered_at",
    ),
    "bus_events": Source(
        """event_id string, detail_type string, event_source string, event_time timestamp_ntz,
        account_id string, cloud_region string, detail string""",
        "event_time",
    ),
    "library_changes": Source(
        """history_id bigint, op string, cdc_timestamp timestamp_ntz, record_id string,
        library_id string, phenotype string, workflow string, quality string, library_type string,
        assay string, coverage double, override_cycles string, sample_record_id string,
        subject_record_id string, project_record_ids array<string>""",
        "cdc_timestamp",
    ),
    "metadata_records": Source(
        """record_id string, model string, business_id string, external_sample_id string,
        origin_label string, full_name string, description string, email string,
        linked_record_ids array<string>""",
        present_only=True,
    ),
    "workflow_runs": Source(
        f"""run_record_id string, origin string, portal_run_id string, execution_id string,
        run_name string, run_comment string, workflow_name string, workflow_version string,
        code_version string, validation_state string, execution_engine string,
        started_at timestamp_ntz, ended_at timestamp_ntz, end_status string, input_json string,
        output_json string,
        libraries array<struct<
            library_id: string, association_date: timestamp_ntz, status: string>>,
        comments {_COMMENTS_TYPE},
        cost_entries array<struct<
            total_cost: string, compute_cost: string, license_cost: string, comment_text: string,
            ica_project: string, entered_at: timestamp_ntz>>,
        landed_at timestamp_ntz""",
        "landed_at",
    ),
    "workflow_states": Source(
        """state_id string, run_record_id string, status string, state_time timestamp_ntz,
        state_comment string,
        payload struct<payload_ref_id: string, payload_version: string, payload_data: string>,
        landed_at timestamp_ntz""",
        "landed_at",
    ),
    "sequencing_runs": Source(
        f"""sequence_id string, instrument_run_id string, sequence_run_id string, status string,
        start_time timestamp_ntz, end_time timestamp_ntz, reagent_barcode string,
        flowcell_barcode string, ica_project_id string, experiment_name string,
        libraries array<struct<
            association_id: string, library_id: string, association_date: timestamp_ntz,
            status: string>>,
        comments {_COMMENTS_TYPE},
        sample_sheets array<struct<
            sheet_id: string, sheet_name: string, association_status: string,
            association_timestamp: timestamp_ntz, sheet_content: string>>,
        landed_at timestamp_ntz""",
        "landed_at",
    ),
    "curated_pairs": Source(
        "list_name string, left_id string, right_id string, note string"
    ),
    "external_sequencing": Source(
        """entry_id bigint, library_id string, sequencing_run_id string, provider string,
        accreditation_cohort string, sequenced_at timestamp_ntz"""
    ),
    "portal_lab_metadata": Source(
        string_columns_ddl(TRACKING_COLUMNS[: TRACKING_COLUMNS.index("run")]),
        optional=True,
    ),
    "portal_lims_rows": Source(
        string_columns_ddl(LIMS_COLUMNS, run="int", run_date="date"), optional=True
    ),
}
