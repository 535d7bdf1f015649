"""Satellites for sequencing runs and for comments on workflow and sequencing runs.

All are appended using a watermark, so late-arriving rows with a timestamp behind the watermark are
skipped. ``quality.lateness`` measures how often that happens.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from labstrata.functions.hashing import fingerprint, hash_key, link_key
from labstrata.operators.rows import explode_structs, union_all
from labstrata.plans.load import Load
from labstrata.plans.model import APPEND, INSERT_NEW, incremental
from labstrata.vault.shapes import get_attribute_names, satellite
from labstrata.warehouse import Layer, Table

WORKFLOW_COMMENT_SOURCE = "workflow_manager_comment"
SEQUENCING_COMMENT_SOURCE = "sequence_run_manager_comment"

RUN_DETAILS = satellite(
    "sat_sequencing_run_detail",
    "sequencing_run_hk string, sequencing_run_id string",
    """sequence_id string, status string, start_time timestamp_ntz, end_time timestamp_ntz,
    reagent_barcode string, flowcell_barcode string, ica_project_id string, sequence_run_id string,
    experiment_name string""",
    key=["sequence_id"],
)
UNNAMED_RUNS = Table(
    "unnamed_sequencing_runs",
    Layer.REPORTS,
    """sequence_id string, sequence_run_id string, status string, end_time timestamp_ntz,
    load_datetime timestamp_ntz""",
    key=("sequence_id",),
)
LIBRARY_ASSOCIATIONS = satellite(
    "sat_library_run_association",
    "library_sequencing_run_hk string",
    "association_id string, association_date timestamp_ntz, status string",
)
SAMPLE_SHEETS = satellite(
    "sat_sample_sheets",
    "sequencing_run_hk string",
    """sheet_id string, sheet_name string, association_status string,
    association_timestamp timestamp_ntz, sheet_content string""",
)
RUN_COMMENTS = satellite(
    "sat_run_comments",
    "run_hk string",
    """comment_id string, comment_text string, created_at timestamp_ntz, created_by string,
    updated_at timestamp_ntz, is_deleted boolean""",
    split_by="record_source",
)


def _filter_named_runs(runs: DataFrame) -> DataFrame:
    named_runs = runs.filter("instrument_run_id IS NOT NULL")
    return named_runs.withColumnRenamed("instrument_run_id", "sequencing_run_id")


@incremental(UNNAMED_RUNS, INSERT_NEW, ["sequencing_runs"])
def unnamed_runs(load: Load, runs: DataFrame) -> DataFrame:
    """Report finished sequencing runs that are excluded because they have no instrument run ID."""
    return load.stamp(runs.filter("end_time IS NOT NULL AND instrument_run_id IS NULL"))


@incremental(RUN_DETAILS, INSERT_NEW, ["sequencing_runs"], reports=[unnamed_runs])
def finished_runs(load: Load, runs: DataFrame) -> DataFrame:
    """Return sequencing run details as of the end of each run, regardless of status."""
    rows = (
        _filter_named_runs(runs)
        .filter("end_time IS NOT NULL")
        .withColumn("sequencing_run_hk", hash_key("sequencing_run_id"))
        .withColumn("hash_diff", fingerprint(*get_attribute_names(RUN_DETAILS)))
    )
    return load.stamp(load.due(rows, "end_time"), "sequence_run_manager_sequence")


@incremental(LIBRARY_ASSOCIATIONS, APPEND, ["sequencing_runs"])
def library_associations(load: Load, runs: DataFrame) -> DataFrame:
    """Return the run service's associations between libraries and sequencing runs."""
    rows = (
        explode_structs(_filter_named_runs(runs), "libraries", "sequencing_run_id")
        .filter("library_id IS NOT NULL")
        .withColumn(
            "library_sequencing_run_hk", link_key("sequencing_run_id", "library_id")
        )
        .withColumn(
            "hash_diff", fingerprint(*get_attribute_names(LIBRARY_ASSOCIATIONS))
        )
    )
    pending = load.due_once(
        rows, "association_date", ["library_sequencing_run_hk", "hash_diff"]
    )
    return load.stamp(pending, "sequence_run_manager_libraryassociation")


@incremental(SAMPLE_SHEETS, APPEND, ["sequencing_runs"])
def sample_sheets(load: Load, runs: DataFrame) -> DataFrame:
    """Return the sample sheets attached to sequencing runs, including their JSON content."""
    rows = (
        explode_structs(_filter_named_runs(runs), "sample_sheets", "sequencing_run_id")
        .withColumn("sequencing_run_hk", hash_key("sequencing_run_id"))
        .withColumn(
            "hash_diff",
            fingerprint(*get_attribute_names(SAMPLE_SHEETS, but=["sheet_content"])),
        )
    )
    pending = load.due_once(
        rows, "association_timestamp", ["sequencing_run_hk", "hash_diff"]
    )
    return load.stamp(pending, "sequence_run_manager_samplesheet")


def _explode_comments(
    runs: DataFrame, run_id_col: str, source: str, exclude_from_hash: Sequence[str] = ()
) -> DataFrame:
    return explode_structs(runs, "comments", run_id_col).withColumns(
        {
            "run_hk": hash_key(run_id_col),
            "hash_diff": fingerprint(
                *get_attribute_names(RUN_COMMENTS, but=exclude_from_hash)
            ),
            "record_source": lit(source),
        }
    )


@incremental(RUN_COMMENTS, APPEND, ["workflow_runs", "sequencing_runs"])
def run_comments(
    load: Load, workflow_runs: DataFrame, sequencing_runs: DataFrame
) -> DataFrame:
    """Return new rows for the workflow run and sequencing run comment satellites."""
    workflow_comments = _explode_comments(
        workflow_runs, "portal_run_id", WORKFLOW_COMMENT_SOURCE
    )
    sequencing_comments = _explode_comments(
        _filter_named_runs(sequencing_runs),
        "sequencing_run_id",
        SEQUENCING_COMMENT_SOURCE,
        ["comment_text"],
    )
    comments_by_source = {
        WORKFLOW_COMMENT_SOURCE: workflow_comments,
        SEQUENCING_COMMENT_SOURCE: sequencing_comments,
    }
    pending = (
        load.of_member(source).due_once(rows, "created_at", ["run_hk", "hash_diff"])
        for source, rows in comments_by_source.items()
    )
    return load.stamp(union_all(pending))
