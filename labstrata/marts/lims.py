"""The denormalized library (LIMS) table and its curation and accreditation subsets."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from labstrata.functions import identifiers as ids
from labstrata.operators.cleaning import (
    SHEET_PLACEHOLDERS,
    remove_line_breaks,
    strip_cells,
)
from labstrata.operators.joins import lookup, matching, prefilter_by_keys, without
from labstrata.operators.ranking import first_per_key, last_per_key, nulls_first_key
from labstrata.operators.rows import union_all
from labstrata.plans.model import full_refresh, sql_view, view
from labstrata.sources.schemas import SOURCES, string_columns_ddl
from labstrata.staging.lists import curated_lists
from labstrata.vault.effectivity import current_ids
from labstrata.vault.hubs import sequencing_run_hub
from labstrata.vault.libraries import TRACKING_ATTRIBUTES, tracking_attributes
from labstrata.vault.links import library_sequencing_run_link
from labstrata.vault.sequencing import finished_runs
from labstrata.warehouse import Layer, Table

SEQUENCING_KEY = ("library_id", "sequencing_run_id")

# Maps each ID column to its name in the mart, in output column order.
ID_COLUMNS = {
    "subject_id": "internal_subject_id",
    "external_subject_id": "external_subject_id",
    "sample_id": "sample_id",
    "external_sample_id": "external_sample_id",
    "experiment_id": "experiment_id",
    "project_name": "project_id",
    "project_owner": "owner_id",
}
DESCRIPTION_DDL = string_columns_ddl([*ID_COLUMNS.values(), *TRACKING_ATTRIBUTES])

# Exclusion and inclusion criteria for review by the curation team.
UNCURATED_TYPES = ("10X", "BiModal", "exome", "Exome", "MeDIP", "Metagenm", "MethylSeq")
UNCURATED_ASSAYS = ("BM-5L", "BM-6L", "CRISPR", "MeDIP", "Takara")
UNCURATED_ASSAY_FAMILY = "10X"
CURATED_WORKFLOWS = ("research", "clinical", "control", "manual", "germline only")

# The curated lists that define accreditation cohorts, and the one that allows external libraries.
COHORTS = ("clinical", "control_germline", "control_somatic", "ptc")
EXTERNAL_COHORT = "control_somatic"

LIMS = Table(
    "mart_lims",
    Layer.MART,
    f"""library_id string, sequencing_run_id string, sequencing_run_date date,
    alias_library_id string, {DESCRIPTION_DDL}, load_datetime timestamp_ntz""",
    key=SEQUENCING_KEY,
    nullable_key=True,
    looked_up_by=(*SEQUENCING_KEY, "internal_subject_id", "sample_id"),
)
EXTERNAL_LIMS = replace(LIMS, name="mart_external_lims")
EXTERNAL_REGISTER = Table(
    "external_register",
    Layer.LISTS,
    f"{SOURCES['external_sequencing'].ddl}, base_library_id string",
)
ACCREDITATION = Table(
    "mart_accreditation",
    Layer.MART,
    f"label string, {LIMS.ddl}",
    key=("label", *SEQUENCING_KEY),
)


def flatten(
    sequencings: DataFrame, current: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Deduplicate by base library and run, then join the current IDs and latest attributes.

    If a library appears on a run under several IDs, the longest alias (the latest top-up or rerun)
    is kept and used as the join key for the IDs and attributes.
    """
    normalized = sequencings.selectExpr(
        "library_id AS original", "sequencing_run_id"
    ).withColumns(
        {
            "library_id": ids.library_id("original"),
            "alias_library_id": when(ids.is_library_alias("original"), col("original")),
        }
    )
    sort_key = nulls_first_key("-coalesce(length(alias_library_id), 0)", "original")
    deduplicated = first_per_key(normalized, SEQUENCING_KEY, sort_key)

    attribute_history = attributes.select(
        "library_id", *TRACKING_ATTRIBUTES, "load_datetime"
    )
    latest = last_per_key(attribute_history, ["library_id"], col("load_datetime"))
    libraries = current.withColumnsRenamed(ID_COLUMNS).join(
        latest, "library_id", "full"
    )
    flat = lookup(
        deduplicated,
        libraries.withColumnRenamed("library_id", "original"),
        ["original"],
    )
    return flat.withColumn(
        "sequencing_run_date", ids.sequencing_run_date("sequencing_run_id")
    )


@full_refresh(
    LIMS, [library_sequencing_run_link, finished_runs, current_ids, tracking_attributes]
)
def flat_libraries(
    sequencings: DataFrame, runs: DataFrame, current: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return one row per library and non-failed sequencing run, with current IDs and attributes."""
    failed_runs = (
        runs.groupBy("sequencing_run_id")
        .agg(expr("bool_or(status IS NULL OR status = 'SUCCEEDED') AS usable"))
        .filter("NOT usable")
    )
    valid_sequencings = without(
        sequencings, failed_runs, ["sequencing_run_id"], unique=True
    )
    return flatten(valid_sequencings, current, attributes)


@full_refresh(EXTERNAL_REGISTER, ["external_sequencing", sequencing_run_hub])
def external_register(entries: DataFrame, own_runs: DataFrame) -> DataFrame:
    """Clean the external sequencing register and exclude internal runs entered by mistake."""
    columns = [*SEQUENCING_KEY, "accreditation_cohort"]
    cleaned = (
        remove_line_breaks(strip_cells(entries, columns, SHEET_PLACEHOLDERS), columns)
        .withColumn("sequencing_run_id", expr("nullif(sequencing_run_id, '')"))
        .withColumn("base_library_id", ids.library_id("library_id"))
        .filter("base_library_id IS NOT NULL")
    )
    return without(cleaned, own_runs, ["sequencing_run_id"], unique=True)


def _with_base_library_id(register: DataFrame) -> DataFrame:
    return register.withColumn("library_id", col("base_library_id"))


@full_refresh(EXTERNAL_LIMS, [external_register, current_ids, tracking_attributes])
def external_libraries(
    register: DataFrame, current: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return one row per library and run in the external register, using the LIMS schema."""
    earliest_date = expr("date(min(sequenced_at)) AS entered")
    dates = _with_base_library_id(register).groupBy(*SEQUENCING_KEY).agg(earliest_date)
    current = prefilter_by_keys(current, register, ["library_id"])
    attributes = prefilter_by_keys(attributes, register, ["library_id"])
    flat = lookup(flatten(register, current, attributes), dates, SEQUENCING_KEY)
    return flat.withColumn(
        "sequencing_run_date", coalesce("entered", "sequencing_run_date")
    )


@full_refresh(replace(LIMS, name="mart_curation"), [flat_libraries])
def curation_libraries(flat: DataFrame) -> DataFrame:
    """Filter libraries to the types, assays and workflows that the curation team reviews."""
    return flat.filter(
        ~flat.library_type.isin(*UNCURATED_TYPES)
        & ~flat.assay.isin(*UNCURATED_ASSAYS)
        & ~flat.assay.contains(UNCURATED_ASSAY_FAMILY)
        & flat.workflow.isin(*CURATED_WORKFLOWS)
    )


@sql_view(ACCREDITATION, [flat_libraries, curated_lists])
def accreditation_cohorts(flat: str, lists: str) -> str:
    """Select the labelled accreditation cohorts by joining on curated (library, run) pairs."""
    return f"""
        SELECT * FROM {flat} JOIN (
            SELECT DISTINCT list_name AS label, left_id AS library_id, right_id AS sequencing_run_id
            FROM {lists}
            WHERE list_name IN {COHORTS}
        ) USING (library_id, sequencing_run_id)"""


@view(
    replace(ACCREDITATION, name="mart_accreditation_with_external", nullable_key=True),
    [accreditation_cohorts, external_libraries, external_register],
)
def extended_cohorts(
    cohorts: DataFrame, external: DataFrame, register: DataFrame
) -> DataFrame:
    """Combine the accreditation cohorts with the register's external somatic controls."""
    enrolled = _with_base_library_id(register).filter(
        f"accreditation_cohort = '{EXTERNAL_COHORT}'"
    )
    controls = matching(external, enrolled, SEQUENCING_KEY).withColumn(
        "label", lit(EXTERNAL_COHORT)
    )
    combined = union_all(
        [cohorts.selectExpr("*", "0 AS rank"), controls.selectExpr("*", "1 AS rank")]
    )
    return first_per_key(combined, ACCREDITATION.key, col("rank"))
