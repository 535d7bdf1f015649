"""Satellites for libraries and their related projects, contacts, subjects and individuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from labstrata.functions.hashing import hash_key, link_key
from labstrata.operators.cleaning import clean_whitespace
from labstrata.operators.ranking import first_per_key, last_per_key, nulls_last_key
from labstrata.operators.rows import union_all
from labstrata.operators.snapshots import filter_after_watermark
from labstrata.plans.load import Load
from labstrata.plans.model import APPEND, incremental
from labstrata.sources.schemas import string_columns_ddl
from labstrata.staging.lims import lims_history
from labstrata.staging.tracking import tracked_rows
from labstrata.vault.metadata_service import CHANGE_ORDER, current_libraries
from labstrata.vault.shapes import satellite

# Library attributes from each source, in the order in which the values are hashed.
SERVICE_ATTRIBUTES = ("workflow", "phenotype", "library_type", "assay", "quality")
LIMS_ATTRIBUTES = (*SERVICE_ATTRIBUTES, "sample_source")
TRACKING_ATTRIBUTES = (*LIMS_ATTRIBUTES, "truseq_index")
RUN_DETAIL_COLUMNS = tuple(
    "run override_cycles secondary_analysis number_fastqs fastq results notes trello".split()
)

# Maps each descriptive column to the metadata models it applies to.
MODELS_BY_ATTRIBUTE = {
    "full_name": ("project", "contact"),
    "description": ("project", "contact"),
    "email": ("contact",),
    "origin_label": ("individual",),
}

SERVICE_SATELLITE = satellite(
    "sat_library_service",
    "library_hk string",
    string_columns_ddl(["record_id", *SERVICE_ATTRIBUTES]),
    key=["record_id", "load_datetime"],
)
TRACKING_SATELLITE = satellite(
    "sat_library_tracking",
    "library_id string, library_hk string",
    string_columns_ddl(TRACKING_ATTRIBUTES),
    key=["library_id", "load_datetime"],
)
DAILY_SATELLITE = satellite(
    "sat_library_daily",
    "library_id string, run_date date, library_hk string",
    string_columns_ddl(LIMS_ATTRIBUTES),
    key=["library_id", "run_date"],
)
RUN_DAILY_SATELLITE = satellite(
    "sat_library_run_daily",
    "library_id string, run_date date, sequencing_run_id string, library_sequencing_run_hk string",
    string_columns_ddl(RUN_DETAIL_COLUMNS, run="int"),
    key=["library_id", "run_date"],
)
ENTITY_SATELLITES = satellite(
    "sat_metadata_entities",
    "model string, record_id string, entity_hk string",
    string_columns_ddl(MODELS_BY_ATTRIBUTE),
    key=["record_id", "load_datetime"],
    split_by="model",
)


@incremental(SERVICE_SATELLITE, APPEND, ["library_changes"])
def service_attributes(load: Load, changes: DataFrame) -> DataFrame:
    """Return new or changed library attributes from the metadata service."""
    library_cols = ["library_id", *SERVICE_ATTRIBUTES]
    current = current_libraries(
        changes.select("record_id", *CHANGE_ORDER, *library_cols)
    )
    rows = clean_whitespace(
        current.filter("library_id IS NOT NULL"), library_cols
    ).withColumns(
        {
            "library_hk": hash_key("library_id"),
            "hash_diff": hash_key("record_id", *SERVICE_ATTRIBUTES),
        }
    )
    return load.stamp(load.changed(rows, ["library_hk"]), "metadata_manager")


@incremental(TRACKING_SATELLITE, APPEND, [tracked_rows], news_only=True)
def tracking_attributes(load: Load, history: DataFrame) -> DataFrame:
    """Return each new combination of a library's latest attributes in the tracking workbook.

    A library's latest row only changes when an export stages a row for it, so all pending exports
    are processed in one batch: deduplicate by library and export, then keep the earliest row for
    each library and hash diff.
    """
    watermark = load.greatest()
    pending = filter_after_watermark(history, "load_datetime", watermark).filter(
        "library_id IS NOT NULL"
    )
    pending = pending.select(
        "library_id", "load_datetime", "record_source", *TRACKING_ATTRIBUTES
    )
    sort_key = nulls_last_key(*dict.fromkeys(["phenotype", *TRACKING_ATTRIBUTES]))
    candidates = first_per_key(pending, ["library_id", "load_datetime"], sort_key)
    candidates = candidates.withColumn("hash_diff", hash_key(*TRACKING_ATTRIBUTES))
    dedup_key = ["library_id", "hash_diff"]
    if load.stored is not None:
        candidates = union_all(
            [candidates, load.stored.select(*dedup_key, "load_datetime")]
        )
    earliest = first_per_key(candidates, dedup_key, col("load_datetime"))
    return filter_after_watermark(earliest, "load_datetime", watermark).withColumn(
        "library_hk", hash_key("library_id")
    )


def _deduplicate_daily_rows(
    load: Load, lims: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Deduplicate LIMS rows after the watermark by library and run date.

    Keeps the row that sorts last by sequencing run ID, then by ``attributes``.
    """
    dedup_key = ["library_id", "run_date"]
    pending = filter_after_watermark(lims, "load_datetime", load.greatest()).filter(
        "library_id IS NOT NULL"
    )
    pending = pending.select(
        *dedup_key, "load_datetime", "record_source", "illumina_id", *attributes
    )
    rows = last_per_key(pending, dedup_key, nulls_last_key("illumina_id", *attributes))
    return rows.withColumn("hash_diff", hash_key("run_date", *attributes))


@incremental(DAILY_SATELLITE, APPEND, [lims_history], news_only=True)
def daily_attributes(load: Load, lims: DataFrame) -> DataFrame:
    """Return LIMS attributes for each library and run date."""
    rows = _deduplicate_daily_rows(load, lims, LIMS_ATTRIBUTES)
    return rows.withColumn("library_hk", hash_key("library_id"))


def with_run_link_key(lims: DataFrame) -> DataFrame:
    """Add the library-to-run link hash key and rename ``illumina_id`` to ``sequencing_run_id``."""
    keyed = lims.withColumn(
        "library_sequencing_run_hk", link_key("illumina_id", "library_id")
    )
    return keyed.withColumnRenamed("illumina_id", "sequencing_run_id")


@incremental(RUN_DAILY_SATELLITE, APPEND, [lims_history], news_only=True)
def daily_run_details(load: Load, lims: DataFrame) -> DataFrame:
    """Return LIMS sequencing run details for each library and run date."""
    return with_run_link_key(
        _deduplicate_daily_rows(
            load, lims.filter("illumina_id IS NOT NULL"), RUN_DETAIL_COLUMNS
        )
    )


@incremental(ENTITY_SATELLITES, APPEND, ["metadata_records"])
def entity_attributes(load: Load, records: DataFrame) -> DataFrame:
    """Return new or changed rows for the project, contact, subject and individual satellites."""
    entities = records.filter(
        "model IN ('project', 'contact', 'subject', 'individual') AND business_id IS NOT NULL"
    )
    attribute_exprs = {
        name: when(col("model").isin(*models), col(name))
        for name, models in MODELS_BY_ATTRIBUTE.items()
    }
    rows = clean_whitespace(
        entities.withColumns(attribute_exprs), ["business_id", *MODELS_BY_ATTRIBUTE]
    )
    rows = rows.withColumns(
        {
            "entity_hk": hash_key("business_id"),
            "hash_diff": hash_key("record_id", *MODELS_BY_ATTRIBUTE),
            "record_source": expr("'metadata_manager_' || model"),
        }
    )
    return load.stamp(load.changed(rows, ["model", "entity_hk"]))
