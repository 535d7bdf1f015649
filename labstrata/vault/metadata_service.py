"""Helpers for resolving metadata service record IDs to business IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from labstrata.operators.joins import disable_broadcast
from labstrata.operators.ranking import last_per_key, nulls_first_key

CHANGE_ORDER = ("cdc_timestamp", "history_id")

# Maps each metadata model to the sheet column that corresponds to its business ID.
ENTITY_BY_MODEL = """CASE model
    WHEN 'sample' THEN 'sample_id'
    WHEN 'individual' THEN 'subject_id'
    WHEN 'subject' THEN 'external_subject_id'
    WHEN 'project' THEN 'project_name'
    WHEN 'contact' THEN 'project_owner'
END"""
IS_EXTERNAL = "entity IN ('external_sample_id', 'external_subject_id')"


def current_libraries(changes: DataFrame) -> DataFrame:
    """Return the latest change for each library record."""
    return last_per_key(changes, ["record_id"], nulls_first_key(*CHANGE_ORDER))


def extract_entity_ids(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot records to non-empty ``(entity, entity_id)`` rows, including external sample IDs."""
    unpivot_expr = f"""stack(2,
        {ENTITY_BY_MODEL}, business_id,
        if(model = 'sample', 'external_sample_id', NULL), external_sample_id
    ) AS (entity, entity_id)"""
    return records.selectExpr(*passthrough_cols, unpivot_expr).filter(
        "entity IS NOT NULL AND entity_id <> ''"
    )


def get_library_entities(
    changes: DataFrame,
    records: DataFrame,
    include_history=False,
    entities: Sequence[str] = (),
) -> DataFrame:
    """Return ``(library_id, cdc_timestamp, entity, entity_id)`` for records referenced by changes.

    Unless ``include_history`` is set, only a library's latest reference to each record is joined.
    If ``entities`` is given, references that cannot resolve to one of those entity types are
    filtered out before the join.
    """
    references_expr = """inline(array(
        struct('sample' AS model, array(sample_record_id) AS record_ids),
        struct('subject' AS model, array(subject_record_id) AS record_ids),
        struct('project' AS model, project_record_ids AS record_ids)
    ))"""
    change_cols = ("library_id", "cdc_timestamp")
    references = (
        changes.filter("library_id <> ''")
        .selectExpr(*change_cols, references_expr)
        .selectExpr(*change_cols, "model", "explode(record_ids) AS record_id")
    )
    if entities:
        needs_external_id = (col("model") == "sample") & lit(
            "external_sample_id" in entities
        )
        references = references.filter(
            expr(ENTITY_BY_MODEL).isin(*entities) | needs_external_id
        )
    if not include_history:
        latest_timestamp = F.max("cdc_timestamp").alias("cdc_timestamp")
        references = references.groupBy("library_id", "model", "record_id").agg(
            latest_timestamp
        )
    resolved = references.join(disable_broadcast(records.drop("model")), "record_id")
    entity_ids = extract_entity_ids(resolved, *change_cols)
    return entity_ids.filter(col("entity").isin(*entities)) if entities else entity_ids


def get_linked_ids(
    records: DataFrame, model: str, id_col: str, linked_id_col: str
) -> DataFrame:
    """Pair the business ID of each ``model`` record with the business IDs of its linked records."""
    links = records.filter(col("model") == model).selectExpr(
        f"business_id AS {id_col}", "explode(linked_record_ids) AS record_id"
    )
    targets = records.selectExpr("record_id", f"business_id AS {linked_id_col}")
    return links.join(targets, "record_id").drop("record_id")
