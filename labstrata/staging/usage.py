"""Typed staging of the cloud provider's usage line items, keeping the first delivered version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, lower, unhex

from labstrata.functions.hashing import hash_key
from labstrata.functions.parsing import parse_decimal, parse_leading_date
from labstrata.functions.usage_metadata import (
    get_metadata_value,
    parse_reference_fields,
)
from labstrata.operators.cleaning import remove_line_breaks, strip_cells
from labstrata.operators.joins import lookup, disable_broadcast, filter_new_keys
from labstrata.operators.rows import find_unparseable_rows
from labstrata.plans.load import Load
from labstrata.plans.model import APPEND, incremental
from labstrata.session import materialize
from labstrata.sources.schemas import SOURCES, USAGE_COLUMNS, string_columns_ddl
from labstrata.staging.landing import clean_sheet_rows, usage_deliveries
from labstrata.warehouse import Layer, Table

USAGE_SOURCE = "ica_detailed_usage_report"
USAGE_TYPES = {
    "quantity": "decimal(38, 20)",
    "price_per_unit": "decimal(25, 20)",
    "cost": "decimal(25, 20)",
    "usage_timestamp": "date",
    "billing_date": "date",
}

USAGE_HISTORY = Table(
    "stage_usage_rows",
    Layer.STAGING,
    f"""usage_hash string, {string_columns_ddl(USAGE_COLUMNS, **USAGE_TYPES)},
    load_datetime timestamp_ntz, record_source string""",
)
UNREADABLE_USAGE = Table(
    "unreadable_usage_lines",
    Layer.REPORTS,
    f"unreadable string, {SOURCES['usage_report'].ddl}",
)


def parse_usage_columns() -> dict[str, Column]:
    """Return expressions that parse the amount and date columns of a usage line item."""
    return {
        name: (
            parse_leading_date(name)
            if data_type == "date"
            else parse_decimal(name, data_type)
        )
        for name, data_type in USAGE_TYPES.items()
    }


@incremental(UNREADABLE_USAGE, APPEND, [usage_deliveries])
def unreadable_usage(load: Load, deliveries: DataFrame) -> DataFrame:
    """Report usage line items with an unparseable amount or date."""
    unparseable_df = find_unparseable_rows(
        remove_line_breaks(deliveries, list(USAGE_TYPES)), parse_usage_columns()
    )
    return load.unstored(unparseable_df, UNREADABLE_USAGE.schema.names)


@incremental(USAGE_HISTORY, APPEND, [usage_deliveries], reports=[unreadable_usage])
def usage_history(load: Load, deliveries: DataFrame) -> DataFrame:
    """Stage each usage line item from its earliest delivery, ignoring later amendments.

    A line item is new if its hash is not in the target, regardless of delivery time. Hashes are
    compared first, so only new rows are fully cleaned and parsed. Hashes are shuffled as binary,
    which is half the size of their hex encoding.
    """
    usage_df = clean_sheet_rows(deliveries, USAGE_COLUMNS).withColumnRenamed(
        "delivered_at", "load_datetime"
    )
    usage_df = usage_df.withColumn(
        "usage_hash", unhex(hash_key("usage_id", "billing_date"))
    )
    first_seen_df = usage_df.groupBy("usage_hash").agg(
        F.min("load_datetime").alias("load_datetime")
    )
    if load.stored is None:
        first_seen_df = disable_broadcast(first_seen_df)
    else:
        existing_hashes_df = load.stored.select(unhex("usage_hash").alias("usage_hash"))
        first_seen_df = materialize(
            filter_new_keys(first_seen_df, existing_hashes_df, ["usage_hash"]),
            "new-hashes",
        )
    # A semi join would be pushed below the hash projection and recompute the hash during the sort.
    new_df = lookup(usage_df, first_seen_df, first_seen_df.columns, "inner")
    new_df = new_df.withColumn("usage_hash", lower(F.hex("usage_hash")))
    return new_df.withColumns(
        {**parse_usage_columns(), "record_source": lit(USAGE_SOURCE)}
    )


def parse_usage_metadata(report_df: DataFrame) -> DataFrame:
    """Return each distinct metadata string with its line count and parsed workflow run fields."""
    metadata_df = remove_line_breaks(
        strip_cells(report_df.select("metadata"), ["metadata"]), ["metadata"]
    )
    counts_df = metadata_df.filter("metadata <> ''").groupBy("metadata").count()
    parsed_df = counts_df.withColumnRenamed("count", "line_count").withColumns(
        {
            "execution_id": get_metadata_value("metadata", "id"),
            "license": get_metadata_value("metadata", "license"),
            "definition_uuid": get_metadata_value("metadata", "pipelineUuid"),
            "status": get_metadata_value("metadata", "status"),
            "reference": get_metadata_value("metadata", "reference"),
        }
    )
    return (
        parsed_df.withColumns(parse_reference_fields("metadata", "reference"))
        .withColumn("id_matches_reference", expr("execution_id = ref_uuid"))
        .drop("reference")
    )
