"""Workflow run costs from provider billing line items and manual billing office entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, trim

from labstrata.functions.hashing import fingerprint, hash_key
from labstrata.functions.parsing import parse_decimal
from labstrata.functions.usage_metadata import (
    get_metadata_value,
    extract_run_reference_part,
)
from labstrata.operators.joins import (
    lookup,
    prefilter_by_keys,
    disable_broadcast,
    salted_lookup,
)
from labstrata.operators.rows import explode_structs, find_unparseable_rows
from labstrata.plans.load import Load
from labstrata.plans.model import APPEND, incremental
from labstrata.session import materialize
from labstrata.sources.schemas import string_columns_ddl
from labstrata.staging.usage import USAGE_SOURCE, usage_history
from labstrata.vault.shapes import get_attribute_names, satellite
from labstrata.warehouse import Layer, Table

# Billing projects whose usage is not charged to workflow runs.
UNCHARGED_CONTEXTS = ("development", "staging")
AMOUNT_COLUMNS = ("total_cost", "compute_cost", "license_cost")
MONEY_TYPE = "decimal(10, 2)"
AMOUNTS_DDL = ", ".join(f"{name} {MONEY_TYPE}" for name in AMOUNT_COLUMNS)

RUN_USAGE = satellite(
    "sat_workflow_usage",
    "workflow_run_hk string, portal_run_id string, usage_hash string",
    """usage_id string, billing_date date, execution_id string, usage_context string,
    usage_context_type string, user_name string, product string, usage_type_description string,
    quantity decimal(38, 20), usage_unit string, price_per_unit decimal(25, 20),
    cost decimal(25, 20), cost_unit string, category string, usage_timestamp date,
    cloud_region string, is_license_cost boolean""",
)
COST_ENTRIES = satellite(
    "workflow_cost_entries",
    "workflow_run_hk string, portal_run_id string",
    f"{AMOUNTS_DDL}, comment_text string, ica_project string, entered_at timestamp_ntz",
)
UNREADABLE_COSTS = Table(
    "unreadable_cost_entries",
    Layer.REPORTS,
    f"""portal_run_id string, entered_at timestamp_ntz, unreadable string, {string_columns_ddl(AMOUNT_COLUMNS)},
    load_datetime timestamp_ntz""",
)


def _with_execution_id(usage_df: DataFrame) -> DataFrame:
    return usage_df.withColumn("execution_id", get_metadata_value("metadata", "id"))


def _map_executions_to_runs(usage_df: DataFrame) -> DataFrame:
    """Map each execution to the maximum ``portal_run_id`` referenced by its line items."""
    portal_run_id = extract_run_reference_part(
        get_metadata_value("metadata", "reference"), "portal_run_id"
    )
    runs = usage_df.groupBy("execution_id").agg(
        F.max(portal_run_id).alias("portal_run_id")
    )
    return runs.filter("portal_run_id IS NOT NULL")


@incremental(RUN_USAGE, APPEND, [usage_history])
def run_usage(load: Load, history: DataFrame) -> DataFrame:
    """Attribute usage to the workflow run referenced by any line item of the same execution.

    Incremental loads reprocess executions with newly staged line items. An item whose run ID only
    appears in a later bill stays in staging and is attributed when that bill is loaded.
    """
    usage_df = _with_execution_id(history)
    join_keys = ["execution_id"]
    chargeable_df = usage_df.filter(~col("usage_context").isin(*UNCHARGED_CONTEXTS))
    # Derive the flag before the join to avoid shuffling the large metadata column.
    chargeable_df = chargeable_df.withColumn(
        "is_license_cost", isnotnull(get_metadata_value("metadata", "license"))
    )
    if load.stored is None:
        runs = disable_broadcast(_map_executions_to_runs(usage_df))
        chargeable_df = salted_lookup(
            chargeable_df, runs, join_keys, ["usage_hash"], "inner"
        )
    else:
        affected_df = prefilter_by_keys(
            usage_df, _with_execution_id(load.news(usage_history)), join_keys
        )
        runs = materialize(_map_executions_to_runs(affected_df), "named-runs")
        chargeable_df = lookup(chargeable_df, runs, join_keys, "inner")
    df = chargeable_df.withColumn("workflow_run_hk", hash_key("portal_run_id"))
    df = df.withColumn("hash_diff", fingerprint(*get_attribute_names(RUN_USAGE)))
    return load.stamp(load.unstored(df, ["usage_hash"]), USAGE_SOURCE)


def _parse_amounts() -> dict[str, Column]:
    return {name: parse_decimal(trim(name), MONEY_TYPE) for name in AMOUNT_COLUMNS}


@incremental(UNREADABLE_COSTS, APPEND, ["workflow_runs"])
def unreadable_costs(load: Load, runs: DataFrame) -> DataFrame:
    """Report cost entries with an amount that cannot be parsed."""
    invalid_df = find_unparseable_rows(
        explode_structs(runs, "cost_entries", "portal_run_id"), _parse_amounts()
    )
    return load.stamp(
        load.due_once(
            invalid_df, "entered_at", ["portal_run_id", "entered_at", *AMOUNT_COLUMNS]
        )
    )


@incremental(COST_ENTRIES, APPEND, ["workflow_runs"], reports=[unreadable_costs])
def cost_entries(load: Load, runs: DataFrame) -> DataFrame:
    """Load the billing office's manual cost entries incrementally, using a high-water mark."""
    entries_df = (
        explode_structs(runs, "cost_entries", "portal_run_id")
        .withColumns({**_parse_amounts(), "workflow_run_hk": hash_key("portal_run_id")})
        .withColumn("hash_diff", fingerprint(*get_attribute_names(COST_ENTRIES)))
    )
    pending_df = load.due_once(
        entries_df, "entered_at", ["workflow_run_hk", "hash_diff"]
    )
    return load.stamp(pending_df, "billing_office")
