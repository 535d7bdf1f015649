"""Workflow runs with their libraries, their costs and their monitored variant sites."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from labstrata.functions.times import seconds_between
from labstrata.operators.joins import lookup, matching, salted_lookup, without
from labstrata.operators.rows import union_all
from labstrata.plans.model import full_refresh
from labstrata.staging.sites import SITE_KEY
from labstrata.vault.costs import AMOUNTS_DDL, MONEY_TYPE, cost_entries, run_usage
from labstrata.vault.effectivity import current_ids
from labstrata.vault.hubs import library_hub
from labstrata.vault.links import library_workflow_run_link
from labstrata.vault.workflows import monitored_sites, run_summaries
from labstrata.warehouse import Layer, Table

RUN_KEY = ["portal_run_id"]

# Predicates that select the usage rows summed into each cost report column.
COST_FILTERS = {
    "total_cost": "true",
    "compute_cost": "category = 'Compute' AND NOT is_license_cost",
    "license_cost": "is_license_cost",
}

WORKFLOW = Table(
    "mart_workflow",
    Layer.MART,
    """portal_run_id string, library_id string, workflow_name string, workflow_version string,
    workflow_status string, workflow_start timestamp_ntz, workflow_end timestamp_ntz,
    workflow_duration double, workflow_comment string""",
    key=("portal_run_id", "library_id"),
    nullable_key=True,
    looked_up_by=("portal_run_id", "library_id"),
)
WORKFLOW_COST = Table(
    "mart_workflow_cost",
    Layer.MART,
    f"""portal_run_id string, load_datetime timestamp_ntz, {AMOUNTS_DDL}, comment_text string,
    ica_project string""",
)
COST_REPORT = Table(
    "mart_workflow_cost_report",
    Layer.MART,
    f"""portal_run_id string, ica_project string, workflow_name string, workflow_version string,
    workflow_status string, {AMOUNTS_DDL}""",
    key=("portal_run_id", "ica_project"),
    nullable_key=True,
)
VARIANT_MONITORING = Table(
    "mart_variant_monitoring",
    Layer.MART,
    """portal_run_id string, chrom string, pos int, ref string, alt string, library_id string,
    internal_subject_id string, external_subject_id string, experiment_id string,
    workflow_name string, workflow_version string, workflow_start timestamp_ntz, dp int, af double,
    filter_status string, variant_emitted boolean""",
    key=SITE_KEY,
    nullable_key=True,
)


def _select_mart_columns(summaries: DataFrame) -> DataFrame:
    return summaries.selectExpr(
        "portal_run_id",
        "workflow_name",
        "workflow_version",
        "upper(run_status) AS workflow_status",
        "run_start AS workflow_start",
        "run_end AS workflow_end",
        "summary_comment AS workflow_comment",
    )


@full_refresh(WORKFLOW, [run_summaries, library_workflow_run_link])
def runs_with_libraries(summaries: DataFrame, links: DataFrame) -> DataFrame:
    """Return every workflow run with its libraries, status, start, end and duration."""
    runs = _select_mart_columns(summaries)
    libraries = links.select(*RUN_KEY, "library_id")
    # A left join from the runs could not split the skewed partition of a run with many libraries.
    matched = salted_lookup(
        libraries, runs, RUN_KEY, spread_by=["library_id"], how="inner"
    )
    all_runs = union_all([matched, without(runs, libraries, RUN_KEY)])
    return all_runs.withColumn(
        "workflow_duration", seconds_between("workflow_start", "workflow_end")
    )


@full_refresh(WORKFLOW_COST, [cost_entries])
def entered_costs(entries: DataFrame) -> DataFrame:
    """Return the billing office's cost entries for each workflow run, with numeric amounts."""
    return entries


@full_refresh(COST_REPORT, [run_usage, run_summaries])
def billed_costs(usage: DataFrame, summaries: DataFrame) -> DataFrame:
    """Aggregate billed total, compute and licence costs per workflow run and billing project."""
    project = expr(
        "if(usage_context_type = 'Project', usage_context, NULL) AS ica_project"
    )
    decimal_sum = "try_sum(CAST(cost AS decimal(38, 20)))"
    costs = usage.groupBy(*RUN_KEY, project).agg(
        *(
            expr(
                f"try_cast({decimal_sum} FILTER (WHERE {predicate}) AS {MONEY_TYPE}) AS {name}"
            )
            for name, predicate in COST_FILTERS.items()
        )
    )
    return lookup(costs, _select_mart_columns(summaries), RUN_KEY, "inner")


@full_refresh(
    VARIANT_MONITORING,
    [
        monitored_sites,
        library_workflow_run_link,
        library_hub,
        run_summaries,
        current_ids,
    ],
)
def monitored_variants(
    sites: DataFrame,
    links: DataFrame,
    libraries: DataFrame,
    summaries: DataFrame,
    current: DataFrame,
) -> DataFrame:
    """Enrich monitored variant sites with their workflow, subject and experiment."""
    library_key = ["library_id"]
    link_key = [*RUN_KEY, "library_id"]
    subjects = current.selectExpr(
        *library_key,
        "subject_id AS internal_subject_id",
        "external_subject_id",
        "experiment_id",
    )
    library_subjects = libraries.select(*library_key).join(
        subjects, library_key, "left"
    )
    return (
        matching(sites, links, link_key, unique=True)
        .transform(lookup, library_subjects, library_key, "inner")
        .transform(lookup, _select_mart_columns(summaries), RUN_KEY)
    )
