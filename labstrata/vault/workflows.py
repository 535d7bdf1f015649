"""Workflow run satellites: legacy portal runs, workflow manager states and run summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from labstrata.functions.hashing import (
    fingerprint,
    hash_key,
    link_key,
    nullable_hash_key,
)
from labstrata.functions.json_fields import allow_duplicate_keys, is_json
from labstrata.operators.joins import lookup, matching, salted_lookup, without
from labstrata.operators.ranking import last_per_key, nulls_first_key
from labstrata.operators.rows import union_all, find_unparseable_rows
from labstrata.operators.snapshots import filter_after_watermark
from labstrata.plans.load import Load
from labstrata.plans.model import APPEND, INSERT_NEW, MERGE, incremental
from labstrata.session import materialize
from labstrata.sources.schemas import string_columns_ddl
from labstrata.staging.sites import SITE_KEY, SITE_FIELDS, staged_sites
from labstrata.vault.same_as import ALIAS_LIST_SOURCE, workflow_run_aliases
from labstrata.vault.shapes import get_attribute_names, satellite
from labstrata.warehouse import Layer, Table

MANAGER_SOURCE = "workflow_manager"
PORTAL_SOURCE = "data_portal_workflow"
IS_MANAGED = "origin = 'manager' AND workflow_name IS NOT NULL"
IS_PORTAL = "origin = 'portal'"
DEFINITION_COLUMNS = (
    "workflow_name",
    "workflow_version",
    "code_version",
    "validation_state",
)

PORTAL_RUNS = satellite(
    "sat_portal_workflow",
    "workflow_run_hk string",
    """run_record_id string, workflow_name string, run_name string, execution_id string,
    workflow_version string, started_at timestamp_ntz, ended_at timestamp_ntz, end_status string,
    input_json string, output_json string""",
    key=["run_record_id"],
)
INVALID_PORTAL_JSON = Table(
    "invalid_portal_json",
    Layer.REPORTS,
    """run_record_id string, unreadable string, input_json string, output_json string,
    load_datetime timestamp_ntz""",
    key=("run_record_id",),
)
RUN_STATES = satellite(
    "sat_workflow_detail",
    "workflow_run_hk string",
    f"""run_record_id string, execution_id string, run_name string, run_comment string,
    {string_columns_ddl(DEFINITION_COLUMNS)}, execution_engine string, state_id string, status string,
    state_time timestamp_ntz, state_comment string, payload_ref_id string, payload_version string,
    payload_data string""",
    key=["run_record_id", "state_id"],
    nullable_key=True,
)
STATES_WITHOUT_RUN = Table(
    "states_without_run",
    Layer.REPORTS,
    "state_id string, run_record_id string, state_time timestamp_ntz, load_datetime timestamp_ntz",
    key=("state_id",),
)
RUN_SUMMARIES = satellite(
    "sat_workflow_summary",
    "portal_run_id string, workflow_run_hk string",
    f"""{string_columns_ddl(DEFINITION_COLUMNS)}, run_status string, run_start timestamp_ntz,
    run_end timestamp_ntz, summary_comment string""",
    key=["portal_run_id"],
)
MONITORED_SITES = satellite(
    "sat_variant_sites",
    "library_workflow_run_hk string, portal_run_id string, library_id string",
    f"{string_columns_ddl(SITE_FIELDS, **SITE_FIELDS)}, staged_at timestamp_ntz",
    key=SITE_KEY,
    nullable_key=True,
)


def _valid_json_columns(runs: DataFrame) -> dict[str, Column]:
    allow_duplicate_keys(runs.sparkSession)
    return {
        name: when(is_json(name), col(name)) for name in ("input_json", "output_json")
    }


@incremental(INVALID_PORTAL_JSON, INSERT_NEW, ["workflow_runs"])
def invalid_portal_json(load: Load, runs: DataFrame) -> DataFrame:
    """Report portal runs whose input or output is invalid JSON, preserving the raw text."""
    new_runs = load.past_mark(runs.filter(IS_PORTAL), "landed_at")
    return load.stamp(find_unparseable_rows(new_runs, _valid_json_columns(runs)))


@incremental(PORTAL_RUNS, APPEND, ["workflow_runs"], reports=[invalid_portal_json])
def portal_runs(load: Load, runs: DataFrame) -> DataFrame:
    """Load legacy portal workflow runs and their JSON input and output, using a watermark."""
    json_columns = _valid_json_columns(runs)
    rows = runs.filter(IS_PORTAL).withColumns(
        {
            "workflow_run_hk": hash_key("portal_run_id"),
            "hash_diff": fingerprint(
                *get_attribute_names(PORTAL_RUNS, but=list(json_columns))
            ),
        }
    )
    pending_rows = load.due_once(rows, "started_at", ["hash_diff"])
    return load.stamp(pending_rows.withColumns(json_columns), PORTAL_SOURCE)


@incremental(STATES_WITHOUT_RUN, INSERT_NEW, ["workflow_runs", "workflow_states"])
def states_without_run(load: Load, runs: DataFrame, states: DataFrame) -> DataFrame:
    """Report orphaned states that have no matching managed workflow run."""
    new_states = load.due(states, "state_time")
    return load.stamp(
        without(new_states, runs.filter(IS_MANAGED), ["run_record_id"], unique=True)
    )


@incremental(
    RUN_STATES,
    APPEND,
    ["workflow_runs", "workflow_states"],
    reports=[states_without_run],
)
def run_states(load: Load, runs: DataFrame, states: DataFrame) -> DataFrame:
    """Load the state history of managed runs; the initial load also includes runs with no states.

    This is a full outer join, written as a left join plus an anti join because only those can
    spread a skewed key (a stuck run with many states) across tasks.
    """
    managed_runs = runs.filter(IS_MANAGED).drop("landed_at")
    new_states = load.due_once(states, "state_time", ["state_id"]).select(
        "*", "payload.*"
    )
    rows = salted_lookup(
        new_states, managed_runs, ["run_record_id"], spread_by=["state_id"]
    )
    if load.stored is None:
        rows = union_all([rows, without(managed_runs, new_states, ["run_record_id"])])
    rows = rows.withColumns(
        {
            "workflow_run_hk": nullable_hash_key("portal_run_id"),
            "hash_diff": fingerprint(
                *get_attribute_names(RUN_STATES, but=["payload_data"])
            ),
        }
    )
    return load.stamp(rows, MANAGER_SOURCE)


def _summarize_managed_runs(runs: DataFrame, states: DataFrame) -> DataFrame:
    """Return one summary row per portal run ID in the workflow manager."""
    state_aggregates = states.groupBy("run_record_id").agg(
        expr("min(state_time) AS run_start"),
        expr("max(struct(state_time, state_id, status, state_comment)) AS last_state"),
    )
    last_comment_expr = """array_max(
        transform(comments, c -> struct(c.created_at, c.comment_id, c.comment_text AS text))
    ).text"""
    run_columns = ["portal_run_id", "run_record_id", *DEFINITION_COLUMNS]
    summaries = (
        runs.filter(f"{IS_MANAGED} AND portal_run_id IS NOT NULL")
        .selectExpr(*run_columns, f"{last_comment_expr} AS last_comment")
        .join(state_aggregates, "run_record_id", "left")
        .selectExpr(
            *run_columns,
            "last_state.status AS run_status",
            "run_start",
            "last_state.state_time AS run_end",
            "coalesce(last_state.state_comment, last_comment) AS summary_comment",
        )
    )
    return last_per_key(summaries, ["portal_run_id"], col("run_record_id"))


def summarize_runs(runs: DataFrame, states: DataFrame, aliases: DataFrame) -> DataFrame:
    """Summarize each portal run ID, preferring manager, then portal, then the alias's base run."""
    managed = _summarize_managed_runs(runs, states)
    portal = runs.filter(IS_PORTAL).selectExpr(
        "portal_run_id",
        "run_record_id",
        *DEFINITION_COLUMNS,
        "split_part(end_status, ';;', 1) AS run_status",
        "started_at AS run_start",
        "ended_at AS run_end",
        "nullif(split_part(end_status, ';;', 2), '') AS summary_comment",
    )
    aliased = (
        aliases.selectExpr("base_portal_run_id AS portal_run_id", "alias_portal_run_id")
        .transform(lookup, managed, ["portal_run_id"], "inner")
        .drop("portal_run_id")
        .withColumnRenamed("alias_portal_run_id", "portal_run_id")
    )
    ranked_sources = {
        ALIAS_LIST_SOURCE: aliased,
        PORTAL_SOURCE: portal,
        MANAGER_SOURCE: managed,
    }
    candidates = union_all(
        rows.selectExpr("*", f"'{source}' AS record_source", f"{priority} AS trust")
        for priority, (source, rows) in enumerate(ranked_sources.items())
    )
    return last_per_key(
        candidates, ["portal_run_id"], nulls_first_key("trust", "run_record_id")
    )


def _get_changed_run_ids(
    load: Load, runs: DataFrame, states: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return IDs of runs with a new record, state or comment, their aliases, and new aliases."""
    changed_at_expr = """greatest(
        landed_at, array_max(comments.created_at), array_max(comments.updated_at)
    ) AS changed_at"""
    base_ids = union_all(
        [
            load.past_mark(
                runs.selectExpr("portal_run_id", changed_at_expr), "changed_at"
            ),
            matching(runs, load.past_mark(states, "landed_at"), ["run_record_id"]),
        ]
    ).selectExpr("portal_run_id AS base_portal_run_id")
    alias_rows = union_all(
        [
            matching(aliases, base_ids, ["base_portal_run_id"]),
            load.past_mark(aliases, "load_datetime"),
        ]
    )
    return (
        base_ids.union(alias_rows.select("alias_portal_run_id"))
        .toDF("portal_run_id")
        .distinct()
    )


@incremental(
    RUN_SUMMARIES, MERGE, ["workflow_runs", "workflow_states", workflow_run_aliases]
)
def run_summaries(
    load: Load, runs: DataFrame, states: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Upsert each run's current status, start and end time, across both systems and aliases.

    A changed run is recomputed from all of its states, so its start time does not drift forward.
    """
    if load.stored is None:
        rows = summarize_runs(runs, states, aliases)
    else:
        changed = materialize(
            _get_changed_run_ids(load, runs, states, aliases), "touched-runs"
        )
        aliases = matching(
            aliases, changed.toDF("alias_portal_run_id"), ["alias_portal_run_id"]
        )
        runs = matching(
            runs, changed.union(aliases.select("base_portal_run_id")), changed.columns
        )
        rows = summarize_runs(
            runs, matching(states, runs, ["run_record_id"], True), aliases
        )
        rows = matching(rows, changed, changed.columns, unique=True)
    rows = rows.withColumns(
        {
            "workflow_run_hk": hash_key("portal_run_id"),
            "hash_diff": fingerprint(*get_attribute_names(RUN_SUMMARIES)),
        }
    )
    return load.stamp(rows)


@incremental(MONITORED_SITES, INSERT_NEW, [staged_sites])
def monitored_sites(load: Load, sites: DataFrame) -> DataFrame:
    """Load variant monitoring sites as a satellite of the library-to-workflow-run link."""
    sites = sites.withColumnRenamed("load_datetime", "staged_at")
    rows = filter_after_watermark(
        sites, "staged_at", load.greatest("staged_at")
    ).withColumns(
        {
            "library_workflow_run_hk": link_key("portal_run_id", "library_id"),
            "hash_diff": fingerprint(*SITE_FIELDS),
        }
    )
    return load.stamp(rows, "psa.event__variant_monitoring_result")
