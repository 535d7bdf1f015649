"""Attribute files to subjects and costs to projects via libraries and workflow runs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, explode, expr, lit, trunc

from labstrata.functions import identifiers as ids
from labstrata.operators.joins import lookup, disable_broadcast
from labstrata.operators.rows import union_all
from labstrata.plans.model import view
from labstrata.session import materialize
from labstrata.vault.costs import run_usage
from labstrata.vault.effectivity import project_timeline, subject_owner_timelines
from labstrata.vault.links import library_workflow_run_link
from labstrata.vault.objects import VERSION_KEY, live_objects
from labstrata.vault.workflows import run_summaries
from labstrata.warehouse import Layer, Table

RUN, LIBRARY = ["portal_run_id"], ["library_id"]
FILE_COLUMNS = (*VERSION_KEY, "size_bytes", "storage_class", *RUN)

MANIFEST = Table(
    "subject_file_manifest",
    Layer.MART,
    """internal_subject_id string, bucket string, object_key string, version_id string,
    size_bytes bigint, storage_class string, found_by string, subject_count bigint,
    portal_run_id string, workflow_name string, workflow_version string, workflow_status string""",
    key=("internal_subject_id", *VERSION_KEY),
)
PROJECT_COSTS = Table(
    "project_cost_allocation",
    Layer.MART,
    """project_id string, billing_month date, total_cost double, license_cost double,
    run_count bigint, library_count bigint""",
    key=("project_id", "billing_month"),
    nullable_key=True,
)


@view(
    MANIFEST,
    [live_objects, library_workflow_run_link, subject_owner_timelines, run_summaries],
)
def subject_files(
    live: DataFrame, analysed: DataFrame, timelines: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Map live files to subjects by library ids in the path, or the run's libraries if none."""
    subjects = timelines.filter("entity = 'subject_id' AND is_current = 1").selectExpr(
        *LIBRARY, "entity_id AS internal_subject_id"
    )
    path_library_ids = ids.extract_library_ids(
        "object_key", ids.LIBRARY_ID_OR_UNDETERMINED
    )
    files = live.withColumns(
        {"portal_run_id": ids.portal_run_id("object_key"), "named": path_library_ids}
    )
    files = materialize(files.select(*FILE_COLUMNS, "named"), "live-files")

    # A path contains only a few library ids, so their subjects can safely be collected to an array.
    by_path = (
        lookup(
            files.withColumn("library_id", explode("named")), subjects, LIBRARY, "inner"
        )
        .groupBy(*FILE_COLUMNS)
        .agg(expr("collect_set(internal_subject_id) AS found"))
        .selectExpr(
            *FILE_COLUMNS,
            "explode(found) AS internal_subject_id",
            "size(found) AS subject_count"
        )
    )
    # Deduplicate and count subjects per run before the join to files fans out the rows.
    run_subjects = lookup(analysed, subjects, LIBRARY, "inner").select(
        *RUN, "internal_subject_id"
    )
    run_subjects = run_subjects.distinct()
    with_counts = lookup(
        run_subjects,
        run_subjects.groupBy(*RUN).agg(expr("count(*) AS subject_count")),
        RUN,
    )
    by_run = files.filter("size(named) = 0").join(with_counts, RUN)

    by_method = {"path": by_path, "run": by_run}
    matches = union_all(
        df.withColumn("found_by", lit(method)) for method, df in by_method.items()
    )
    workflows = summaries.selectExpr(
        *RUN,
        "workflow_name",
        "workflow_version",
        "upper(run_status) AS workflow_status"
    )
    return lookup(matches, workflows.filter("portal_run_id IS NOT NULL"), RUN)


@view(PROJECT_COSTS, [run_usage, library_workflow_run_link, project_timeline])
def project_costs(
    usage: DataFrame, analysed: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Allocate monthly billed costs to projects, splitting each run equally across its libraries.

    Costs with no library or project are assigned to a null project so that totals reconcile.
    """
    month = trunc("billing_date", "month").alias("billing_month")
    run_costs = (
        usage.filter("cost IS NOT NULL")
        .groupBy(*RUN, month)
        .agg(
            expr("double(sum(cost)) AS total_cost"),
            expr("double(sum(if(is_license_cost, cost, 0))) AS license_cost"),
        )
    )
    projects = timeline.filter("is_current = 1").select(*LIBRARY, "project_id")
    run_libraries = analysed.select(*RUN, *LIBRARY)
    library_counts = run_libraries.groupBy(*RUN).agg(expr("count(*) AS libraries"))
    run_projects = lookup(run_libraries, disable_broadcast(projects), LIBRARY)
    allocations = lookup(
        lookup(run_costs, disable_broadcast(library_counts), RUN),
        disable_broadcast(run_projects),
        RUN,
    )
    return allocations.groupBy("project_id", "billing_month").agg(
        expr("sum(total_cost / coalesce(libraries, 1)) AS total_cost"),
        expr("sum(license_cost / coalesce(libraries, 1)) AS license_cost"),
        count_distinct(*RUN).alias("run_count"),
        count_distinct(*LIBRARY).alias("library_count"),
    )
