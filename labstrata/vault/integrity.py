"""Foreign key definitions and referential integrity reports for the vault.

Orphan rows are reported rather than rejected because the load rules can produce them: links trim
IDs while hubs do not, and tables with different high-water marks skip different late-arriving rows.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from labstrata.functions.hashing import packed, unpacked
from labstrata.marts.workflows import entered_costs
from labstrata.operators.joins import matching, filter_new_keys
from labstrata.operators.rows import union_all
from labstrata.plans.load import Load
from labstrata.plans.model import REPLACE, Model, incremental
from labstrata.session import materialize
from labstrata.sources.schemas import string_columns_ddl
from labstrata.vault import (
    costs,
    effectivity,
    hubs,
    legacy,
    libraries,
    links,
    objects,
    same_as,
    sequencing,
    workflows,
)
from labstrata.vault.metadata_service import ENTITY_BY_MODEL
from labstrata.warehouse import Layer, Table

PARENT_COLUMNS = ("parent_table", "parent_entity", "missing_hk")
ORPHAN_COLUMNS = ("child_table", "child_column", *PARENT_COLUMNS)
NULL_ENTITY_SQL = "string(NULL)"


class Parent(NamedTuple):
    """A hub or link and its hash key. For multi-entity tables, ``entity`` is the type column."""

    model: Model
    key: str
    entity: str = NULL_ENTITY_SQL


class Reference(NamedTuple):
    """A foreign key from a child table to a parent's hash key.

    Attributes:
        column: Foreign key column in the child, if its name differs from the parent's key.
        entity: SQL expression for the referenced entity type in a multi-entity parent.
        value: SQL expression for the hash key, if the child does not store it directly.
    """

    child: Model
    parent: Parent
    column: str | None = None
    entity: str = NULL_ENTITY_SQL
    value: str | None = None


LIBRARY = Parent(hubs.library_hub, "library_hk")
ENTITY = Parent(hubs.entity_hubs, "entity_hk", "entity")
SEQUENCING_RUN = Parent(hubs.sequencing_run_hub, "sequencing_run_hk")
WORKFLOW_RUN = Parent(hubs.workflow_run_hub, "workflow_run_hk")
OBJECT = Parent(hubs.object_hub, "s3object_hk")
LIBRARY_ENTITY = Parent(links.library_entity_links, "link_hk", "entity")
LIBRARY_SEQUENCING_RUN = Parent(
    links.library_sequencing_run_link, "library_sequencing_run_hk"
)
LIBRARY_WORKFLOW_RUN = Parent(
    links.library_workflow_run_link, "library_workflow_run_hk"
)


def _make_comment_reference(parent: Parent, record_source: str) -> Reference:
    key_expr = f"if(record_source = '{record_source}', run_hk, NULL)"
    return Reference(sequencing.run_comments, parent, "run_hk", value=key_expr)


REFERENCES = (
    Reference(links.library_entity_links, LIBRARY),
    Reference(links.library_entity_links, ENTITY, entity="entity"),
    Reference(links.project_owner_link, ENTITY, "project_hk", "'project_name'"),
    Reference(links.project_owner_link, ENTITY, "owner_hk", "'project_owner'"),
    Reference(links.internal_external_links, ENTITY, "internal_hk", "entity || '_id'"),
    Reference(
        links.internal_external_links,
        ENTITY,
        "external_hk",
        "'external_' || entity || '_id'",
    ),
    Reference(links.library_sequencing_run_link, LIBRARY),
    Reference(links.library_sequencing_run_link, SEQUENCING_RUN),
    Reference(links.library_workflow_run_link, LIBRARY),
    Reference(links.library_workflow_run_link, WORKFLOW_RUN),
    Reference(same_as.library_aliases, LIBRARY, "base_library_hk"),
    Reference(same_as.library_aliases, LIBRARY, "alias_library_hk"),
    Reference(same_as.workflow_run_aliases, WORKFLOW_RUN, "base_workflow_run_hk"),
    Reference(same_as.workflow_run_aliases, WORKFLOW_RUN, "alias_workflow_run_hk"),
    Reference(
        effectivity.project_timeline,
        LIBRARY_ENTITY,
        "library_project_hk",
        "'project_name'",
    ),
    Reference(
        effectivity.experiment_timeline,
        LIBRARY_ENTITY,
        "library_experiment_hk",
        "'experiment_id'",
    ),
    Reference(effectivity.specimen_timelines, LIBRARY_ENTITY, entity="entity"),
    Reference(effectivity.subject_owner_timelines, LIBRARY_ENTITY, entity="entity"),
    Reference(libraries.service_attributes, LIBRARY),
    Reference(libraries.tracking_attributes, LIBRARY),
    Reference(libraries.daily_attributes, LIBRARY),
    Reference(libraries.daily_run_details, LIBRARY_SEQUENCING_RUN),
    Reference(libraries.entity_attributes, ENTITY, entity=ENTITY_BY_MODEL),
    Reference(sequencing.finished_runs, SEQUENCING_RUN),
    Reference(sequencing.sample_sheets, SEQUENCING_RUN),
    Reference(sequencing.library_associations, LIBRARY_SEQUENCING_RUN),
    _make_comment_reference(SEQUENCING_RUN, sequencing.SEQUENCING_COMMENT_SOURCE),
    _make_comment_reference(WORKFLOW_RUN, sequencing.WORKFLOW_COMMENT_SOURCE),
    Reference(workflows.portal_runs, WORKFLOW_RUN),
    Reference(workflows.run_states, WORKFLOW_RUN),
    Reference(workflows.run_summaries, WORKFLOW_RUN),
    Reference(workflows.monitored_sites, LIBRARY_WORKFLOW_RUN),
    Reference(costs.run_usage, WORKFLOW_RUN),
    Reference(entered_costs, WORKFLOW_RUN, value="sha2(portal_run_id, 256)"),
    Reference(objects.event_history, OBJECT),
    Reference(objects.version_timeline, OBJECT),
    Reference(objects.legacy_listing, OBJECT),
    Reference(objects.run_ids_in_paths, OBJECT),
    Reference(objects.library_ids_in_paths, OBJECT),
)


def _get_child_references(
    references: Sequence[Reference], read_model: Callable
) -> DataFrame:
    """Return one row for each non-null foreign key in each child row."""
    child_dfs = (
        read_model(child).selectExpr(
            f"'{child.name}' AS child_table",
            f"'{column or parent.key}' AS child_column",
            f"'{parent.model.name}' AS parent_table",
            f"{entity} AS parent_entity",
            f"{key_expr or column or parent.key} AS missing_hk",
        )
        for child, parent, column, entity, key_expr in references
    )
    return union_all(child_dfs).filter("missing_hk IS NOT NULL")


def _get_parent_keys(
    references: Sequence[Reference], read_model: Callable
) -> DataFrame:
    return union_all(
        read_model(model)
        .selectExpr(f"'{model.name}'", entity, key)
        .toDF(*PARENT_COLUMNS)
        for model, key, entity in dict.fromkeys(ref.parent for ref in references)
    )


def _find_orphans(
    parent: Parent, references: Sequence[Reference], read_model: Callable
) -> DataFrame:
    """Find orphaned keys across all references to ``parent`` with one shuffle of packed hashes.

    Parent and child keys are unioned and grouped together, with a separate row count per input.
    """
    child_refs = [ref for ref in references if ref.parent == parent]
    key_sources = [(parent.model, parent.entity, parent.key)]
    key_sources += [
        (ref.child, ref.entity, ref.value or ref.column or parent.key)
        for ref in child_refs
    ]
    keys_df = union_all(
        read_model(model)
        .selectExpr(entity, key_expr, str(i))
        .toDF("parent_entity", "missing_hk", "side")
        for i, (model, entity, key_expr) in enumerate(key_sources)
    )
    stack_args = ", ".join(
        f"'{ref.child.name}', '{ref.column or parent.key}', rows_{i}"
        for i, ref in enumerate(child_refs, 1)
    )
    stack_expr = f"stack({len(child_refs)}, {stack_args})"
    return (
        keys_df.filter("missing_hk IS NOT NULL")
        .select("parent_entity", packed("missing_hk"), "side")
        .groupBy("parent_entity", "missing_hk")
        .agg(
            *(
                expr(f"count_if(side = {i}) AS rows_{i}")
                for i in range(len(key_sources))
            )
        )
        .filter("rows_0 = 0")
        .select(
            expr(f"{stack_expr} AS (child_table, child_column, child_rows)"),
            lit(parent.model.name).alias("parent_table"),
            "parent_entity",
            unpacked("missing_hk"),
        )
        .filter("child_rows > 0")
    )


def orphan_report(name: str, references: Sequence[Reference]) -> Model:
    """Create a model that reports orphaned keys in ``references`` and their child row counts."""
    ddl = f"{string_columns_ddl(ORPHAN_COLUMNS)}, child_rows bigint"
    models = (model for ref in references for model in (ref.child, ref.parent.model))
    dependencies = list(dict.fromkeys(models))

    @incremental(
        Table(name, Layer.REPORTS, ddl, ORPHAN_COLUMNS, nullable_key=True),
        REPLACE,
        dependencies,
    )
    def report(load: Load, *input_dfs: DataFrame) -> DataFrame:
        """Report link and satellite hash keys that are missing from their parent table.

        Parent rows are never deleted, so later loads check only new child rows and known orphans.
        """
        read_model = dict(zip(dependencies, input_dfs, strict=True)).get
        if load.stored is None:
            parents = dict.fromkeys(ref.parent for ref in references)
            return union_all(
                _find_orphans(parent, references, read_model) for parent in parents
            )
        child_keys_df = _get_child_references(references, read_model)
        parent_keys_df = _get_parent_keys(references, read_model)
        candidates_df = union_all(
            [_get_child_references(references, load.news), load.stored]
        )
        missing_df = filter_new_keys(
            candidates_df.select(*PARENT_COLUMNS).distinct(),
            parent_keys_df,
            PARENT_COLUMNS,
        )
        orphans_df = matching(
            child_keys_df,
            materialize(missing_df, "missing"),
            PARENT_COLUMNS,
            unique=True,
        )
        return orphans_df.groupBy(*ORPHAN_COLUMNS).agg(expr("count(*) AS child_rows"))

    return report


core_orphans = orphan_report("vault_orphans", REFERENCES)

# Satellites outside the core vault are optional, so each has its own report.
AUXILIARY_ORPHAN_REPORTS = {
    ref.child: orphan_report(f"{ref.child.name}_orphans", [ref])
    for ref in (
        Reference(costs.cost_entries, WORKFLOW_RUN),
        Reference(legacy.portal_attributes, LIBRARY),
        Reference(legacy.portal_daily_attributes, LIBRARY),
        Reference(legacy.portal_run_details, LIBRARY_SEQUENCING_RUN),
    )
}
