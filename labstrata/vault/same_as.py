"""Same-as links: business keys that are aliases of another key in the same hub."""

from dataclasses import replace

from pyspark.sql import DataFrame

from labstrata.functions.hashing import hash_key, nullable_hash_key
from labstrata.functions.identifiers import is_library_alias, library_id
from labstrata.plans.load import Load
from labstrata.plans.model import INSERT_NEW, incremental
from labstrata.staging.lists import curated_lists, run_aliases
from labstrata.vault.hubs import library_hub
from labstrata.vault.links import build_link_rows
from labstrata.vault.shapes import LAB_SOURCE, link

ALIAS_LIST_SOURCE = "mdm__workflow_run"

LIBRARY_ALIASES = replace(
    link(
        "same_as_library",
        ["alias_library_id", "base_library_id"],
        ["sal_library_hk", "base_library_hk", "alias_library_hk"],
    ),
    key=("alias_library_id",),
)
WORKFLOW_RUN_ALIASES = link(
    "same_as_workflow_run",
    ["base_portal_run_id", "alias_portal_run_id"],
    ["sal_workflow_run_hk", "base_workflow_run_hk", "alias_workflow_run_hk"],
)


@incremental(LIBRARY_ALIASES, INSERT_NEW, [library_hub], news_only=True)
def library_aliases(load: Load, libraries: DataFrame) -> DataFrame:
    """Link new top-up and rerun libraries in the hub to the base library parsed from their ID."""
    pairs = (
        load.past_mark(libraries, "load_datetime")
        .filter(is_library_alias("library_id"))
        .selectExpr("library_id AS alias_library_id", "library_hk AS alias_library_hk")
        .withColumn("base_library_id", library_id("alias_library_id"))
        .withColumn("base_library_hk", nullable_hash_key("base_library_id"))
        .withColumn("sal_library_hk", hash_key("base_library_hk", "alias_library_hk"))
    )
    return load.stamp(pairs, LAB_SOURCE)


@incremental(WORKFLOW_RUN_ALIASES, INSERT_NEW, [curated_lists])
def workflow_run_aliases(load: Load, lists: DataFrame) -> DataFrame:
    """Link workflow runs to their manually curated aliases. Loaded pairs are never deleted."""
    hub_keys = {
        "base_workflow_run_hk": "base_portal_run_id",
        "alias_workflow_run_hk": "alias_portal_run_id",
    }
    return build_link_rows(
        load, run_aliases(lists), "sal_workflow_run_hk", ALIAS_LIST_SOURCE, **hub_keys
    )
