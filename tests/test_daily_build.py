"""End-to-end build tests on realistic tables, replaying the recorded load history."""

from datetime import timedelta
from pathlib import Path

import pytest

from labstrata.marts.catalog import CATALOG
from labstrata.plans import daily
from labstrata.plans.history import RECORDED_HISTORY, LoadHistory
from labstrata.serving.views import build_readers, rows_of
from labstrata.sources.tables import Sources
from labstrata.specs import build_spec_sql
from labstrata.vault.costs import cost_entries
from labstrata.vault.hubs import ENTITIES, entity_hubs, object_hub
from labstrata.vault.integrity import core_orphans
from labstrata.warehouse import Warehouse
from tests.support import assert_matches_sql, values

TABLES = [*daily.CORE, *daily.EXTERNAL_MARTS]


def run_daily_build(warehouse, source_dir, refresh=()):
    sources = Sources(warehouse.spark, source_dir)
    counts_df = daily.build_warehouse(
        warehouse, sources, RECORDED_HISTORY, refresh, daily.EXTERNAL_MARTS
    )
    return {row.table_name: row.row_count for row in counts_df.collect()}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    return Warehouse(spark, str(tmp_path_factory.mktemp("built")))


@pytest.fixture(scope="module", autouse=True)
def row_counts(built, sample_dir):
    return run_daily_build(built, sample_dir)


def test_rebuild_loads_only_tables_affected_by_refresh(built, row_counts, sample_dir):
    existing_batches = set(Path(built.root).glob("*/*/batch=*"))
    assert run_daily_build(built, sample_dir, refresh=["hub_ob*"]) == row_counts
    new_batches = set(Path(built.root).glob("*/*/batch=*")) - existing_batches
    expected = {object_hub.name, core_orphans.name, CATALOG.name}
    assert {batch.parent.name for batch in new_batches} == expected
    assert_matches_sql(
        rows_of(built, object_hub).collect(),
        sample_dir,
        build_spec_sql(object_hub.name),
    )


def test_public_views_can_be_published_in_new_session(built, row_counts):
    new_session = built.spark.newSession()
    daily.publish_views(Warehouse(new_session, built.root))
    for name, mart in daily.PUBLIC_VIEWS.items():
        assert new_session.table(name).count() == row_counts[mart.name]


def test_views_are_not_materialized(built):
    materialized = {table.table.name for table in built.tables()}
    assert {"mart_lims", "curated_lists"} <= materialized
    assert not {"mart_fastq_history", "mart_accreditation"} & materialized


def test_each_entity_hub_is_exposed_as_separate_table(built):
    readers = build_readers(built, [])
    for entity in ENTITIES:
        assert set(values(readers[f"{entity_hubs.name}__{entity}"](), "entity")) == {
            entity
        }


def test_catalog_describes_every_mart(built):
    catalog = built.open(CATALOG).read().collect()
    assert {row.table_name for row in catalog} == {
        m.name for m in TABLES if "mart_" in m.name
    }
    assert all(
        row.table_description.endswith(".") and row.table_remark for row in catalog
    )


def test_build_without_new_data_writes_only_catalog(built, row_counts, sample_dir):
    existing_batches = set(Path(built.root).glob("*/*/batch=*"))
    next_day_history = LoadHistory({}, RECORDED_HISTORY.present + timedelta(days=1))
    daily.build_warehouse(built, Sources(built.spark, sample_dir), next_day_history)
    new_batches = set(Path(built.root).glob("*/*/batch=*")) - existing_batches
    assert {batch.parent.name for batch in new_batches} == {CATALOG.name}


def test_recorded_history_references_only_known_tables():
    known_tables = {model.name for model in (*daily.CORE, *daily.SUPPORTING_MODELS)}
    assert set().union(*RECORDED_HISTORY.earlier.values()) <= known_tables
