"""Build ordering, failure handling, restart and full refresh."""

from collections import Counter
from dataclasses import replace

import pytest

from labstrata.operators.constraints import KeyViolation, SchemaDrift
from labstrata.plans.build import Build, BuildFailed
from labstrata.plans.model import APPEND, incremental, full_refresh, view
from labstrata.sources.tables import Sources
from labstrata.warehouse import Layer, Table
from tests.support import parse_timestamp, create_df, values, write_sources


def make_notes_table(name):
    return Table(name, Layer.VAULT, "note string", key=("note",))


def unchanged(rows):
    return rows


@incremental(make_notes_table("base"), APPEND, ["curated_pairs"])
def base(load, pairs):
    return load.stamp(pairs)


@pytest.fixture
def build(spark, warehouse, tmp_path):
    sources = Sources(spark, write_sources(tmp_path, curated_pairs=[{"note": "a"}]))
    return lambda load_date, **options: Build(
        warehouse, sources, parse_timestamp(load_date), **options
    )


def test_failure_skips_only_downstream_models_and_restart_completes_build(
    build, warehouse
):
    transient_errors = [OSError("storage is away")]

    @full_refresh(make_notes_table("flaky"), [base])
    def flaky(rows):
        if transient_errors:
            raise transient_errors.pop()
        return rows

    dependent = full_refresh(
        make_notes_table("dependent"),
        [view(make_notes_table("between"), [flaky])(unchanged)],
    )(unchanged)
    sibling = full_refresh(make_notes_table("sibling"), [base])(unchanged)
    models = [dependent, sibling, flaky, base]

    with pytest.raises(BuildFailed, match="storage is away") as exc_info:
        build("2025-01-01").run(models)
    assert (list(exc_info.value.errors), exc_info.value.skipped) == (
        ["flaky"],
        ["dependent"],
    )
    assert {stored.table.name for stored in warehouse.tables()} == {"base", "sibling"}

    build("2025-01-01").run(models)
    for model in models:
        assert values(warehouse.open(model.table).read()) == {"a": 1}


def test_full_refresh_overwrites_existing_rows(build, warehouse):
    build("2025-01-01").run([base])
    build("2025-01-02").run([base])
    assert values(warehouse.open(base.table).read()) == Counter("aa")
    build("2025-01-02").run([base], refresh=[base])
    assert values(warehouse.open(base.table).read()) == Counter("a")


def test_load_with_key_violation_is_not_committed(build, warehouse):
    build("2025-01-01", audited=True).run([base])
    with pytest.raises(BuildFailed) as exc_info:
        build("2025-01-02", audited=True).run([base])
    assert isinstance(exc_info.value.errors["base"], KeyViolation)
    assert values(warehouse.open(base.table).read()) == {"a": 1}


def test_missing_source_column_fails_instead_of_loading_nulls(
    spark, warehouse, tmp_path
):
    missing_column_df = create_df(
        spark, "list_name string, left_id string, right_id string", [("a", "b", "c")]
    )
    missing_column_df.write.parquet(f"{tmp_path}/curated_pairs.parquet")
    with pytest.raises(BuildFailed, match="note is missing"):
        Build(
            warehouse,
            Sources(spark, str(tmp_path)),
            parse_timestamp("2025-01-01"),
            audited=True,
        ).run([base])


def test_incremental_table_catches_up_after_missed_build_without_duplicates(
    build, warehouse
):
    @incremental(make_notes_table("days"), APPEND, ["curated_pairs"])
    def days(load, pairs):
        return pairs.selectExpr(f"'{load.time.day}' AS note")

    intermediate_view = view(make_notes_table("between"), [days])(unchanged)
    downstream = incremental(
        make_notes_table("copy"), APPEND, [intermediate_view], news_only=True
    )(base.compute)
    for day, models in enumerate(
        [[days, downstream], [days], [days, downstream], [downstream]], start=1
    ):
        build(f"2025-01-0{day}").run(models)
    assert values(warehouse.open(downstream.table).read()) == Counter("123")


def test_schema_change_requires_full_refresh(build, warehouse):
    build("2025-01-01").run([base])
    altered_model = replace(
        base, table=replace(base.table, ddl="note string, left_id string")
    )
    with pytest.raises(BuildFailed) as exc_info:
        build("2025-01-02").run([altered_model])
    assert isinstance(exc_info.value.errors["base"], SchemaDrift)
    build("2025-01-02").run([altered_model], refresh=[altered_model])
    assert values(warehouse.open(altered_model.table).read()) == {("a", None): 1}


def test_table_reloads_only_when_inputs_change(build, warehouse, tmp_path):
    downstream = full_refresh(
        make_notes_table("copy"), [view(make_notes_table("between"), [base])(unchanged)]
    )(unchanged)

    def build_and_get_batch_dates(load_date):
        build(load_date, skip_unchanged=True).run([base, downstream])
        return {
            warehouse.open(model.table).last_label[:8] for model in (base, downstream)
        }

    assert (
        build_and_get_batch_dates("2025-01-01")
        == build_and_get_batch_dates("2025-01-02")
        == {"20250101"}
    )
    write_sources(tmp_path, curated_pairs=[{"note": "b"}])
    assert build_and_get_batch_dates("2025-01-03") == {"20250103"}
