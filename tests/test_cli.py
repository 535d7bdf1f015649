"""End-to-end tests of daily warehouse operations through the CLI."""

import json

import pytest

from labstrata.cli import main
from labstrata.sources.schemas import USAGE_COLUMNS
from labstrata.sources.sheets import LIMS_HEADERS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    parse_timestamp,
    get_tab_headers,
    values,
    write_export,
    write_sources,
)

RUN_ID = "250403_A90001_0038_BZYSG4E3FR"
LOG_HEADERS = [
    "LibraryID",
    "IlluminaID",
    "Timestamp",
    "ProjectOwner",
    "ProjectName",
    *LIMS_HEADERS,
]
SITE_REPORT_EVENT = {
    "event_id": "e1",
    "detail_type": "VariantMonitoringResult",
    "event_source": "lab.variantmonitoring",
    "event_time": parse_timestamp("2025-04-03"),
    "detail": '{"portalRunId": "r", "monitoringSites": [{"pos": 7}]}',
}


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Create a directory with nearly empty sources and a warehouse populated by two daily builds."""
    home = tmp_path_factory.mktemp("cli")
    empty_tables = {name: [] for name in generate_edge_case_tables(seed=0)}
    write_sources(
        home / "sources", **{**empty_tables, "bus_events": [SITE_REPORT_EVENT]}
    )
    warehouse_arg = f"--warehouse={home}/warehouse"
    sources_arg = f"--sources={home}/sources"

    assert main(["stream", "variant_sites", "routing", warehouse_arg, sources_arg]) == 0
    write_export(
        home / "workbook/2025.csv", get_tab_headers("2025"), ["L2400001", " - "], [" "]
    )
    write_export(home / "bills/march.csv", USAGE_COLUMNS, ["u1"], [" "])
    for export_type, export_path in [
        ("tracking", f"{home}/workbook"),
        ("usage", f"{home}/bills"),
    ]:
        assert (
            main(
                [
                    "ingest",
                    export_type,
                    export_path,
                    "--exported-at=2025-04-01",
                    warehouse_arg,
                ]
            )
            == 0
        )
    for day, library_id in [
        ("2025-04-03", "L2400001"),
        ("2025-04-04", "L2400002_topup"),
    ]:
        row = [library_id, RUN_ID, day, "New Group", "Atlas"]
        export_path = write_export(home / f"{day}.csv", LOG_HEADERS, row)
        assert (
            main(
                [
                    "ingest",
                    "lims",
                    export_path,
                    f"--exported-at={day}T13:10",
                    warehouse_arg,
                ]
            )
            == 0
        )
        options = [
            f"--load-time={day}T13:40",
            "--group=New Group",
            warehouse_arg,
            sources_arg,
        ]
        assert main(["build", "--database=default", *options]) == 0
    return home


@pytest.fixture
def result(spark, home, tmp_path):
    """Return a function that runs a CLI command and collects its output rows."""

    def run_command(*args):
        assert (
            main([*args, f"--warehouse={home}/warehouse", f"--output={tmp_path}/out"])
            == 0
        )
        return values(spark.read.parquet(f"{tmp_path}/out"))

    return run_command


def test_ingested_exports_accumulate_in_the_marts(result):
    query = "SELECT library_id FROM lims JOIN mart_new_group_lims USING (library_id)"
    assert result("sql", query) == {"L2400001": 1, "L2400002": 1}


def test_ingested_cells_are_cleaned_and_staged_only_once(result):
    query = """SELECT sample_id FROM stage_tracking_changes
        UNION ALL SELECT usage_id FROM stage_usage_rows"""
    assert result("sql", query) == {"-": 1, "u1": 1}


def test_build_loads_staged_stream_records_exactly_once(result):
    query = """SELECT sat.pos FROM sat_variant_sites sat
        JOIN variant_sites staged ON staged.load_datetime = sat.staged_at"""
    assert result("sql", query) == {7: 1}


def test_permanent_views_reflect_latest_build(spark, home):
    assert spark.newSession().table("default.lims").count() == 2
    assert spark.newSession().table("default.fastq_history").isEmpty()


def test_request_applies_filter(result):
    [row] = result("request", "lims", '{"alias_library_id": {"isNull": false}}')
    assert row[:2] == ("L2400002", RUN_ID)


def test_share_applies_column_allowlist_and_row_filter(result):
    shared_rows = result(
        "share", "lims", "--allow", "owner_id", "--where", "library_id LIKE '%1'"
    )
    assert shared_rows == {"New Group": 1}


def test_page_applies_sort_order_and_offset(result):
    request = '{"mart": "lims", "columns": ["library_id"], "order": ["-library_id"], "offset": 1}'
    assert result("page", request) == {"L2400001": 1}


def test_share_can_be_published_for_other_sessions(spark, result):
    result("share", "lims", "--allow", "owner_id", "--publish", "partners", "owners")
    assert values(spark.newSession().table("partners.owners")) == {"New Group": 2}


def test_query_runs_single_load_at_given_load_time(spark, tmp_path):
    event = {
        "s3_object_id": "1",
        "event_time": parse_timestamp("2025-01-01"),
        "landed_at": parse_timestamp("2026-12-01"),
    }
    source_dir = write_sources(tmp_path, object_events=[event])
    options = [f"--sources={source_dir}", f"--output={tmp_path}/o"]
    assert (
        main(["query", "sat_object_history", "--load-time=2026-12-02", *options]) == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/o"), "load_datetime") == {
        parse_timestamp("2026-12-02"): 1
    }


def test_follow_ingests_configured_feeds(spark, home, tmp_path, result):
    feed = {"name": "bus_events", "ddl": "event_id string, event_time timestamp_ntz"}
    feed |= {"key": ["event_id"], "order": ["event_time"], "dated_by": "event_time"}
    (tmp_path / "feeds.json").write_text(json.dumps([feed]))
    path_args = [f"--warehouse={home}/warehouse", f"--sources={home}/sources"]
    assert main(["follow", f"--feeds={tmp_path}/feeds.json", *path_args]) == 0
    assert result("sql", "SELECT event_id FROM current_bus_events") == {"e1": 1}


def test_any_declared_table_can_be_replicated(result, tmp_path):
    dump_path = write_export(tmp_path / "dump.csv", ["id", "name"], [7, "seven"])
    table_args = ["--table", "numbers", "id int, name string", "--key", "id"]
    assert result("replicate", dump_path, *table_args) == {(7, "seven"): 1}


def test_commands_without_warehouse_print_results(home, tmp_path, capsys):
    (tmp_path / "event.json").write_text('{"detail_type": "Archived"}')
    assert main(["archive", str(tmp_path)]) == 0
    assert main(["query", "primary_key_audit", f"--sources={home}/sources"]) == 0
    stdout = capsys.readouterr().out
    assert "Archived" in stdout and "object_events" in stdout


def test_maintenance_lists_superseded_batches_and_deletes_nothing(home, capsys, result):
    assert (
        main(["maintain", "--compact", "hub_library", f"--warehouse={home}/warehouse"])
        == 0
    )
    assert capsys.readouterr().out.count("/hub_library/batch=") == 2
    assert len(list(home.glob("warehouse/vault/hub_library/batch=*"))) == 3
    assert result("sql", "SELECT count(*) AS n FROM hub_library") == {2: 1}


def test_failed_build_returns_nonzero_exit_code(spark, tmp_path, caplog):
    source_dir = write_sources(tmp_path / "sources", curated_pairs=[])
    assert (
        main(["build", f"--sources={source_dir}", f"--warehouse={tmp_path}/warehouse"])
        == 1
    )
    assert "skipped" in caplog.text and "mart_lims" in caplog.text
    assert (tmp_path / "warehouse/vault/same_as_workflow_run").exists()
