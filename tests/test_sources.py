"""Tests for CSV export and dump ingestion, and for the archive and change lake readers."""

import json
import os
from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from labstrata.operators.constraints import KeyViolation, SchemaDrift
from labstrata.sources import sheets
from labstrata.sources.archive import summarize_archive, read_archive
from labstrata.sources.csv_files import (
    TYPICAL_HEADER_BYTES,
    BadExport,
    csv_reader,
    read_csv_layout,
    write_csv,
)
from labstrata.sources.lake import ChangeLake
from labstrata.sources.replica import Replica, load_replica
from labstrata.sources.schemas import USAGE_COLUMNS
from labstrata.sources.usage import LANDED_USAGE, ingest_usage_folder
from labstrata.warehouse import Layer, Table
from labstrata.warehouse.files import Folder
from tests.support import (
    parse_timestamp,
    create_df,
    get_tab_headers,
    values,
    write_export,
)

EXPORTED_AT = parse_timestamp("2025-07-01 13:10")
PARTS_REPLICA = Replica(
    Table(
        "parts",
        Layer.REPLICA,
        "id bigint, kind string, made timestamp_ntz",
        key=("id",),
    ),
    allowed={"kind": ["nut", ""]},
)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "null",
        " a ",
        "a,b",
        '"',
        '""',
        '\\"',
        "a\\",
        "#a",
        "\r",
        "a\r\nb",
    ]
    texts += ["\n", 'a\0"b', "\N{ZERO WIDTH NO-BREAK SPACE}x", "\N{ALIEN MONSTER}"]
    ddl = "first string, moment timestamp_ntz, last string"
    rows = [
        (text, parse_timestamp("2025-10-05 02:30:00.000001"), text) for text in texts
    ]
    write_csv(create_df(spark, ddl, rows), str(tmp_path / "out"))
    assert values(csv_reader(spark, ddl).csv(str(tmp_path / "out"))) == Counter(rows)


def test_lims_export_overwrites_landing_table(warehouse, tmp_path):
    headers = ["", "Notes", *sheets.LIMS_HEADERS]
    old_export = write_export(tmp_path / "old.csv", headers, ["", "stale"])
    sheets.ingest_lims_export(warehouse, old_export, EXPORTED_AT)
    rows = [
        ["", ' say "hi",\r\nbye ', " - "],
        ["only unnamed", "_", "-"],
        ["", " ", "__"],
    ]
    new_export = write_export(tmp_path / "new.csv", headers, *rows, rows[0])
    sheets.ingest_lims_export(warehouse, new_export, EXPORTED_AT)

    landed_df = warehouse.open(sheets.LANDED_LIMS).read()
    assert values(landed_df, "notes", "illumina_id") == {
        ('say "hi",\r\nbye', "-"): 2,
        ("", None): 1,
    }
    assert values(landed_df, "exported_at", "sheet_name") == {
        (EXPORTED_AT, "Sheet1"): 3
    }


def test_missing_header_fails(warehouse, tmp_path):
    export = write_export(
        tmp_path / "log.csv", [h for h in sheets.LIMS_HEADERS if h != "Trello"]
    )
    with pytest.raises(BadExport, match="Trello"):
        sheets.ingest_lims_export(warehouse, export, EXPORTED_AT)


@pytest.fixture
def workbook(spark, tmp_path):
    workbook_dir = tmp_path / "workbook"
    for tab, extra_headers in [
        ("2018", []),
        ("2025", ["RequestFormID", "Study"]),
        ("Notes", []),
    ]:
        headers = [*extra_headers, *get_tab_headers(tab)]
        write_export(
            workbook_dir / f"{tab}.csv", headers, headers, ["-"], line_end="\n"
        )
    write_export(workbook_dir / "2026.csv", get_tab_headers("2026"))
    return sheets.list_workbook_tabs(spark, str(workbook_dir))


def test_tabs_are_normalized_to_common_schema(warehouse, workbook):
    landed_df = sheets.ingest_tracking_export(warehouse, workbook, EXPORTED_AT)
    assert values(landed_df, "sheet_name", "run", "study", "qpcr_id") == Counter(
        [
            ("2018", "Baymax run#", "Study", None),
            ("2025", "Baymax run#", None, "qPCR ID"),
        ]
    )


def test_workbook_row_count_mismatch_fails_before_landing(
    warehouse, workbook, monkeypatch
):
    original_keep_as_csv = sheets.keep_as_csv
    monkeypatch.setattr(
        sheets, "keep_as_csv", lambda *args: original_keep_as_csv(*args).limit(1)
    )
    with pytest.raises(BadExport, match="hold 2 rows"):
        sheets.ingest_tracking_export(warehouse, workbook, EXPORTED_AT)
    assert not warehouse.open(sheets.LANDED_TRACKING).exists


def test_usage_files_may_differ_in_header_case_column_order_and_line_endings(
    warehouse, tmp_path
):
    usage_dir = tmp_path / "bills"
    first_file = write_export(
        usage_dir / "a.csv", [c.upper() for c in USAGE_COLUMNS], [" 007\t", "-"], []
    )
    write_export(
        usage_dir / "b.csv", USAGE_COLUMNS[::-1], ["2025-01-31"], line_end="\n"
    )
    (usage_dir / "notes.txt").write_text("not a bill")
    os.utime(first_file, (0, 86400.5))

    landed_df = ingest_usage_folder(warehouse, str(usage_dir))
    assert values(
        landed_df, "file_name", "usage_id", "uc_name", "billing_date"
    ) == Counter([("a.csv", "007", "-", None), ("b.csv", None, None, "2025-01-31")])
    assert parse_timestamp("1970-01-02 00:00:00.5") in values(landed_df, "delivered_at")


def test_usage_folder_requires_csv_files_with_matching_columns(warehouse, tmp_path):
    usage_dir = tmp_path / "bills"
    with pytest.raises(BadExport, match="no CSV file"):
        ingest_usage_folder(warehouse, str(usage_dir))
    write_export(usage_dir / "a.csv", USAGE_COLUMNS)
    write_export(usage_dir / "b.csv", [*USAGE_COLUMNS, "discount"])
    with pytest.raises(BadExport, match="differ"):
        ingest_usage_folder(warehouse, str(usage_dir))
    assert not warehouse.open(LANDED_USAGE).exists


@pytest.fixture
def dump(tmp_path):
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    lines = [f"{2**62 + 1},nut,2025-01-01 00:00:00.000001", '2,"",', "3,Nut,", "4,,"]
    (dump_dir / "a.csv").write_text("\n".join(["id,kind,made", *lines]))
    return dump_dir


def test_replica_applies_schema_and_quarantines_disallowed_values(warehouse, dump):
    assert values(load_replica(warehouse, PARTS_REPLICA, str(dump))) == Counter(
        [
            (2**62 + 1, "nut", parse_timestamp("2025-01-01 00:00:00.000001")),
            (2, "", None),
        ]
    )
    assert values(warehouse.open(PARTS_REPLICA.set_aside).read(), "id") == Counter(
        [3, 4]
    )


@pytest.mark.parametrize(
    "text, error, message",
    [
        ("id,sort,made\n5,nut,", Exception, "FAILED_READ_FILE"),
        ("id,kind,made\nfive,nut,", Exception, "FAILED_READ_FILE"),
        ("id,kind,made\n2,nut,", KeyViolation, "1 repeated"),
    ],
)
def test_invalid_dump_leaves_replica_unchanged(text, error, message, warehouse, dump):
    before = values(load_replica(warehouse, PARTS_REPLICA, str(dump)))
    (dump / "b.csv").write_text(text)
    with pytest.raises(error, match=message):
        load_replica(warehouse, PARTS_REPLICA, str(dump))
    assert values(warehouse.open(PARTS_REPLICA.table).read()) == before


@pytest.mark.parametrize("indent", [None, 2])
def test_archive_is_read_recursively(indent, spark, tmp_path):
    details = {
        "x.json": {"a": {"b": 1}},
        "a/x.json": {},
        "a/b/c/x.json": "{}",
        "d=1/x.json": None,
    }
    for index, (name, detail) in enumerate(details.items()):
        event = {
            "event_id": str(index % 3),
            "event_time": "2025-01-01T23:59:59",
            "detail": detail,
        }
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(json.dumps(event, indent=indent))
    (tmp_path / "a/README.txt").write_text("two\nlines\n")
    documents_df = read_archive(spark, str(tmp_path), one_per_file=bool(indent))
    assert values(summarize_archive(documents_df)) == {
        (None, None, date(2025, 1, 1), 4, 3, 2): 1
    }


def test_malformed_document_fails_archive_read(spark, tmp_path):
    # The second test document is deliberately truncated.
    (tmp_path / "events.jsonl").write_text('{"event_id": "1"}\n{"event_id": \n')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        summarize_archive(read_archive(spark, str(tmp_path))).collect()


@pytest.mark.parametrize("size", [TYPICAL_HEADER_BYTES - 6, 3 * TYPICAL_HEADER_BYTES])
def test_long_header_is_read_in_full(size, spark, tmp_path):
    file = write_export(tmp_path / "wide.csv", headers := ("a", "b" * size), ["1", "2"])
    assert read_csv_layout(Folder(spark, str(tmp_path)), file) == (headers, "\r\n")


@pytest.fixture
def lake(spark, tmp_path):
    return ChangeLake(spark, str(tmp_path / "lake"), str(tmp_path / "catalog"))


def write_landing_file(tmp_path, change_date, name="part", **row):
    partition_dir = tmp_path / "lake" / f"change_date={change_date}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / "manifest.json").write_text("{}")
    if row:
        pq.write_table(pa.Table.from_pylist([row]), partition_dir / f"{name}.parquet")


def test_lake_schema_adds_new_columns_and_retains_dropped_columns(
    lake, tmp_path, caplog
):
    write_landing_file(tmp_path, "2025-01-01", id=1, old="o")
    write_landing_file(tmp_path, "2025-01-02")
    assert values(lake.scan()) == {(1, "o", date(2025, 1, 1)): 1}

    write_landing_file(
        tmp_path, "2025-01-01", name="added later", id=2, old="o", never_inspected="x"
    )
    write_landing_file(tmp_path, "2025-01-02", id=3, new="n")
    assert values(lake.scan().drop("change_date")) == Counter(
        [(1, "o", None), (2, "o", None), (3, None, "n")]
    )
    assert "['old'] are gone" in caplog.text


def test_lake_rejects_column_type_change(lake, tmp_path):
    write_landing_file(tmp_path, "2025-01-01", id=1)
    lake.scan()
    write_landing_file(tmp_path, "2025-01-02", id="one")
    with pytest.raises(SchemaDrift, match="id changed its type"):
        lake.scan()
