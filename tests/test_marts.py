"""Tests for the flat library table and the group marts, using small inline datasets."""

from collections import Counter
from datetime import date

from labstrata.marts import groups, lims
from labstrata.marts.files import FASTQ
from labstrata.vault.links import PROJECT_OWNER_LINK
from tests.support import parse_timestamp, create_df, values

RUN_ID = "250403_A90001_0038_BZYSG4E3FR"


def compute_flat_libraries(spark, *inputs):
    tables = (model.table for model in lims.flat_libraries.inputs)
    input_dfs = (
        create_df(spark, table.ddl, rows)
        for table, rows in zip(tables, inputs, strict=True)
    )
    return lims.flat_libraries.compute(*input_dfs)


def test_library_uses_latest_attributes_of_its_longest_alias(spark):
    library_ids = ["L2400001", "L2400001_topup", "L2400001_topup2"]
    attributes = [
        {
            "library_id": library_ids[2],
            "load_datetime": parse_timestamp("2025-01-01"),
            "quality": "poor",
        },
        {
            "library_id": library_ids[2],
            "load_datetime": parse_timestamp("2025-02-01"),
            "quality": "good",
        },
        {
            "library_id": library_ids[0],
            "load_datetime": parse_timestamp("2025-03-01"),
            "quality": "borderline",
        },
    ]
    owners = [
        {"library_id": library_id, "project_owner": f"of {library_id}"}
        for library_id in library_ids
    ]
    flat_df = compute_flat_libraries(
        spark,
        [(library_id, RUN_ID) for library_id in library_ids],
        [],
        owners,
        attributes,
    )
    assert values(
        flat_df, "library_id", "sequencing_run_date", "owner_id", "quality"
    ) == {("L2400001", date(2025, 4, 3), "of L2400001_topup2", "good"): 1}


def test_excludes_run_only_if_all_its_records_have_failed_status(spark):
    records = [
        ("failed", "FAILED"),
        ("redone", "FAILED"),
        ("redone", "SUCCEEDED"),
        ("mute", None),
    ]
    runs = [
        {"sequencing_run_id": run_id, "status": status} for run_id, status in records
    ]
    run_links = [
        ("L2400001", run_id) for run_id in ("failed", "redone", "mute", "unknown")
    ]
    flat_df = compute_flat_libraries(spark, run_links, runs, [], [])
    assert values(flat_df, "sequencing_run_id") == Counter(
        ["redone", "mute", "unknown"]
    )


def test_group_marts_filter_by_owner(spark):
    columns = ("library_id", "sequencing_run_id", "owner_id", "project_id")
    rows = [
        ("L1", "own", "A.B", "shared"),
        ("L1", "lent", "Other", "shared"),
        ("L2", "not their project", "A.B", "foreign"),
        ("L3", "named", "Other", "x-a.b-y"),
        ("L4", "nearly named", "Other", "axb"),
        (None, "no library", "Other", "a.b"),
    ]
    flat_df = create_df(spark, lims.LIMS.ddl, [dict(zip(columns, row)) for row in rows])
    owners_df = create_df(
        spark, PROJECT_OWNER_LINK.ddl, [("shared", "A.B"), ("shared", "Other")]
    )
    files_df = create_df(
        spark, FASTQ.ddl, [dict(zip(columns, row[:2])) for row in rows]
    )

    owned_df = groups.get_owned_libraries(flat_df, owners_df, "A.B")
    related_df = groups.get_related_libraries(flat_df, owners_df, "A.B")
    assert values(owned_df, "sequencing_run_id") == {"own": 1}
    assert values(related_df, "sequencing_run_id") == Counter(["own", "lent", "named"])
    assert values(
        groups.get_library_files(owned_df, files_df), "sequencing_run_id"
    ) == {"own": 1}
