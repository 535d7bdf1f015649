"""Generate small source tables that cover edge cases and malformed input.

All values, including the corrupted ones, are synthetic. They are sampled from small pools to
force key collisions and sort ties. Only the constraints that the sources guarantee are enforced:
unique IDs and no nulls in non-nullable columns.
"""

import json
from datetime import timedelta
from random import Random

from labstrata.sources.schemas import LIMS_COLUMNS, TRACKING_COLUMNS, USAGE_COLUMNS
from labstrata.streaming.routes import ROUTES
from tests.support import parse_timestamp

BLANK_VALUES = [None, "", "_", "__", "-", " - ", " ", "\t\xa0", "\r\n"]
NON_BLANK_VALUES = [
    "a",
    "A",
    " a",
    "a\N{EM SPACE}",
    "a\r\nb",
    "ab",
    "b",
    'x"y\\',
    "c,d",
]
NON_BLANK_VALUES += ["\N{ALIEN MONSTER}", "\N{FULLWIDTH LATIN SMALL LETTER Z}"]
TEXT_VALUES = [*BLANK_VALUES, *NON_BLANK_VALUES]
LIBRARY_IDS = [f"L240000{n}" for n in range(5)] + [
    "LPRJ240001",
    "L2400001_topup",
    "L2400001_rerun",
]
EDGE_CASE_LIBRARY_IDS = [
    "L2400001_topup2",
    "pool_rerun",
    "l2400002",
    " L2400002",
    "L2400003\n",
    *BLANK_VALUES,
]
SEQUENCING_RUN_IDS = [
    "250403_A90001_0038_BZYSG4E3FR",
    "20250404_LH90002_0177_AZRS2NEHC8",
    "700101_A90001_0001_AAAAAAAAAA",
    "690230_A90001_0002_AAAAAAAAAA",
]
EDGE_CASE_RUN_IDS = [
    "691231_A90001_0003_AAAAAAAAAAx",
    "2504031_A90001_0004_AAAAAAAAAA",
    " run",
    "",
    None,
]
WORKFLOW_RUN_IDS = [f"202501{n:02d}abcdEF{n:02d}" for n in range(24)]
OWNERS = ["Velmorix", "Velmorix", " Velmorix ", "velmorix", "Other", "", None]
PROJECTS = ["Atlas", "Atlas", " Atlas", "xVELMORIXy", "Beta", " ", None]
UUIDS = [f"{n:08x}-0000-4000-8000-00000000000A" for n in range(8)]
NUMERIC_STRINGS = [
    *(
        "1.5",
        "-0.005",
        "+2.",
        ".125",
        "4.8E-7",
        "1e3",
        " 7.005 ",
        "\t3",
        "99999.5",
        "100000",
    ),
    *(
        "99999999.995",
        "1e40",
        "0.000000000000000000005",
        "1,204.50",
        "n/a",
        "NaN",
        "１",
        "",
        None,
    ),
]
EXPORT_TIMESTAMPS = [
    parse_timestamp(f"{day} 13:10")
    for day in ("2025-07-01", "2025-10-01", "2026-01-01", "2026-05-01")
]

# Cover load times, a daily load, and the DST gap in the test session's time zone.
BASE_TIMESTAMPS = [
    "2025-07-02",
    "2025-10-02",
    "2026-01-02",
    "2026-04-02",
    "2025-03-01 13:40",
]
TIMESTAMPS = [
    parse_timestamp(timestamp) + offset
    for timestamp in [*BASE_TIMESTAMPS, "2025-10-05 02:30", "2024-12-31"]
    for offset in (
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(days=-1),
        timedelta(hours=30),
    )
]
JSON_VALUES = [
    "x",
    "",
    "true",
    'say "1"\n\\',
    None,
    True,
    False,
    0,
    -12,
    80.0,
    0.0001,
    46679234000,
]
JSON_VALUES += [12345678.5, [], [1, "a", None], {}, {"b": 1, "a": "2"}]


class RandomDataGenerator(Random):
    """Generate random values and lists for the source tables."""

    def maybe(self, common_values, edge_values=(None,), chance=0.25):
        return self.choice(edge_values if self.random() < chance else common_values)

    def text(self):
        return self.choice(TEXT_VALUES)

    def time(self):
        return self.maybe(TIMESTAMPS, chance=0.1)

    def library(self):
        return self.maybe(LIBRARY_IDS, EDGE_CASE_LIBRARY_IDS)

    def run(self):
        return self.maybe(SEQUENCING_RUN_IDS, EDGE_CASE_RUN_IDS)

    def record(self):
        return self.maybe([f"rec{n}" for n in range(45)], chance=0.1)

    def some(self, make_item):
        """Return None or a random list that may be empty or contain nulls and duplicates."""
        items = [
            self.maybe([make_item()], chance=0.1) for _ in range(self.randrange(5))
        ]
        return self.maybe([items, items + items[:1]], chance=0.1)

    def texts(self, field_names):
        return {name: self.text() for name in field_names.split()}


def _make_sheet_row(rng, columns):
    if rng.random() < 0.1:
        return {
            name: rng.choice(rng.choice([BLANK_VALUES[:5], BLANK_VALUES[6:]]))
            for name in columns
        }
    return {name: rng.text() for name in columns} | {
        "library_id": rng.library(),
        "subject_id": rng.maybe([f"S{n}" for n in range(60)], BLANK_VALUES),
        "external_subject_id": rng.maybe([f"S{n}" for n in range(60)], BLANK_VALUES),
        "project_owner": rng.choice(OWNERS),
        "project_name": rng.choice(PROJECTS),
        "workflow": rng.maybe(
            ["research", "germline only"], ["Research", *BLANK_VALUES]
        ),
        "library_type": rng.maybe(["WGS"], ["Exome", "WGS ", None], 0.2),
        "assay": rng.maybe(["Nano"], ["x10X", "Takara", None], 0.2),
        "comments": rng.maybe(TEXT_VALUES, ["DNS", "is dns?", "D\nNS"]),
    }


def _make_export_snapshots(rng, make_row, new_rows_per_export):
    """Generate full snapshots in which rows are added, removed, duplicated and re-added."""
    rows, row_pool = [], []
    for export_index, exported_at in enumerate(EXPORT_TIMESTAMPS):
        row_pool += [make_row(export_index) for _ in range(new_rows_per_export)]
        rows += [
            {**row, "exported_at": exported_at}
            for row in rng.choices(row_pool, k=len(row_pool))
        ]
    return rows


def _make_tracking_row(rng):
    sheet_name = rng.maybe(
        ["2017", "2018", "2019", "2025"], [" 2025", "-", "Notes"], 0.1
    )
    return _make_sheet_row(rng, TRACKING_COLUMNS) | {"sheet_name": sheet_name}


def _make_lims_row(rng, export_index):
    dates = [
        f"2025-{month + 2 * export_index:02d}-0{day}"
        for month in (3, 4, 5)
        for day in (1, 5)
    ]
    edge_case_dates = [
        f" {dates[0]}\n",
        "2025-02-30",
        "2025-1-1",
        "01/02/2025",
        "2030-01-01 x",
        *BLANK_VALUES,
    ]
    return _make_sheet_row(rng, LIMS_COLUMNS) | {
        "illumina_id": rng.run(),
        "run_date": rng.maybe(dates, edge_case_dates),
        "run": rng.choice(
            ["9", "10", "007", " 10", "1234567890", "-1", "9b", "９", None]
        ),
    }


def _make_object_key(rng):
    prefixes = [
        "byob-icav2/prod/primary",
        "byob-icav2/c\nd/ANALYSIS",
        "byob-icav2//x/logs",
        "v1",
        "",
    ]
    folders = [rng.choice(prefixes), rng.run() or "", rng.choice(WORKFLOW_RUN_IDS[:4])]
    stems = [
        f"{rng.library()}_{rng.library()}",
        "Undetermined",
        "a\\b",
        "",
        "iap_xaccount_test",
    ]
    suffixes = [
        ".fastq.gz",
        ".fastq.ora",
        "fastq.gz",
        ".FASTQ.GZ",
        ".bam",
        ".bam.bai",
        "/",
        ".tmp",
    ]
    path_parts = [folder for folder in folders if rng.random() < 0.9]
    return "/".join(
        [
            *path_parts,
            rng.maybe(stems[:1], stems) + rng.maybe(suffixes[:1], suffixes, 0.6),
        ]
    )


def _make_object_events(rng):
    locations = [
        (rng.choice(["b", "b", "c"]), _make_object_key(rng)) for _ in range(150)
    ]
    locations += [("b", "v1x"), ("bv", "1x"), ("b", "/bam"), ("b", "fastq.gz")]
    rows = []
    for index in range(600):
        bucket, key = rng.maybe(locations, locations[:1], 0.15)
        rows.append(
            rng.texts("sha256 e_tag attributes deleted_sequencer ingest_id")
            | {
                "s3_object_id": f"e{index}",
                "event_type": rng.maybe(["Created"], ["Deleted", "Other", "deleted"]),
                "bucket": bucket,
                "object_key": key,
                "version_id": rng.maybe(["null"], ["v2"]),
                "event_time": rng.time(),
                "size_bytes": rng.maybe([0, 999_999, 10**10, 2**53 + 1]),
                "last_modified_date": rng.time(),
                "storage_class": rng.maybe(["Standard", "DeepArchive", "deeparchive"]),
                "sequencer": rng.maybe(["1", "2", ""]),
                "is_delete_marker": False,
                "number_duplicate_events": index % 2,
                "deleted_date": rng.time(),
                "number_reordered": 0,
                "is_current_state": rng.random() < 0.8,
                "reason": rng.choice(NON_BLANK_VALUES),
                "archive_status": rng.maybe(["DeepArchiveAccess", "ArchiveAccess"]),
                "is_accessible": rng.maybe([True, False]),
                "landed_at": rng.choice(TIMESTAMPS),
            }
        )
    return rows


def _make_listed_object(rng):
    return {
        "id": rng.randrange(50),
        "bucket": rng.choice(["b", "old"]),
        "object_key": _make_object_key(rng),
        "size_bytes": rng.randrange(3),
        "last_modified_date": rng.choice([*TIMESTAMPS, *EXPORT_TIMESTAMPS]),
        "e_tag": rng.choice(NON_BLANK_VALUES),
    }


def _make_usage_row(rng):
    execution_id = rng.choice(UUIDS)
    metadata_pairs = [
        *[f"id:{execution_id}"] * 4,
        *[
            f"reference:lab--auto--rna--x--4-1--{rng.choice(WORKFLOW_RUN_IDS)}-{execution_id}"
        ]
        * 2,
        *(
            f"reference:step-{rng.choice(UUIDS)}",
            f"reference:-{execution_id}",
            "reference:",
        ),
        *(
            "reference",
            "id",
            "id:",
            " id:1",
            "xid:1",
            "license:a:b",
            "license:",
            "status:ok",
            "",
        ),
        "pipelineUuid:1\N{LINE SEPARATOR}2",
    ]
    dates = [
        "2025-01-31",
        " 2025-01-31",
        "2025-02-28T10:00:00Z",
        "2025-13-01",
        "12025-01-31",
    ]
    row = {name: rng.text() for name in USAGE_COLUMNS} | {
        "usage_id": rng.maybe([str(n) for n in range(40)], BLANK_VALUES, 0.1),
        "usage_context": rng.maybe(
            ["production"], ["development", "Staging", "staging", None]
        ),
        "usage_context_type": rng.maybe(["Project"], TEXT_VALUES),
        "category": rng.maybe(["Compute"], TEXT_VALUES),
        "metadata": rng.maybe(
            ["|".join(rng.sample(metadata_pairs, 4))], BLANK_VALUES, 0.1
        ),
        **{
            name: rng.choice(NUMERIC_STRINGS)
            for name in ("quantity", "price_per_unit", "cost")
        },
        **{
            name: rng.maybe(dates, BLANK_VALUES, 0.1)
            for name in ("usage_timestamp", "billing_date")
        },
    }
    blank_row = dict.fromkeys(USAGE_COLUMNS, rng.choice([None, "", " "]))
    file_metadata = {"file_name": "a.csv", "delivered_at": rng.choice(TIMESTAMPS)}
    return rng.maybe([row], [blank_row], 0.05) | file_metadata


def _make_json_object(rng, field_names, **typical_values):
    fields = {name: rng.choice(JSON_VALUES) for name in field_names.split()}
    fields |= {
        name: rng.maybe([value], JSON_VALUES, 0.15)
        for name, value in typical_values.items()
    }
    return {name: value for name, value in fields.items() if rng.random() < 0.9}


def _make_variant_site(rng):
    site = {
        "chrom": rng.maybe(["chr1", 7]),
        "pos": rng.maybe([1, 2, "2"], ["x", 2**40, None, [1]]),
        "ref": rng.maybe(["A"]),
        "dp": rng.maybe([30, 31], ["deep"]),
        "af": rng.maybe([0.501, 1, "0.25"], ["half", {}]),
        "filter_status": rng.maybe(["PASS", True]),
        "variant_emitted": rng.maybe([True, False], ["perhaps", None]),
    }
    return rng.maybe([site], [{}, 5], 0.05)


def _make_event_detail(rng):
    reads = {
        name: _make_json_object(rng, "ingestId rawMd5sum") for name in ("r1", "r2")
    }
    return _make_json_object(
        rng,
        "id refId action lane isValid readCount timestamp timeStamp endTime linkedLibrary",
        portalRunId=rng.choice(WORKFLOW_RUN_IDS),
        libraryId=rng.library(),
        status=rng.choice(["SUCCEEDED", "succeeded", "DRAFT "]),
        model=rng.choice(["LIBRARY", "library", "sample"]),
        data=_make_json_object(rng, "libraryId type coverage"),
        library=_make_json_object(rng, "libraryId"),
        readSet=_make_json_object(rng, "", **reads),
        qc=_make_json_object(rng, "r1Q20Fraction insertSizeEstimate"),
        linkedLibraries=rng.some(lambda: {"recordId": "r", "libraryId": rng.library()}),
        monitoringSites=rng.some(lambda: _make_variant_site(rng)),
    )


def _make_bus_event(rng, index):
    route = rng.choice(ROUTES)
    payload = json.dumps(_make_event_detail(rng), indent=rng.choice([None, 1]))
    invalid_payloads = [
        payload[:-1],
        payload + "}",
        payload + ",{}",
        f"[{payload}]",
        "{'a': 1}",
        "null",
        "",
        None,
    ]
    return {
        "event_id": f"ev{index}",
        "detail_type": rng.maybe(
            [route.detail_type], [route.detail_type.lower()], 0.05
        ),
        "event_source": rng.maybe([route.event_source], ["lab.manual"], 0.05),
        "event_time": rng.choice(TIMESTAMPS),
        "detail": rng.maybe([payload, f" {payload}\n"], invalid_payloads, 0.15),
    }


def _make_library_change(rng, index):
    return rng.texts("phenotype quality override_cycles") | {
        "history_id": index,
        "op": rng.maybe(["I", "U"], ["D", "u"], 0.1),
        "cdc_timestamp": rng.choice(TIMESTAMPS),
        "record_id": f"lib{rng.randrange(20)}",
        "library_id": rng.library(),
        "coverage": rng.maybe([0.1, 40.0]),
        "sample_record_id": rng.record(),
        "subject_record_id": rng.record(),
        "project_record_ids": rng.some(rng.record),
    }


def _make_metadata_record(rng, index):
    models = ["sample", "subject", "individual", "project", "contact", "Project"]
    return rng.texts("external_sample_id origin_label full_name description email") | {
        "record_id": f"rec{index}",
        "model": models[index % len(models)],
        "business_id": rng.maybe(
            ["Atlas"], [*OWNERS, *PROJECTS, *TEXT_VALUES, "S1", " S2 "], 0.6
        ),
        "linked_record_ids": rng.some(rng.record),
    }


def _make_comment(rng):
    return rng.texts("comment_id comment_text created_by") | {
        "created_at": rng.time(),
        "updated_at": rng.time(),
        "is_deleted": rng.maybe([True, False]),
    }


def _make_association(rng):
    link_fields = {"library_id": rng.library(), "association_date": rng.time()}
    return rng.texts("association_id status") | link_fields


def _make_workflow_run(rng, index):
    json_payloads = [
        '{"a": 1}',
        " [1, 2] ",
        "3",
        '"text"',
        "null",
        '{"a": 1',
        '{"a": 1} x',
        "",
        None,
    ]

    def make_cost_entry():
        amounts = {
            f"{kind}_cost": rng.choice(NUMERIC_STRINGS)
            for kind in ("total", "compute", "license")
        }
        return (
            rng.texts("comment_text ica_project") | amounts | {"entered_at": rng.time()}
        )

    return rng.texts(
        "execution_id run_name run_comment code_version validation_state"
    ) | {
        "run_record_id": f"wfr{index}",
        "origin": rng.maybe(["manager", "manager", "portal"], ["Manager"], 0.05),
        "portal_run_id": rng.maybe(WORKFLOW_RUN_IDS, ["", " x"], 0.05),
        "workflow_name": rng.maybe(["align", "call"], chance=0.1),
        "workflow_version": rng.maybe(["1", "2"]),
        "started_at": rng.time(),
        "ended_at": rng.time(),
        "end_status": rng.choice(
            ["done", "failed;;why", "a;;", ";;b;;c", "a;;;b", "", None]
        ),
        "input_json": rng.choice(json_payloads),
        "output_json": rng.choice(json_payloads),
        "libraries": rng.some(lambda: _make_association(rng)),
        "comments": rng.some(lambda: _make_comment(rng)),
        "cost_entries": rng.some(make_cost_entry),
        "landed_at": rng.choice(TIMESTAMPS),
    }


def _make_workflow_state(rng, index):
    return {
        "state_id": f"s{index}",
        "run_record_id": f"wfr{rng.randrange(10, 70)}",
        "status": rng.choice(["SUCCEEDED", "succeeded", "DRAFT", "FAILED"]),
        "state_time": rng.choice(TIMESTAMPS),
        "state_comment": rng.maybe(TEXT_VALUES, chance=0.6),
        "payload": rng.maybe(
            [rng.texts("payload_ref_id payload_version payload_data")]
        ),
        "landed_at": rng.choice(TIMESTAMPS),
    }


def _make_sequencing_run(rng, index):
    def make_sample_sheet():
        text_fields = rng.texts("sheet_id sheet_name association_status sheet_content")
        return text_fields | {"association_timestamp": rng.time()}

    run_id = rng.run()
    return rng.texts(
        "reagent_barcode flowcell_barcode ica_project_id experiment_name"
    ) | {
        "sequence_id": f"seq{index}",
        "instrument_run_id": run_id,
        "sequence_run_id": rng.choice(NON_BLANK_VALUES),
        "status": (
            "FAILED"
            if run_id == SEQUENCING_RUN_IDS[2]
            else rng.maybe(["SUCCEEDED", "FAILED"])
        ),
        "start_time": rng.time(),
        "end_time": rng.time(),
        "libraries": rng.some(lambda: _make_association(rng)),
        "comments": rng.some(lambda: _make_comment(rng)),
        "sample_sheets": rng.some(make_sample_sheet),
        "landed_at": rng.choice(TIMESTAMPS),
    }


def _make_curated_pairs(rng):
    run_ids = [*WORKFLOW_RUN_IDS[:5], *(f"alias{n}" for n in range(20)), None]
    cohorts = ["clinical", "control_germline", "control_somatic", "ptc", "PTC"]
    aliases = [
        ("run_alias", rng.choice(run_ids), rng.choice(run_ids), None) for _ in range(36)
    ]
    members = [(rng.choice(cohorts), rng.library(), rng.run(), None) for _ in range(50)]
    return aliases + aliases[:3] + members


def _make_external_entry(rng, index):
    run_id = rng.maybe(
        ["out", " out\n", "240101_LH90009_0001_OUTSIDE000", *BLANK_VALUES],
        SEQUENCING_RUN_IDS,
    )
    cohort = rng.maybe(BLANK_VALUES, ["control_somatic", " control_somatic"])
    return (
        index,
        rng.library(),
        run_id,
        rng.text(),
        cohort,
        rng.maybe(TIMESTAMPS, chance=0.5),
    )


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 5)


def generate_edge_case_tables(seed):
    """Return rows for all thirteen source tables, keyed by table name."""
    rng = RandomDataGenerator(seed)
    return {
        "tracking_sheet": _make_export_snapshots(
            rng, lambda _: _make_tracking_row(rng), 30
        ),
        "lims_sheet": _make_export_snapshots(
            rng, lambda export_index: _make_lims_row(rng, export_index), 40
        ),
        "portal_objects": _make_export_snapshots(
            rng, lambda _: _make_listed_object(rng), 20
        ),
        "object_events": _make_object_events(rng),
        "usage_report": _add_duplicates(
            rng, [_make_usage_row(rng) for _ in range(250)]
        ),
        "bus_events": _add_duplicates(
            rng, [_make_bus_event(rng, n) for n in range(400)]
        ),
        "library_changes": _add_duplicates(
            rng, [_make_library_change(rng, n) for n in range(80)]
        ),
        "metadata_records": [_make_metadata_record(rng, n) for n in range(40)],
        "workflow_runs": [_make_workflow_run(rng, n) for n in range(60)],
        "workflow_states": [_make_workflow_state(rng, n) for n in range(150)],
        "sequencing_runs": [_make_sequencing_run(rng, n) for n in range(25)],
        "curated_pairs": _make_curated_pairs(rng),
        "external_sequencing": [_make_external_entry(rng, n) for n in range(80)],
    }
