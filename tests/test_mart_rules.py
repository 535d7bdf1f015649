"""Tests for mart, audit and attribution business rules, using hand-written expected rows."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from labstrata.analytics import attribution
from labstrata.marts import exceptions, files, lims, workflows
from labstrata.plans.load import Load
from labstrata.quality.lateness import count_missed_rows
from labstrata.quality.reconciliation import reconcile_states
from labstrata.sources.schemas import SOURCES
from labstrata.staging.sites import staged_sites
from labstrata.streaming.routes import VARIANT_SITES, WORKFLOW_STATES
from tests.support import parse_timestamp, create_df, values

ONE = "L2400001"
TWO = "L2400002"
THREE = "L2400003"
RUN = "20250101abcdefgh"
OTHER_RUN = "20250102abcdefgh"
JANUARY = parse_timestamp("2025-01-01")
FEBRUARY = parse_timestamp("2025-02-01")


def rows(columns, *records, **common_fields):
    """Build row dicts from space-separated column names, value tuples and common fields."""
    return [dict(zip(columns.split(), record), **common_fields) for record in records]


@pytest.fixture
def table(spark):
    """Create a DataFrame with the schema of a model or a named source table."""
    return lambda model_or_source, data: create_df(
        spark,
        (
            SOURCES[model_or_source].ddl
            if isinstance(model_or_source, str)
            else model_or_source.table.ddl
        ),
        data,
    )


@pytest.fixture
def result(table):
    """Compute a model's output from the rows given for each of its inputs."""

    def compute(model, *inputs):
        return model.rows(Load(FEBRUARY), *map(table, model.inputs, inputs))

    return compute


def make_current_objects(*keys, **common_fields):
    return rows("object_key", *zip(keys), bucket="b", version_id="v", **common_fields)


def make_bus_event(route, event_id, detail, event_time=JANUARY):
    route_fields = {
        "detail_type": route.detail_type,
        "event_source": route.event_source,
    }
    payload = detail if isinstance(detail, str) else json.dumps(detail)
    return {
        "event_id": event_id,
        "event_time": event_time,
        "detail": payload,
        **route_fields,
    }


def test_curation_requires_reviewed_type_assay_and_workflow(result):
    libraries = rows(
        "library_id library_type assay workflow",
        ("reviewed", "WGS", "TsqNano", "clinical"),
        ("other case", "EXOME", "10x", "germline only"),
        ("type", "Exome", "TsqNano", "clinical"),
        ("assay", "WGS", "Takara", "clinical"),
        ("assay family", "WGS", "new-10X-v2", "clinical"),
        ("workflow", "WGS", "TsqNano", "qc"),
        ("no assay", "WGS", None, "clinical"),
    )
    actual_df = result(lims.curation_libraries, libraries)
    assert values(actual_df, "library_id") == Counter(["reviewed", "other case"])


def test_accreditation_returns_one_row_per_cohort_and_curated_pair(result):
    pairs = [
        ("clinical", ONE, "a"),
        ("clinical", ONE, "a"),
        ("ptc", ONE, "a"),
        ("PTC", ONE, "b"),
    ]
    pairs += [("ptc", TWO, None), ("ptc", THREE, "a"), ("run_alias", ONE, "b")]
    actual_df = result(
        lims.accreditation_cohorts, [(ONE, "a"), (ONE, "b"), (TWO, None)], pairs
    )
    assert values(actual_df, "label", *lims.SEQUENCING_KEY) == Counter(
        [("clinical", ONE, "a"), ("ptc", ONE, "a")]
    )


def test_external_mart_and_cohort_exclude_internally_sequenced_libraries(result):
    entries = rows(
        "library_id sequencing_run_id accreditation_cohort sequenced_at",
        (ONE, " own\n", "control_somatic", JANUARY),
        (TWO, "outside", None, FEBRUARY),
        (f" {TWO}_topup", "outside", "control_somatic", JANUARY),
        (TWO, "elsewhere", "-", None),
        (THREE, "_", None, FEBRUARY),
        ("-", "outside", "control_somatic", JANUARY),
    )
    internal_runs = [{"sequencing_run_id": "own"}]
    register = result(lims.external_register, entries, internal_runs).collect()
    external_df = result(lims.external_libraries, register, [], [])
    assert values(
        external_df, *lims.SEQUENCING_KEY, "sequencing_run_date", "alias_library_id"
    ) == Counter(
        [
            (TWO, "outside", date(2025, 1, 1), f"{TWO}_topup"),
            (TWO, "elsewhere", None, None),
            (THREE, None, date(2025, 2, 1), None),
        ]
    )
    cohorts_df = result(lims.extended_cohorts, [], external_df.collect(), register)
    assert values(cohorts_df, "label", *lims.SEQUENCING_KEY) == {
        ("control_somatic", TWO, "outside"): 1
    }


def test_bam_files_are_listed_for_every_library_in_path(result):
    paired_key = f"byob-icav2/lung/{RUN}/{ONE}_{TWO}/{ONE}.bam"
    actual_df = result(
        files.bam_files,
        make_current_objects(
            paired_key, f"x/{THREE}.bam.bai", f"x/{ONE}.BAM", "x/y.bam"
        ),
    )
    assert values(
        actual_df, "library_id", "format", "cohort_id", "portal_run_id"
    ) == Counter(
        [
            (ONE, "bam", "lung", RUN),
            (TWO, "bam", "lung", RUN),
            (THREE, "bai", None, None),
        ]
    )


def test_fastq_history_keeps_past_and_deleted_states(result):
    key = f"x/{RUN}/y\\{ONE}.R1.fastq.zst"
    timeline = rows(
        "s3_object_id object_key is_current is_deleted",
        ("created", key, 0, 0),
        ("deleted", key, 1, 1),
        ("checksum", f"{key}.md5", 1, 0),
        ("no library", "x/y.fastq.gz", 1, 0),
    )
    actual_df = result(files.fastq_history, timeline)
    assert values(actual_df, "s3_object_id") == Counter(["created", "deleted"])
    assert values(
        actual_df, "library_id", "portal_run_id", "filename", "ext1", "ext3"
    ) == {(ONE, RUN, f"{ONE}.R1.fastq.zst", "zst", "R1"): 2}


def test_output_locations_fall_back_to_latest_listing_for_buckets_without_current_files(
    result,
):
    prefix = f"byob-icav2/lung/analysis/w/{RUN}/"
    current_objects = make_current_objects(
        f"{prefix}a", f"{prefix}deep/b", f"{prefix}logs/c", f"scratch/{RUN}/d"
    )
    listings = rows(
        "bucket object_key exported_at",
        ("b", f"x/{OTHER_RUN}/a", FEBRUARY),
        ("old", f"x/{OTHER_RUN}/a", FEBRUARY),
        ("old", f"x/{OTHER_RUN}/gone", JANUARY),
    )
    assert values(result(files.output_locations, current_objects, listings)) == Counter(
        [(RUN, "b", "lung", prefix, 2), (OTHER_RUN, "old", None, f"x/{OTHER_RUN}/", 1)]
    )


def test_workflow_mart_lists_runs_with_and_without_libraries(result):
    summaries = rows(
        "portal_run_id run_status run_start run_end",
        (RUN, "succeeded", JANUARY, FEBRUARY),
        (OTHER_RUN, None, JANUARY, None),
    )
    links = [(ONE, RUN), (TWO, RUN), (THREE, "unknown")]
    actual_df = result(workflows.runs_with_libraries, summaries, links)
    assert values(
        actual_df, "library_id", "workflow_status", "workflow_duration"
    ) == Counter(
        [
            (ONE, "SUCCEEDED", 31 * 86400),
            (TWO, "SUCCEEDED", 31 * 86400),
            (None, None, None),
        ]
    )


def test_cost_report_sums_exactly_and_rounds_once(result):
    usage_rows = rows(
        "portal_run_id usage_context_type category is_license_cost cost",
        (RUN, "Project", "Compute", False, Decimal("0.004")),
        (RUN, "Project", "Compute", False, Decimal("0.001")),
        (RUN, "Project", "Compute", True, Decimal("2")),
        (RUN, "Project", "Transfer", False, Decimal("-0.5")),
        (RUN, "project", "Compute", False, None),
        ("unknown", "Project", "Compute", False, Decimal("9")),
        usage_context="p",
    )
    actual_df = result(workflows.billed_costs, usage_rows, [{"portal_run_id": RUN}])
    assert values(
        actual_df, "ica_project", "total_cost", "compute_cost", "license_cost"
    ) == Counter(
        [
            ("p", Decimal("1.51"), Decimal("0.01"), Decimal("2.00")),
            (None, None, None, None),
        ]
    )


def test_monitored_sites_require_link_and_library_but_not_summary(result):
    sites = rows("library_id pos", (ONE, 1), (TWO, 2), (THREE, 3), portal_run_id=RUN)
    hub = rows("library_id", (ONE,), (THREE,))
    current_subjects = [{"library_id": ONE, "subject_id": "S1"}]
    actual_df = result(
        workflows.monitored_variants,
        sites,
        [(ONE, RUN), (TWO, RUN)],
        hub,
        [],
        current_subjects,
    )
    assert values(actual_df, "pos", "internal_subject_id", "workflow_name") == {
        (1, "S1", None): 1
    }


WORKBOOK_ROWS = rows(
    "library_id load_datetime run comments",
    (f"{ONE}_topup", JANUARY, "1", "first"),
    (f"{ONE}_topup", FEBRUARY, "DNS", "a"),
    (f"{ONE}_topup", FEBRUARY, "DNS", "b"),
    (TWO, JANUARY, "DNS", None),
    (TWO, FEBRUARY, "2", "mark taken back"),
    ("pool_rerun", JANUARY, None, "see Dns list"),
    (f"{THREE}_TOPUP", JANUARY, "dns", None),
)


def test_aliases_show_their_latest_notes(result):
    actual_df = result(exceptions.alias_notes, WORKBOOK_ROWS)
    assert values(actual_df, "alias_library_id", "library_id", "comments") == Counter(
        [(f"{ONE}_topup", ONE, "b"), ("pool_rerun", None, "see Dns list")]
    )


def test_do_not_sequence_uses_flag_from_latest_row_only(result):
    actual_df = result(exceptions.do_not_sequence, WORKBOOK_ROWS)
    assert values(actual_df, "library_id", "alias_library_id") == Counter(
        [(ONE, f"{ONE}_topup"), ("pool_rerun", "pool_rerun"), (f"{THREE}_TOPUP", None)]
    )


def test_library_service_flags_reflect_current_records(result):
    cdc_rows = rows(
        "cdc_timestamp library_id", (JANUARY, TWO), (FEBRUARY, ONE), record_id="r"
    )
    library_arrays = [[{"library_id": library_id}] for library_id in (ONE, TWO, THREE)]
    workflow_runs = rows(
        "origin libraries",
        ("manager", library_arrays[0]),
        ("portal", library_arrays[1]),
    )
    sequencing_runs = rows("libraries", (library_arrays[1],), (library_arrays[2],))
    hub = rows("library_id", (ONE,), (TWO,))
    actual_df = result(
        exceptions.library_services, hub, cdc_rows, workflow_runs, sequencing_runs
    )
    services = ("metadata_manager", "workflow_manager", "sequence_run_manager")
    assert values(actual_df, "library_id", *services) == Counter(
        [(ONE, 1, 1, 0), (TWO, 0, 0, 1)]
    )


def test_row_landing_behind_watermark_counts_as_missed(table):
    events = rows(
        "event_time landed_at",
        (parse_timestamp("2025-01-01 13:00"), parse_timestamp("2025-01-01 13:40")),
        (parse_timestamp("2025-01-01 13:40"), parse_timestamp("2025-01-01 13:41")),
        (parse_timestamp("2025-01-01 13:41"), parse_timestamp("2025-01-02 13:40")),
        (None, JANUARY),
    )
    assert values(
        count_missed_rows(table("object_events", events), "event_time")
    ) == Counter([(date(2025, 1, 1), 3, 1, 86340), (None, 1, 1, None)])


def test_reconciliation_ignores_case_and_redeliveries(table):
    deliveries = [("1", "ready"), ("1", "ready"), ("2", "RUNNING"), ("3", "FAILED")]
    events = [
        make_bus_event(
            WORKFLOW_STATES, event_id, {"portalRunId": RUN, "status": status}
        )
        for event_id, status in deliveries
    ]
    states = rows(
        "status", *zip(["READY", "running", "RUNNING", "DRAFT"]), run_record_id="r"
    )
    actual_df = reconcile_states(
        table("bus_events", events),
        table("workflow_runs", [{"run_record_id": "r", "portal_run_id": RUN}]),
        table("workflow_states", states),
    )
    assert dict(values(actual_df, "status", "verdict").keys()) == {
        "READY": "equal",
        "RUNNING": "counts_differ",
        "FAILED": "bus_only",
        "DRAFT": "replica_only",
    }


def test_parses_sites_into_typed_rows_and_keeps_earliest_event(result):
    site = {"chrom": "chr1", "pos": 7, "ref": "A", "alt": "T"}

    def make_site_event(event_id, event_time, *sites):
        detail = {"portalRunId": RUN, "libraryId": ONE, "monitoringSites": sites}
        return make_bus_event(VARIANT_SITES, event_id, detail, event_time)

    first_event = make_site_event(
        "b", JANUARY, site | {"dp": 30, "af": 0.5, "variant_emitted": True}, {"pos": 8}
    )
    events = [
        first_event,
        first_event,
        make_site_event("a", FEBRUARY, site | {"dp": 99}),
        make_site_event("empty", JANUARY),
    ]
    events.append(
        make_site_event("foreign", JANUARY, {"pos": 9}) | {"event_source": "elsewhere"}
    )
    # Synthetic event with a deliberately truncated JSON payload.
    events.append(
        make_bus_event(VARIANT_SITES, "cut off", '{"monitoringSites": [{"pos": 10}')
    )
    actual_df = result(staged_sites, events)
    assert values(
        actual_df, "library_id", "pos", "dp", "af", "variant_emitted"
    ) == Counter([(ONE, 7, 30, 0.5, True), (ONE, 8, None, None, None)])


def test_manifest_falls_back_to_run_only_if_path_has_no_library_id(result):
    keys = [
        f"x/{RUN}/{ONE}_{TWO}",
        f"x/{RUN}/report",
        f"x/{RUN}/Undetermined",
        "x/stray",
    ]
    links = [(ONE, RUN), (TWO, RUN), (THREE, RUN)]
    timelines = rows(
        "entity library_id entity_id is_current",
        ("subject_id", ONE, "S1", 1),
        ("subject_id", TWO, "S1", 1),
        ("subject_id", THREE, "S2", 1),
        ("subject_id", THREE, "former", 0),
        ("project_owner", ONE, "owner", 1),
    )
    summaries = [{"portal_run_id": RUN, "run_status": "failed"}]
    actual_df = result(
        attribution.subject_files,
        make_current_objects(*keys),
        links,
        timelines,
        summaries,
    )
    assert values(actual_df, "workflow_status") == {"FAILED": 3}
    columns = ("internal_subject_id", "object_key", "found_by", "subject_count")
    assert values(actual_df, *columns) == Counter(
        [
            ("S1", keys[0], "path", 1),
            ("S1", keys[1], "run", 2),
            ("S2", keys[1], "run", 2),
        ]
    )


def test_cost_allocation_across_libraries_preserves_total(result):
    usage_rows = rows(
        "portal_run_id cost is_license_cost",
        (RUN, Decimal(9), False),
        (RUN, Decimal(3), True),
        (OTHER_RUN, Decimal(-1), False),
        ("unpriced", None, False),
        billing_date=date(2025, 1, 31),
    )
    timeline = rows(
        "library_id is_current", (ONE, 1), (TWO, 1), (THREE, 0), project_id="Atlas"
    )
    links = [(ONE, RUN), (TWO, RUN), (THREE, RUN)]
    actual_df = result(attribution.project_costs, usage_rows, links, timeline)
    assert values(actual_df) == Counter(
        [("Atlas", date(2025, 1, 1), 8, 2, 1, 2), (None, date(2025, 1, 1), 3, 1, 2, 1)]
    )
