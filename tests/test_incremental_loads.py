"""Tests for incremental loads: watermarks, late-arriving data and data quality reports."""

from collections import Counter

import pytest

from labstrata.plans.build import Build
from labstrata.plans.model import resolve_lineage, with_reports
from labstrata.sources.tables import Sources
from labstrata.staging import lims, tracking, usage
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
from labstrata.vault.integrity import OBJECT, Reference, orphan_report
from labstrata.warehouse import Warehouse
from tests.support import parse_timestamp, values, write_sources

# Tables whose final contents do not depend on how the source data is batched into loads.
EXACT_MATCH_TABLES = [
    tracking.tracking_history,
    lims.lims_history,
    usage.usage_history,
    libraries.tracking_attributes,
    libraries.daily_attributes,
    libraries.daily_run_details,
    objects.version_timeline,
    objects.legacy_listing,
    workflows.run_summaries,
    effectivity.project_timeline,
    effectivity.specimen_timelines,
    effectivity.subject_owner_timelines,
    effectivity.experiment_timeline,
]
# Tables where batching affects only the load timestamps.
LOAD_TIME_DEPENDENT_TABLES = [
    links.library_entity_links,
    links.project_owner_link,
    links.internal_external_links,
    links.library_sequencing_run_link,
    same_as.library_aliases,
    same_as.workflow_run_aliases,
    workflows.monitored_sites,
    objects.run_ids_in_paths,
    objects.library_ids_in_paths,
]


@pytest.fixture(scope="module")
def loaded_in_steps(spark, awkward_dir, tmp_path_factory):
    """Build a warehouse from an empty initial load, incremental loads and a final no-op load."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("steps")))
    sources = Sources(spark, awkward_dir)
    models = resolve_lineage(EXACT_MATCH_TABLES + LOAD_TIME_DEPENDENT_TABLES)
    for day in ["2020-01-01", "2025-07-02", "2026-01-02", "2026-06-01", "2026-06-02"]:
        Build(
            warehouse,
            sources,
            parse_timestamp(day),
            replayed=day < "2026-06",
            audited=True,
        ).run(models)
    return warehouse


@pytest.fixture
def load(spark, warehouse, tmp_path):
    """Load models on a given day from only the given source rows; return the first model's rows."""

    def run_load(day, *models, **tables):
        sources = Sources(spark, write_sources(tmp_path / day, **tables))
        Build(warehouse, sources, parse_timestamp(day), audited=True).run(
            with_reports(models)
        )
        return warehouse.open(models[0].table).read()

    return run_load


def make_object_event(object_id, event_ts, landed_ts, key="k", **overrides):
    defaults = {
        "bucket": "b",
        "version_id": "v",
        "event_type": "Created",
        "is_current_state": True,
    }
    timestamps = {
        "event_time": parse_timestamp(event_ts),
        "landed_at": parse_timestamp(landed_ts),
    }
    return {
        "s3_object_id": object_id,
        "object_key": key,
        **defaults,
        **timestamps,
        **overrides,
    }


def test_skips_late_rows_and_loads_future_dated_rows_once(load):
    first_batch = [make_object_event("ahead", "2025-03-01", "2025-01-01")]
    load("2025-01-10", objects.event_history, object_events=first_batch)
    second_batch = [
        make_object_event("late", "2025-01-09", "2025-01-11"),
        make_object_event("on time", "2025-01-11", "2025-01-11"),
    ]
    stored_df = load(
        "2025-01-20", objects.event_history, object_events=first_batch + second_batch
    )
    assert values(stored_df, "s3_object_id", "load_datetime") == Counter(
        [
            ("ahead", parse_timestamp("2025-01-10")),
            ("on time", parse_timestamp("2025-01-20")),
        ]
    )


def test_inserts_late_event_and_rewrites_only_its_predecessor(load, spark):
    first_batch = [
        make_object_event("a", "2025-01-01", "2025-01-01"),
        make_object_event("c", "2025-01-05", "2025-01-05"),
        make_object_event("other", "2025-01-01", "2025-01-01", key="untouched"),
    ]
    load("2025-01-10", objects.version_timeline, object_events=first_batch)
    late_event = make_object_event("b", "2025-01-03", "2025-01-15")
    stored_df = load(
        "2025-01-20", objects.version_timeline, object_events=[*first_batch, late_event]
    )

    assert values(
        stored_df, "s3_object_id", "effective_to", "load_datetime"
    ) == Counter(
        [
            ("a", parse_timestamp("2025-01-03"), parse_timestamp("2025-01-10")),
            ("b", parse_timestamp("2025-01-05"), parse_timestamp("2025-01-20")),
            ("c", parse_timestamp("9999-12-31"), parse_timestamp("2025-01-10")),
            ("other", parse_timestamp("9999-12-31"), parse_timestamp("2025-01-10")),
        ]
    )
    upserted_df = spark.read.parquet(
        *(file for file in stored_df.inputFiles() if "_merge_" in file)
    )
    assert values(upserted_df, "s3_object_id") == Counter("ab")


def test_extracts_path_ids_once_even_for_late_objects_missing_from_hub(load, warehouse):
    models = objects.library_ids_in_paths, objects.run_ids_in_paths, hubs.object_hub
    first_batch = [
        make_object_event("1", "2025-01-01", "2025-01-01", key="L2400001.bam")
    ]
    load("2025-01-10", *models, object_events=first_batch, portal_objects=[])
    second_batch = [
        make_object_event("2", "2025-01-11", "2025-01-11", key="L2400001.bam"),
        make_object_event("3", "2025-01-02", "2025-01-11", key="L2400002.bam"),
    ]
    listing = [
        (
            1,
            "b",
            "L2400003.bam",
            1,
            parse_timestamp("2024-01-01"),
            "tag",
            parse_timestamp("2025-01-09"),
        )
    ]
    stored_df = load(
        "2025-01-20",
        *models,
        object_events=first_batch + second_batch,
        portal_objects=listing,
    )
    assert dict(values(stored_df, "library_id", "load_datetime").elements()) == {
        "L2400001": parse_timestamp("2025-01-10"),
        "L2400002": parse_timestamp("2025-01-20"),
        "L2400003": parse_timestamp("2025-01-20"),
    }
    assert (stored_df.count(), warehouse.open(hubs.OBJECT_HUB).read().count()) == (3, 1)


WATERMARKED_TABLES = [
    hubs.object_hub,
    hubs.workflow_run_hub,
    links.library_workflow_run_link,
    objects.event_history,
    workflows.portal_runs,
    workflows.run_states,
    sequencing.run_comments,
    sequencing.sample_sheets,
    sequencing.finished_runs,
    sequencing.library_associations,
    costs.cost_entries,
]


def make_incremental_source_rows(record_id, event_ts, landed_ts):
    """Build source rows that give each ``WATERMARKED_TABLES`` table a record dated ``event_ts``."""
    event = make_object_event(record_id, event_ts, landed_ts, key=record_id)
    event_ts = parse_timestamp(event_ts)
    common_fields = {
        "libraries": [{"library_id": record_id, "association_date": event_ts}],
        "comments": [{"comment_id": record_id, "created_at": event_ts}],
        "landed_at": parse_timestamp(landed_ts),
    }
    workflow_run = {
        "run_record_id": record_id,
        "portal_run_id": record_id,
        "origin": "portal",
    }
    workflow_run |= {"started_at": event_ts, "cost_entries": [{"entered_at": event_ts}]}
    sequencing_run = {
        "sequence_id": record_id,
        "instrument_run_id": record_id,
        "end_time": event_ts,
    }
    sequencing_run |= {"sample_sheets": [{"association_timestamp": event_ts}]}
    return {
        "object_events": [event],
        "workflow_runs": [workflow_run | common_fields],
        "workflow_states": [(record_id, record_id, "READY", event_ts)],
        "sequencing_runs": [sequencing_run | common_fields],
        "portal_objects": [],
        "curated_pairs": [],
    }


def test_load_during_outage_does_not_drop_backlog(load, warehouse):
    def count_rows():
        return {
            model.name: warehouse.open(model.table).read().count()
            for model in WATERMARKED_TABLES
        }

    first_batch = make_incremental_source_rows("first", "2025-01-01", "2025-01-01")
    load("2025-01-02", *WATERMARKED_TABLES, **first_batch)
    load("2025-01-05", *WATERMARKED_TABLES, **first_batch)
    before = count_rows()
    load(
        "2025-01-07",
        *WATERMARKED_TABLES,
        **make_incremental_source_rows("backlog", "2025-01-03", "2025-01-06"),
    )
    assert all(before.values()) and count_rows() == {
        name: 2 * count for name, count in before.items()
    }


def test_each_comment_source_has_its_own_watermark(load):
    def load_comments(day, workflow_ts, sequencing_ts):
        tables = {
            name: make_incremental_source_rows(f"{name} {event_ts}", event_ts, day)[
                name
            ]
            for name, event_ts in [
                ("workflow_runs", workflow_ts),
                ("sequencing_runs", sequencing_ts),
            ]
        }
        return load(day, sequencing.run_comments, **tables)

    load_comments("2025-01-02", "2025-01-01", "2025-01-01")
    load_comments("2025-01-05", "2025-01-04", "2025-01-01")
    latest_df = load_comments("2025-01-07", "2025-01-03", "2025-01-03").filter(
        "day(load_datetime) = 7"
    )
    assert values(latest_df, "comment_id") == {"sequencing_runs 2025-01-03": 1}


def test_run_with_updated_end_time_is_stored_once(load):
    for day, end_time in [("2025-01-02", "2025-01-01"), ("2025-01-05", "2025-01-04")]:
        stored_df = load(
            day,
            sequencing.finished_runs,
            **make_incremental_source_rows("run", end_time, end_time),
        )
    assert values(stored_df, "end_time") == {parse_timestamp("2025-01-01"): 1}


def test_orphans_are_counted_across_loads_until_their_parent_arrives(load):
    report = orphan_report("orphans", [Reference(objects.version_timeline, OBJECT)])
    models = (report, objects.version_timeline, hubs.object_hub)
    events = []

    def load_and_count_orphans(day, event_ts, key):
        events.append(make_object_event(day, event_ts, day, key))
        return values(
            load(day, *models, object_events=events, portal_objects=[]), "child_rows"
        )

    assert load_and_count_orphans("2025-01-10", "2025-01-09", "on time") == {}
    assert load_and_count_orphans("2025-01-11", "2025-01-01", "late") == {1: 1}
    assert load_and_count_orphans("2025-01-12", "2025-01-02", "late") == {2: 1}
    assert load_and_count_orphans("2025-01-13", "2025-01-13", "unrelated") == {2: 1}
    assert load_and_count_orphans("2025-01-14", "2025-01-14", "late") == {}


def test_preserves_history_when_source_has_only_latest_export(load):
    def load_export(day, *qualities):
        base_row = {
            "exported_at": parse_timestamp(day),
            "sheet_name": "2025",
            "library_id": "L2400001",
        }
        rows = [{**base_row, "quality": quality} for quality in qualities]
        return load(day, tracking.tracking_history, tracking_sheet=rows)

    load_export("2025-01-01", "good", "good")
    load_export("2025-01-02", "poor", " poor\n")
    assert values(load_export("2025-01-03", "good"), "quality", "load_datetime") == {
        ("good", parse_timestamp("2025-01-01")): 2,
        ("poor", parse_timestamp("2025-01-02")): 1,
    }


def make_usage_row(usage_id, delivered_ts, metadata=None, cost="1"):
    fields = {
        "usage_id": usage_id,
        "metadata": metadata,
        "cost": cost,
        "usage_context": "prod",
    }
    return {
        "delivered_at": parse_timestamp(delivered_ts),
        "billing_date": "2025-01-31",
        **fields,
    }


def test_stages_new_usage_row_once_regardless_of_delivery_time(load, warehouse):
    load(
        "2025-02-02",
        usage.usage_history,
        usage_report=[make_usage_row("1", "2025-02-01", cost="?")],
    )
    second_batch = [
        make_usage_row("2", "2025-02-01"),
        make_usage_row("0", "2025-01-15", cost="?"),
        make_usage_row("1", "2025-01-15"),
    ]
    for day in ("2025-02-03", "2025-02-04"):
        stored_df = load(day, usage.usage_history, usage_report=second_batch)
    assert values(stored_df, "usage_id", "cost") == Counter(
        [("0", None), ("1", None), ("2", 1)]
    )
    assert values(warehouse.open(usage.UNREADABLE_USAGE).read(), "usage_id") == Counter(
        "01"
    )


def test_resolves_usage_run_ids_across_separately_loaded_reports(
    load, spark, warehouse, tmp_path
):
    models = costs.run_usage, usage.usage_history
    run_reference = f"reference:a--b--c--d--20250101abcdefgh-{'0' * 36}"
    first_batch = [
        make_usage_row("1", "2025-02-01", "id:x"),
        make_usage_row("2", "2025-02-01", f"id:y|{run_reference}"),
    ]
    assert values(
        load("2025-02-02", *models, usage_report=first_batch), "usage_id"
    ) == {"2": 1}

    second_batch = [
        make_usage_row("3", "2025-03-01", f"id:x|{run_reference}"),
        make_usage_row("2", "2025-03-01", "id:y", "9"),
    ]
    stored_df = load("2025-03-02", *models, usage_report=second_batch)
    assert values(stored_df, "usage_id", "cost") == Counter(
        [("1", 1), ("2", 1), ("3", 1)]
    )

    stored_df = load(
        "2025-04-02", *models, usage_report=[make_usage_row("4", "2025-04-01", "id:y")]
    )
    assert values(stored_df, "portal_run_id") == {"20250101abcdefgh": 4}

    build_without_sources = Build(
        warehouse, Sources(spark, str(tmp_path)), parse_timestamp("2025-04-03")
    )
    build_without_sources.run([costs.run_usage], refresh=[costs.run_usage])
    assert values(build_without_sources.read(costs.run_usage), "usage_id") == Counter(
        "1234"
    )


def test_summary_recomputes_only_changed_runs_and_their_aliases(load):
    def make_state(status, run_id, day):
        timestamps = {
            "state_time": parse_timestamp(day),
            "landed_at": parse_timestamp(day),
        }
        return {
            "state_id": status,
            "status": status,
            "run_record_id": run_id,
            **timestamps,
        }

    common_fields = {
        "origin": "manager",
        "workflow_name": "w",
        "landed_at": parse_timestamp("2025-01-01"),
    }
    runs = [
        {"run_record_id": run_id, "portal_run_id": run_id, **common_fields}
        for run_id in ("busy", "idle")
    ]
    states = [
        make_state("READY", "busy", "2025-01-01"),
        make_state("DRAFT", "idle", "2025-01-01"),
    ]
    pairs = [("run_alias", "busy", "busy alias")]
    models = workflows.run_summaries, same_as.workflow_run_aliases
    load(
        "2025-01-10",
        *models,
        workflow_runs=runs,
        workflow_states=states,
        curated_pairs=pairs,
    )

    states.append(make_state("SUCCEEDED", "busy", "2025-01-15"))
    pairs = [("run_alias", "idle", "new alias")]
    stored_df = load(
        "2025-01-20",
        *models,
        workflow_runs=runs,
        workflow_states=states,
        curated_pairs=pairs,
    )
    assert values(stored_df, "run_start") == {parse_timestamp("2025-01-01"): 4}
    assert values(stored_df, "portal_run_id", "run_status", "load_datetime") == Counter(
        [
            ("busy", "SUCCEEDED", parse_timestamp("2025-01-20")),
            ("busy alias", "SUCCEEDED", parse_timestamp("2025-01-20")),
            ("idle", "DRAFT", parse_timestamp("2025-01-10")),
            ("new alias", "DRAFT", parse_timestamp("2025-01-20")),
        ]
    )


def test_appends_states_after_watermark_and_reports_orphans(load, warehouse):
    runs = [
        {
            "run_record_id": "r",
            "portal_run_id": "p",
            "origin": "manager",
            "workflow_name": "w",
        }
    ]
    load("2025-01-10", workflows.run_states, workflow_runs=runs, workflow_states=[])
    states = [
        ("late", "r", "READY", parse_timestamp("2025-01-09")),
        ("new", "r", "READY", parse_timestamp("2025-01-11")),
        ("stray", "unknown", "READY", parse_timestamp("2025-01-11")),
    ]
    stored_df = load(
        "2025-01-20", workflows.run_states, workflow_runs=runs, workflow_states=states
    )
    assert values(stored_df, "state_id") == Counter([None, "new", "stray"])
    assert values(warehouse.open(workflows.STATES_WITHOUT_RUN).read(), "state_id") == {
        "stray": 1
    }


def test_invalid_rows_are_reported_once(load, warehouse):
    day = parse_timestamp("2025-01-01")
    lims_rows = [
        ("x", "1", "2025-01-01"),
        ("x", "1b", "2025-01-01"),
        ("x", "1", "soon"),
        ("-", "", " "),
    ]
    tables = {
        "lims_sheet": [(day, *fields) for fields in lims_rows],
        "usage_report": [
            {
                "delivered_at": day,
                "cost": "1,5",
                "quantity": " 2\n",
                "billing_date": "2025-13-01",
            }
        ],
        "workflow_runs": [
            {
                "run_record_id": "r",
                "origin": "portal",
                "input_json": "{}",
                "output_json": "{",
                "cost_entries": [
                    {"total_cost": "tbc", "compute_cost": "1", "entered_at": day}
                ],
                "landed_at": day,
            }
        ],
        "sequencing_runs": [
            {"sequence_id": "ended", "end_time": day},
            {"sequence_id": "running"},
        ],
    }
    models = [lims.lims_history, usage.usage_history, workflows.portal_runs]
    models += [costs.cost_entries, sequencing.finished_runs]
    load("2025-01-10", *models, **tables)
    load("2025-01-11", *models, **tables)

    def read_report(table, column):
        return values(warehouse.open(table).read(), column)

    assert read_report(lims.LIMS_PROBLEMS, "problem") == {
        "no valid run_date": 1,
        "unreadable run": 1,
    }
    assert read_report(usage.UNREADABLE_USAGE, "unreadable") == {"cost,billing_date": 1}
    assert read_report(workflows.INVALID_PORTAL_JSON, "unreadable") == {
        "output_json": 1
    }
    assert read_report(costs.UNREADABLE_COSTS, "unreadable") == {"total_cost": 1}
    assert read_report(sequencing.UNNAMED_RUNS, "sequence_id") == {"ended": 1}


def test_portal_attributes_ignore_reverts_to_earlier_values(load):
    for day, quality in [
        ("2025-01-01", "good"),
        ("2025-01-02", " poor\n"),
        ("2025-01-03", "good"),
    ]:
        rows = [{"library_id": "L2400001", "quality": quality}, {"library_id": " "}] * 2
        stored_df = load(day, legacy.portal_attributes, portal_lab_metadata=rows)
    assert values(stored_df, "quality", "load_datetime") == Counter(
        [
            ("good", parse_timestamp("2025-01-01")),
            ("poor", parse_timestamp("2025-01-02")),
        ]
    )


def test_portal_lims_rows_populate_satellites_and_hubs(load, warehouse):
    def make_row(run_id, day):
        return {
            "library_id": "L1",
            "illumina_id": run_id,
            "assay": run_id,
            "run_date": parse_timestamp(day).date(),
        }

    models = (
        legacy.portal_run_details,
        legacy.portal_daily_attributes,
        hubs.sequencing_run_hub,
    )
    empty_sources = {"lims_sheet": [], "sequencing_runs": []}
    lims_rows = [make_row("a", "2025-01-05"), make_row("b", "2025-01-05")]
    load("2025-01-10", *models, portal_lims_rows=lims_rows, **empty_sources)
    lims_rows += [make_row("back-dated", "2025-01-04"), make_row("c", "2025-01-06")]
    details_df = load(
        "2025-01-20", *models, portal_lims_rows=lims_rows, **empty_sources
    )

    assert values(details_df, "sequencing_run_id") == Counter("abc")
    assert values(warehouse.open(legacy.PORTAL_DAILY).read(), "assay") == Counter("bc")
    assert warehouse.open(hubs.SEQUENCING_RUN_HUB).read().count() == 4
