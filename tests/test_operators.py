"""Tests comparing operators with brute-force reference implementations on skewed data."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from labstrata.operators import graph, slicing
from labstrata.operators.asof import asof_join
from labstrata.operators.snapshots import compute_snapshot_changes
from labstrata.operators.timeline import (
    OPEN_END_DATE,
    compute_timeline_upserts,
    with_validity_intervals,
)
from labstrata.session import materialize
from tests.support import parse_timestamp, create_df, values

DAYS = [parse_timestamp("2025-01-01") + timedelta(days=n) for n in range(12)]
EVENTS = "key string, effective_from timestamp_ntz, tie string, id int"


@pytest.fixture(autouse=True)
def slice_small_tables(monkeypatch):
    """Raise the sampling rate so that a few hundred rows are split into many slices."""
    monkeypatch.setattr(slicing, "ROWS_PER_SAMPLE", 10)


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records ``materialize`` calls, one per graph search iteration."""
    calls = []

    def materialize_spy(df, purpose):
        calls.append(purpose)
        return materialize(df, purpose)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    return calls


def generate_skewed_key(rng):
    return rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"])


def generate_events(count):
    rng = Random(1)
    times = [*DAYS, None]
    tiebreakers = ["a", "b", None]
    return [
        (generate_skewed_key(rng), rng.choice(times), rng.choice(tiebreakers), n)
        for n in range(count)
    ]


def reference_timeline(events):
    events_by_key = defaultdict(list)
    for event in sorted(
        events, key=lambda e: (e[1] or OPEN_END_DATE, e[2] or "last", e[3])
    ):
        events_by_key[event[0]].append(event)
    return Counter(
        (*event, next_event[1], 0) if next_event else (*event, OPEN_END_DATE, 1)
        for sorted_events in events_by_key.values()
        for event, next_event in zip(
            sorted_events, [*sorted_events[1:], None], strict=True
        )
    )


def test_timeline_matches_reference(spark):
    events = generate_events(900)
    timeline_df = with_validity_intervals(
        create_df(spark, EVENTS, events), ["key"], ["tie", "id"]
    )
    assert values(timeline_df) == reference_timeline(events)


@pytest.mark.parametrize("new_times", [[*DAYS, None], DAYS[-2:], [None]])
def test_timeline_upserts_are_exactly_the_new_and_changed_rows(new_times, spark):
    events = generate_events(600)
    old_events = events[::2]
    new_events = [event for event in events[1::2] if event[1] in new_times]
    before = reference_timeline(old_events)
    after = reference_timeline(old_events + new_events)
    stored_df = create_df(
        spark, f"{EVENTS}, effective_to timestamp_ntz, is_current smallint", before
    )
    upserts_df = compute_timeline_upserts(
        stored_df, create_df(spark, EVENTS, new_events), ["key"], ["tie", "id"]
    )
    assert values(upserts_df) == after - before


def test_asof_join_matches_reference(spark):
    rng = Random(2)
    probes = [
        (generate_skewed_key(rng), rng.choice([*DAYS, None]), n) for n in range(600)
    ]
    states = [
        (generate_skewed_key(rng), rng.choice([*DAYS[2::4], None]), n, f"v{n}")
        for n in range(90)
    ]
    probes, states = probes + probes[:20], states + states[:20]

    def lookup_asof(key, time):
        candidates = (
            s for s in states if key and time and s[0] == key and s[1] and s[1] <= time
        )
        return max(candidates, default=[None] * 4)[3]

    joined_df = asof_join(
        create_df(spark, "key string, asked timestamp_ntz, id int", probes),
        create_df(
            spark, "key string, since timestamp_ntz, serial int, value string", states
        ),
        ["key"],
        "asked",
        ["since", "serial"],
    )
    assert values(joined_df, "id", "value") == Counter(
        (n, lookup_asof(k, t)) for k, t, n in probes
    )


@pytest.mark.parametrize("first_load", [1, 4, 6])
def test_loading_snapshots_in_two_batches_matches_sequential_loads(first_load, spark):
    rng = Random(3)
    # The third and fourth snapshots add no new rows, so they do not advance the watermark.
    max_day_offsets = [0, 1, 0, 0, 2, 5]
    snapshots = [
        [
            (rng.randrange(8), DAYS[rng.randint(0, max_offset)], DAYS[n])
            for _ in range(14)
        ]
        for n, max_offset in enumerate(max_day_offsets)
    ]
    expected = {}
    for snapshot in snapshots:
        ids, watermark = {row[0] for row in snapshot}, max(
            (row[2] for row in expected), default=None
        )
        expected = {
            row: is_deleted or int(row[0] not in ids)
            for row, is_deleted in expected.items()
        }
        expected |= {
            row: 0 for row in snapshot if watermark is None or row[1] > watermark
        }

    ddl = "id int, modified timestamp_ntz, load_datetime timestamp_ntz"
    history = {}
    for available_snapshots in (snapshots[:first_load], snapshots):
        stored_rows = [(*row, is_deleted) for row, is_deleted in history.items()]
        changes_df = compute_snapshot_changes(
            (
                create_df(spark, f"{ddl}, is_deleted smallint", stored_rows)
                if stored_rows
                else None
            ),
            max((row[2] for row in history), default=None),
            create_df(
                spark,
                ddl,
                [row for snapshot in available_snapshots for row in snapshot],
            ),
            "id",
            "modified",
        )
        history |= {tuple(row[:3]): row.is_deleted for row in changes_df.collect()}
    assert history == expected


def test_connected_components_converges_quickly_on_chains_stars_and_loops(
    spark, passes
):
    rng = Random(4)
    shuffled_nodes = rng.sample(range(1000, 1400), 400)
    edges = [(n, n + 1) for n in range(400)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2500, n) for n in range(2400, 2600)] + [(5000, 5000), (5001, None)]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]

    components = []
    for edge in (set(edge) - {None} for edge in edges):
        overlapping = [component for component in components if component & edge]
        components = [c for c in components if c not in overlapping] + [
            edge.union(*overlapping)
        ]

    actual_df = graph.connected_components(
        create_df(spark, "a int, b int", edges + edges[:9])
    )
    assert values(actual_df) == Counter(
        (n, min(c)) for c in components for n in c if n != min(c)
    )
    assert len(passes) <= 12


def reference_nearest_goals(edges, targets):
    nearest = Counter()
    for node in {src for src, _ in edges}:
        frontier, visited, hops = {node}, set(), 0
        while frontier := {dst for src, dst in edges if src in frontier} - visited:
            visited, hops = visited | frontier, hops + 1
            if frontier & targets:
                nearest[node, min(frontier & targets), hops] += 1
                break
    return nearest


def collect_nearest_goals(spark, edges, targets):
    targets_df = create_df(
        spark, "goal int", [(target,) for target in [*targets, *targets]]
    )
    return values(
        graph.find_nearest_targets(create_df(spark, "a int, b int", edges), targets_df)
    )


def test_nearest_targets_match_reference_on_graph_with_branches_and_cycles(spark):
    rng = Random(5)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(260)] + [
        (0, 0),
        (9, 9),
    ]
    targets = set(range(5))
    assert collect_nearest_goals(spark, edges, targets) == reference_nearest_goals(
        edges, targets
    )


def test_nearest_targets_converge_quickly_on_long_chain_and_cycle_without_target(
    spark, passes
):
    edges = [(n + 1, n) for n in range(300)] + [
        (1000, 1001),
        (1001, 1002),
        (1002, 1000),
    ]
    assert collect_nearest_goals(spark, edges, {0}) == Counter(
        (n, 0, n) for n in range(1, 301)
    )
    assert len(passes) <= 12
