"""SimHash near-duplicate detection and the trie self-join."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from labstrata.llm import hamming
from labstrata.llm.queries import simhash_components
from labstrata.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    create_documents_df,
    generate_text,
)
from tests.support import create_df


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints(seed, size):
    """Generate random walks of a few bit flips per step, so many pairs lie near any distance threshold."""
    rng, fingerprints = Random(seed), [0, 2**64 - 1]
    while len(fingerprints) < size:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        fingerprints.append(
            rng.choice([*fingerprints[-5:], rng.getrandbits(64)]) ^ flip_mask
        )
    return sorted({value - 2**63 for value in fingerprints})


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_trie_join_components_match_all_pairs_comparison(budget, monkeypatch):
    monkeypatch.setattr(hamming, "PAIRS_PER_STEP", 500)
    fingerprints = generate_clustered_fingerprints(budget, 400)
    rows = [
        {"cell": 0, "path": "", "side": -1, "fingerprint": value}
        for value in fingerprints
    ]
    edge_columns = (
        hamming._join_cells(pa.Table.from_pylist(rows), budget).to_pydict().values()
    )
    assert find_connected_components(
        fingerprints, zip(*edge_columns)
    ) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, budget)
    )


def test_dense_cluster_produces_spanning_tree():
    size = 2**14
    table = pa.table({"cell": [0] * size, "path": [""] * size, "side": [-1] * size})
    edges = hamming._join_cells(
        table.append_column("fingerprint", [np.arange(size)]), 4
    )
    assert len(edges) == size - 1


@pytest.mark.parametrize("n_fingerprints", [0, 10**7, 10**9, 10**13])
def test_similar_fingerprints_share_a_blocking_key(n_fingerprints):
    rng = Random(0)
    masks = hamming._build_blocking_masks(n_fingerprints, 4)
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flip_mask & mask for mask in masks)


def test_splitting_oversized_cells_preserves_components(spark):
    rng = Random(1)
    # Only every third bit varies, so all fingerprints share the same cells in the other two blocks.
    fingerprints = {
        sum(rng.getrandbits(1) << bit for bit in range(33, 64, 3)) for _ in range(60)
    }
    fingerprints = sorted(value - 2**63 for value in fingerprints)
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = hamming.find_spanning_edges(fingerprints_df, 2, most_cell_rows=30).collect()
    expected = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    assert (
        find_connected_components(fingerprints, edges) == expected
        and 5 < len(set(expected.values())) < 40
    )


@pytest.fixture(scope="module")
def rows():
    base_words = generate_text(0, 400).split()
    variants = (
        [*base_words[: 9 * n], "edit", *base_words[9 * n + n // 4 :]] for n in range(40)
    )
    near_duplicates = [(10 + n, " ".join(words)) for n, words in enumerate(variants)]
    distinct = [(100 + n, generate_text(n + 1, n)) for n in range(1, 30)]
    duplicates = list(
        enumerate(["one two three four five", *["One two\nTHREE four five"] * 49], 200)
    )
    return [
        *near_duplicates,
        *distinct,
        *duplicates,
        (None, duplicates[0][1]),
        (1, generate_text(99, 70_000)),
        *EDGE_CASE_ROWS,
    ]


def test_components_match_brute_force(spark, rows, tmp_path):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 4)
    )
    doc_fingerprints = [
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ]
    expected = Counter(
        (
            row[0],
            f"{value:016x}",
            min(
                (doc_id for doc_id, v in doc_fingerprints if v in components[value]),
                default=None,
            ),
        )
        for row, value in zip(rows, fingerprints)
    )
    assert any(len(component) > 3 for component in components.values())
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        Counter(map(tuple, simhash_components(spark, str(tmp_path)).collect()))
        == expected
    )


def test_deduplication_keeps_one_row_per_component(spark, rows):
    docs_df = create_documents_df(spark, rows)
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    fingerprints = {reference_simhash(text) for _, text in rows}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    assert Counter(
        components[reference_simhash(row.text)] for row in deduplicated_rows
    ) == Counter(set(components.values()))
    assert {-5, 10, 200, 903} <= {row.doc_id for row in deduplicated_rows}
    assert_columns_pass_through(docs_df, deduplicated_rows)


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark, capsys):
    rows = [
        *[(None, generate_text(1, 30))] * 500,
        (1, generate_text(2, 30)),
        *[(2, generate_text(2, 30))] * 500,
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[0], rows[500]]
    )
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert "partial_first(row" in plan and "Window" not in plan


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
