"""Tests for exact top-k vector search."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from labstrata.llm import search
from labstrata.llm.search import quantize, top_k
from tests.support import create_df, values

VECTOR_SCHEMA = (
    "id bigint, vector array<bigint>, score string, shard string, cutoff string"
)


def brute_force_top_k(queries, rows, k):
    neighbors = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), row_id)
            for row_id, vector in rows
            if row_id != query_id
        ]
        neighbors += [
            (query_id, rank, row_id, -score)
            for rank, (score, row_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return Counter(neighbors)


def test_sharded_search_is_exact_with_ties_duplicates_and_negative_scores(spark):
    rng = Random(0)
    rows = [(n, [rng.randint(0, 3) for _ in range(7)]) for n in range(400)]
    rows += [(n, rows[0][1]) for n in range(400, 600)]
    queries = [*rows[::15], (-1, [0] * 7), (-2, [-1] * 7), (-3, [5, -5] * 3 + [0])]
    input_dfs = (create_df(spark, VECTOR_SCHEMA, data) for data in (queries, rows))
    result_df = top_k(*input_dfs, k=9, shard_rows=50, block_queries=16)
    assert values(result_df) == brute_force_top_k(queries, rows, 9)


def test_handles_edge_case_vectors_and_fewer_rows_than_k(spark):
    valid_rows = [
        (1, [2**30 + 1, 2**30, 3]),
        (2, [2**30 + 3, -7]),
        (3, []),
        (4, [1, 1, 1]),
    ]
    duplicate_and_null_rows = [
        (4, [1, 1, 1]),
        (4, [2, 0, 0]),
        (None, [1, 1, 1]),
        (5, None),
        (6, [1, None, 1]),
    ]
    df = create_df(spark, VECTOR_SCHEMA, valid_rows + duplicate_and_null_rows)
    assert values(top_k(df, df, k=20)) == brute_force_top_k(valid_rows, valid_rows, 20)


def test_empty_corpus_returns_no_rows(spark):
    assert top_k(
        create_df(spark, VECTOR_SCHEMA, [(1, [1])]),
        create_df(spark, VECTOR_SCHEMA, []),
        k=3,
    ).isEmpty()


@pytest.mark.parametrize("kind", [float, object])
def test_threshold_selector_prunes_candidates_with_full_recall(kind):
    partial_scores = (
        np.random.default_rng(0)
        .normal(0, 100, (search.NUM_SLICES, 10, 5000))
        .astype(np.int64)
    )
    total_scores = partial_scores.sum(axis=0)
    sorted_scores = -np.sort(-total_scores, axis=1)
    candidates = set(
        zip(
            *search._make_threshold_selector(5)(
                partial_scores.astype(kind), sorted_scores[:, 30]
            )
        )
    )
    assert set(zip(*np.nonzero(total_scores >= sorted_scores[:, 4:5]))) <= candidates
    assert len(candidates) < total_scores.size / 10


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    inf = float("inf")
    vectors = [[0.5, -0.01, 0.0], None, [1.0, None], [inf], [-inf], [float("nan")]]
    df = create_df(spark, "vector array<float>", [(vector,) for vector in vectors])
    actual = [row[0] for row in df.select(quantize(col("vector"), 64)).collect()]
    assert actual == [[32, -1, 0], None, None, None, None, None]
