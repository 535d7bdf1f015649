"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

See Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). Rows are
hash-partitioned into shards and vector components are split into ``m`` slices, so a query has one
list of partial scores per shard and slice, and a row's score is the sum of its ``m`` partial scores.

1. Collect the top entries of every list. The k-th best score among them is a safe cutoff.
2. Send the cutoff to every shard with its query. A row can reach it only with a partial score of
   at least ``cutoff / m``, so each list returns only entries at or above that uniform threshold.
3. Resolve the missing partial scores of candidates whose upper bound can still reach the top k.

A task holds one shard and one block of queries, both of bounded size, and returns at most ``k``
rows per query regardless of ties. The number of cutoffs grows with the number of queries, so they
are included in the shuffle that replicates queries to the shards instead of being broadcast.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from labstrata.llm.arrays import flatten_values
from labstrata.llm.tasks import checkpoint_to_scratch, ship_package
from labstrata.session import get_shuffle_partitions

NUM_SLICES = 2
SHARD_ROWS = 8192
QUERIES_PER_BLOCK = 2048
SCORES_PER_STEP = 2**20
INT64_LIMITS = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(dict.fromkeys(["query_id", "id", "score"], pa.int64()))

# Maps partial scores, shaped (slice, query, row), and per-query cutoffs to query and row indices.
CandidateSelector = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a zero-padded matrix whose dtype keeps products exact."""
    flattened = [flatten_values(table["vector"].combine_chunks()) for table in tables]
    width = max(int(np.diff(offsets).max()) for _, offsets in flattened)
    max_abs = max(
        np.abs(values.astype(float)).max(initial=0) for values, _ in flattened
    )
    matrices = []
    for values, offsets in flattened:
        has_value = np.arange(width) < np.diff(offsets)[:, None]
        matrices.append(
            np.zeros(has_value.shape, float if width * max_abs**2 < 2**52 else object)
        )
        matrices[-1][has_value] = values
    return matrices


def _top_indices_per_query(
    query_idx: np.ndarray, scores: np.ndarray, limit: int
) -> np.ndarray:
    """Return the indices of each query's top ``limit`` scores, best first; the sort is stable."""
    order = np.lexsort([~scores, query_idx])
    return order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
        < limit
    ]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, INT64_LIMITS.min, INT64_LIMITS.max).astype(np.int64)


def _make_depth_selector(depth: int) -> CandidateSelector:
    """Build the phase 1 selector: rows in the top ``depth`` of any of a query's score lists."""

    def select_candidates(
        partial_scores: np.ndarray, _: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num_skipped = max(partial_scores.shape[2] - depth, 0)
        is_candidate = np.zeros(partial_scores.shape[1:], bool)
        for top_idx in np.argpartition(partial_scores, num_skipped, axis=2)[
            :, :, num_skipped:
        ]:
            np.put_along_axis(is_candidate, top_idx, True, axis=1)
        return np.nonzero(is_candidate)

    return select_candidates


def _make_threshold_selector(limit: int) -> CandidateSelector:
    """Build the phase 2 selector: rows that meet the threshold and may be in the top ``limit``."""

    def select_candidates(
        partial_scores: np.ndarray, cutoffs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cutoffs = np.where(
            cutoffs == INT64_LIMITS.min, -np.inf, cutoffs.astype(partial_scores.dtype)
        )
        thresholds = np.array(
            [c if c == -np.inf else c // NUM_SLICES for c in cutoffs],
            partial_scores.dtype,
        )
        meets_threshold = partial_scores >= thresholds[:, None]
        query_idx, row_idx = np.nonzero(meets_threshold.any(axis=0))
        meets_threshold = meets_threshold[:, query_idx, row_idx]
        upper_bounds = _clip_to_int64(
            np.where(
                meets_threshold,
                partial_scores[:, query_idx, row_idx],
                thresholds[query_idx],
            ).sum(0)
        )

        # Rows meeting the threshold in every slice have exact scores; enough of them raise the cutoff.
        exact_idx = np.flatnonzero(meets_threshold.all(axis=0))
        top_idx = exact_idx[
            _top_indices_per_query(query_idx[exact_idx], upper_bounds[exact_idx], limit)
        ]
        new_cutoffs = np.full(len(cutoffs), INT64_LIMITS.max)
        np.minimum.at(new_cutoffs, query_idx[top_idx], upper_bounds[top_idx])
        new_cutoffs[np.bincount(query_idx[top_idx], minlength=len(cutoffs)) < limit] = (
            INT64_LIMITS.min
        )
        is_candidate = upper_bounds >= new_cutoffs[query_idx]
        return query_idx[is_candidate], row_idx[is_candidate]

    return select_candidates


def _search_shard(
    queries: pa.Table, shard: pa.Table, selector: CandidateSelector, k: int
) -> Iterator[pa.Table]:
    """Score the selected candidates exactly and yield each query's top ``k`` that meet its cutoff."""
    shard = shard.sort_by("id")
    query_matrix, shard_matrix = _to_padded_matrices(queries, shard)
    query_ids = queries["id"].to_numpy()
    row_ids = shard["id"].to_numpy()
    cutoffs = queries["cutoff"].fill_null(INT64_LIMITS.min).to_numpy()
    dim_slices = [slice(start, None, NUM_SLICES) for start in range(NUM_SLICES)]
    batch_size = max(SCORES_PER_STEP // len(shard), 1)
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        partial_scores = np.stack(
            [query_matrix[batch, dims] @ shard_matrix[:, dims].T for dims in dim_slices]
        )
        query_idx, row_idx = selector(partial_scores, cutoffs[batch])
        scores = _clip_to_int64(partial_scores[:, query_idx, row_idx].sum(axis=0))
        query_idx = query_idx + start
        valid_idx = np.flatnonzero(
            (scores >= cutoffs[query_idx]) & (query_ids[query_idx] != row_ids[row_idx])
        )
        top_idx = valid_idx[
            _top_indices_per_query(query_idx[valid_idx], scores[valid_idx], k)
        ]
        yield pa.table(
            [query_ids[query_idx[top_idx]], row_ids[row_idx[top_idx]], scores[top_idx]],
            _HITS_SCHEMA.names,
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid_df = typed_df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return checkpoint_to_scratch(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _query_shards(
    queries: DataFrame,
    corpus: DataFrame,
    num_blocks: int,
    num_shards: int,
    selector: CandidateSelector,
    k: int,
) -> DataFrame:
    """Run every query block against every shard and rank each query's top ``k`` hits."""

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed = df.withColumn(
            bucket_col, pmod(xxhash64("id"), num_buckets).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard):
            return _HITS_SCHEMA.empty_table()
        return pa.concat_tables(_search_shard(query_block, shard, selector, k))

    # A (block, shard) tile is compute-heavy for its size, so set the partition count explicitly.
    num_partitions = min(
        2 * num_blocks * num_shards, get_shuffle_partitions(corpus.sparkSession)
    )
    hits = (
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_tile(corpus, "shard", num_shards, "block", num_blocks))
        .applyInArrow(search_tile, "query_id bigint, id bigint, score bigint")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs need an ``id`` and an integer ``vector``; other columns are ignored. A query never
    matches its own id, ties go to the smaller id, and if there are fewer than ``k`` rows, all are
    returned. Rows with a null id, vector or component are dropped; rows sharing an id are
    deduplicated by keeping the smallest vector. Shorter vectors are zero-padded, scores saturate
    at the int64 limits, and an empty table produces no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_package(corpus.sparkSession)
    queries = _prepare_vectors(queries)
    corpus = _prepare_vectors(corpus)
    num_blocks = queries.count() // block_queries + 1
    num_shards = corpus.count() // shard_rows + 1

    # Over-fetch a few times each shard's share of k, plus one to allow for the query's self-match.
    depth = min(k, -(-4 * k // num_shards)) + 1
    initial_queries = queries.withColumn("cutoff", lit(None).cast("bigint"))
    initial_hits = _query_shards(
        initial_queries, corpus, num_blocks, num_shards, _make_depth_selector(depth), k
    )
    cutoffs = initial_hits.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score AS cutoff"
    )
    queries_with_cutoffs = checkpoint_to_scratch(
        queries.join(cutoffs, "id", "left"), "cutoffs"
    )
    return _query_shards(
        queries_with_cutoffs,
        corpus,
        num_blocks,
        num_shards,
        _make_threshold_selector(k + 1),
        k,
    )
