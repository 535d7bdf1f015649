"""Link 64-bit fingerprints within a Hamming distance threshold using a binary trie self-join.

Trie nodes are traversed in pairs. The bits that are constant within each node but differ between
the two give a lower bound on the pair's distance. A pair is pruned once it exceeds the threshold.

Almost no pairs can be pruned near the root, so the top of the trie is skipped using the pigeonhole
principle: the bits are split into more blocks than the maximum distance, so matching fingerprints
agree on some combination of whole blocks. Each subtree sharing such a blocking key is a *cell*. For
cells too large for one task, Spark runs the first traversal steps, splitting them into smaller
nodes and node pairs. Tasks finish the traversal and return a spanning forest rather than all edges.
"""

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr, getbit, lit, pmod, xxhash64

from labstrata.llm.tasks import get_bucket_count, checkpoint_to_scratch, ship_package
from labstrata.operators.joins import lookup, without
from labstrata.operators.rows import union_all

# More blocks give smaller cells but more masks, and every fingerprint is replicated once per mask.
TARGET_CELL_ROWS = 256
MAX_MASKS = 70
MAX_CELL_ROWS = 2**15
ROWS_PER_BUCKET = 2**18
PAIRS_PER_STEP = 2**18
# The ``side`` value for rows in a self-joined node; rows in a node pair use 0 or 1.
_SELF_JOIN_SIDE = -1


def _build_blocking_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks so any two fingerprints within ``max_distance`` match under at least one."""
    n_blocks = max_distance + 1
    while comb(n_blocks + 1, max_distance) <= MAX_MASKS:
        matching_bits = 64 - 64 * max_distance // n_blocks
        if n_fingerprints >> matching_bits <= TARGET_CELL_ROWS:
            break
        n_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]


class _Trie:
    """Path-compressed tries over consecutive cells of sorted keys.

    Node ``i < len(keys)`` is the leaf for key ``i``. Node ``len(keys) + i`` is the internal node
    where keys ``i`` and ``i + 1`` branch, and covers the keys from ``first`` to ``last``.
    """

    def __init__(self, keys: np.ndarray, branch_indices: np.ndarray):
        n_keys = len(keys)
        self.first, self.last = np.tile(np.arange(n_keys), (2, 2))
        self.left, self.right = np.zeros((2, 2 * n_keys), np.int64)
        self.varying = np.zeros(2 * n_keys, np.uint64)
        self.keys = keys

        diff_bits = keys[branch_indices] ^ keys[branch_indices + 1]
        heights = np.searchsorted(
            1 << np.arange(64, dtype=np.uint64), diff_bits, side="right"
        )
        node_by_start = np.arange(n_keys)
        node_by_end = np.arange(n_keys)
        for height in np.unique(heights):
            indices = branch_indices[heights == height]
            nodes = n_keys + indices
            left = node_by_end[indices]
            right = node_by_start[indices + 1]
            self.left[nodes], self.right[nodes] = left, right
            self.first[nodes], self.last[nodes] = self.first[left], self.last[right]
            child_varying_bits = self.varying[left] | self.varying[right]
            self.varying[nodes] = child_varying_bits | diff_bits[heights == height]
            node_by_start[self.first[nodes]] = node_by_end[self.last[nodes]] = nodes

    def errors(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Count the bits in which every key under ``one`` differs from every key under ``other``."""
        diff_bits = self.keys[self.first[one]] ^ self.keys[self.first[other]]
        return np.bitwise_count(diff_bits & ~(self.varying[one] | self.varying[other]))


def _union_components(
    roots: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Add the given edges and return the smallest index in each item's connected component."""
    while (is_disjoint := roots[one] != roots[other]).any():
        one = roots[one[is_disjoint]]
        other = roots[other[is_disjoint]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _traverse(trie: _Trie, nodes: np.ndarray, max_distance: int) -> np.ndarray:
    """Join each node's two children and return the smallest index in each key's component."""
    n_keys = len(trie.keys)
    roots = run_ids = np.arange(n_keys)
    stack = [np.stack([trie.left[nodes], trie.right[nodes]])]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > PAIRS_PER_STEP:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        pairs = pairs[:, trie.errors(*pairs) <= max_distance]
        first, last = trie.first[pairs], trie.last[pairs]
        # Skip redundant edges within a component to avoid quadratic work on dense clusters.
        is_connected = (run_ids[first] == run_ids[last]).all(axis=0) & np.equal(
            *roots[first]
        )
        is_new_edge = (pairs < n_keys).all(axis=0) & ~is_connected
        if is_new_edge.any():
            roots = _union_components(roots.copy(), *pairs[:, is_new_edge])
            run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
        sizes = last - first
        should_expand = ~is_connected & ~is_new_edge
        larger, smaller = np.where(sizes[0] >= sizes[1], pairs, pairs[::-1])[
            :, should_expand
        ]
        if len(larger):
            children = np.append(trie.left[larger], trie.right[larger])
            stack.append(np.stack([children, np.tile(smaller, 2)]))
    return roots


def _join_cells(rows: pa.Table, max_distance: int) -> pa.Table:
    sort_columns = ("cell", "path", "fingerprint")
    rows = rows.sort_by([(name, "ascending") for name in sort_columns])
    cell, path, keys, side = (rows[name].to_numpy() for name in (*sort_columns, "side"))
    branch_indices = np.flatnonzero((cell[1:] == cell[:-1]) & (path[1:] == path[:-1]))
    # A self-join joins the children of every internal node; a node pair joins only its two sides.
    join_indices = branch_indices[
        (side[branch_indices] == _SELF_JOIN_SIDE)
        | (side[branch_indices] != side[branch_indices + 1])
    ]
    roots = _traverse(
        _Trie(keys.view(np.uint64), branch_indices),
        len(keys) + join_indices,
        max_distance,
    )
    is_non_root = keys[roots] != keys
    return pa.table({"one": keys[is_non_root], "other": keys[roots[is_non_root]]})


def _find_oversized_cells(cells_df: DataFrame, max_rows: int) -> DataFrame:
    """Return cells to split, with their distance lower bound, larger side and its branching bit."""
    agg_exprs = (
        expr(
            f"{agg_func}(fingerprint) FILTER (WHERE {side_filter}) AS {agg_func}_{suffix}"
        )
        for suffix, side_filter in (("a", "side <> 1"), ("b", "side <> 0"))
        for agg_func in ("count", "bit_and", "bit_or")
    )
    return (
        cells_df.groupBy("cell", "path")
        .agg(count("*").alias("size"), *agg_exprs)
        .filter(
            f"size > {max_rows} AND (bit_and_a <> bit_or_a OR bit_and_b <> bit_or_b)"
        )
        .selectExpr(
            "cell",
            "path",
            "bit_count(bit_and_a & ~bit_or_b | bit_and_b & ~bit_or_a) AS errors",
            "int(count_b > count_a) AS larger",
            "length(bin(if(larger = 0, bit_and_a ^ bit_or_a, bit_and_b ^ bit_or_b))) - 1 AS bit",
        )
    )


# A self-join splits into a self-join of each child plus a join between the two children. A node
# pair splits into two pairs, each joining one child of the larger node with the other node.
_SPLIT_CELL_EXPR = f"""inline(CASE
    WHEN side = {_SELF_JOIN_SIDE} THEN array((path || branch, side + 0), (path || 'x', branch + 0))
    WHEN side = larger THEN array((path || branch, side + 0))
    ELSE array((path || '0', side + 0), (path || '1', side + 0))
END) AS (path, side)"""


def _split_oversized_cells(
    cells_df: DataFrame, max_distance: int, max_rows: int
) -> DataFrame:
    """Split oversized cells in Spark until each is pruned or fits in a single task."""
    completed_dfs = []
    while not (
        oversized_df := checkpoint_to_scratch(
            _find_oversized_cells(cells_df, max_rows), "large-cells"
        )
    ).isEmpty():
        completed_dfs.append(
            without(cells_df, oversized_df, ["cell", "path"], unique=True)
        )
        split_df = (
            lookup(
                cells_df,
                oversized_df.filter(f"errors <= {max_distance}"),
                ["cell", "path"],
                "inner",
            )
            .withColumn("branch", getbit("fingerprint", "bit").cast("int"))
            .selectExpr("fingerprint", "cell", _SPLIT_CELL_EXPR)
        )
        cells_df = checkpoint_to_scratch(split_df, "cells")
    return union_all([*completed_dfs, cells_df])


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, most_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return edges (``one``, ``other``) that span each cluster of similar fingerprints.

    The edges form the same connected components as linking every pair within ``max_distance`` bits.
    ``fingerprints_df`` must have a single column of distinct 64-bit integers.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("the Hamming budget must be from 0 to 31")
    spark = fingerprints_df.sparkSession
    masks = np.array(
        _build_blocking_masks(fingerprints_df.count(), max_distance), np.uint64
    ).view(np.int64)
    root_cells_df = (
        fingerprints_df.toDF("fingerprint")
        .withColumn("mask", explode(lit(masks.tolist())))
        .selectExpr("fingerprint", "xxhash64(mask, fingerprint & mask) AS cell")
        .withColumns({"path": lit(""), "side": lit(_SELF_JOIN_SIDE)})
    )
    cells_df = _split_oversized_cells(root_cells_df, max_distance, most_cell_rows)
    bucket = pmod(
        xxhash64("cell", "path"),
        get_bucket_count(spark, cells_df.count(), ROWS_PER_BUCKET),
    )
    ship_package(spark)
    return (
        cells_df.withColumn("bucket", bucket)
        .groupBy("bucket")
        .applyInArrow(
            lambda rows: _join_cells(rows, max_distance), "one bigint, other bigint"
        )
    )
