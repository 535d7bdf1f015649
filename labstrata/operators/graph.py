"""Iterative graph algorithms over edge tables.

Each iteration runs a few joins and aggregations and is materialized to shared scratch storage, so
a lost executor costs at most one iteration. No iteration increases the number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from labstrata.operators.joins import lookup, matching, without
from labstrata.operators.rows import union_all
from labstrata.session import materialize


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "smallest")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its connected component.

    ``edges`` has two node columns. The result has a ``node`` and its ``component`` for every node
    except the smallest in each component. Iterations alternate the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014); the iteration count
    is logarithmic in the length of the longest path.
    """
    edges = (
        edges.toDF("one", "other")
        .filter("one <> other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    )
    while True:
        large_star = lookup(
            edges, _find_min_neighbours(edges, "low"), ["low"]
        ).selectExpr(
            "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
        )
        small_star = lookup(
            large_star, _find_min_neighbours(large_star, "high"), ["high"]
        ).selectExpr(
            "if(low = smallest, high, low) AS high",
            "smallest AS low",
            "moved OR low <> smallest AS moved",
        )
        deduplicated = small_star.groupBy("high", "low").agg(
            expr("bool_or(moved) AS moved")
        )
        edges = materialize(deduplicated, "components")
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each incomplete path to the nearest known target of its end node.

    If exactly one incomplete path starts at that node, the two are concatenated; if none does, the
    incomplete path is dropped.
    """
    endpoints = paths.groupBy(col("node").alias("target")).agg(
        expr("min(struct(hops, target)) FILTER (WHERE arrived) AS goal"),
        expr("min(struct(hops, target)) FILTER (WHERE NOT arrived) AS onward"),
        expr("count_if(NOT arrived) AS ways"),
    )
    successors_sql = """stack(2,
        goal.target, try_add(hops, goal.hops), true,
        if(ways > 1, target, onward.target), if(ways > 1, hops, try_add(hops, onward.hops)), false
    ) AS (target, hops, arrived)"""
    extended = (
        lookup(paths.filter("NOT arrived"), endpoints, ["target"], "inner")
        .selectExpr("node", successors_sql, "true AS is_new")
        .filter("hops IS NOT NULL AND (arrived OR node <> target)")
    )
    completed = paths.filter("arrived").withColumn("is_new", lit(False))
    return (
        union_all([completed, extended])
        .groupBy("node", "arrived", expr("if(arrived, NULL, target)"))
        .agg(expr("min(struct(hops, target, is_new)) AS shortest"))
        .select("node", "arrived", "shortest.*")
    )


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the nearest target for each node that can reach one in one or more hops.

    ``edges`` has source and destination columns, and ``targets`` has one column. The result has
    ``node``, ``goal`` and ``hops``; ties go to the smallest target. Non-branching paths are
    traversed in a logarithmic number of iterations. Cycles are handled safely.
    """
    target_flags = targets.toDF("target").distinct().withColumn("arrived", lit(True))
    initial_paths = lookup(
        edges.toDF("node", "target").distinct(), target_flags, ["target"]
    ).selectExpr(
        "node", "target", "1 AS hops", "arrived <=> true AS arrived", "true AS is_new"
    )
    paths = materialize(initial_paths, "paths")
    may_improve = "bool_or(arrived AND is_new) AND bool_or(NOT arrived)"
    finalized = []
    while paths.selectExpr(may_improve).collect()[0][0]:
        # Only the endpoints of incomplete paths are carried into the next iteration.
        frontier = paths.filter("NOT arrived").selectExpr(
            "explode(array(node, target)) AS node"
        )
        finalized.append(without(paths, frontier, ["node"]))
        paths = materialize(_extend_paths(matching(paths, frontier, ["node"])), "paths")
    completed = union_all([*finalized, paths]).filter("arrived")
    return completed.selectExpr("node", "target AS goal", "hops")
