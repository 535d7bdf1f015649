"""Tests for filter requests, pagination and shared views."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product
from random import Random

import pytest

from labstrata.serving.filters import (
    MAX_REQUEST_BYTES,
    BadRequest,
    apply_filter_request,
)
from labstrata.serving.requests import execute_request, serve_request
from labstrata.serving.shares import Share, publish_shares
from tests.support import parse_timestamp, create_df, settings, values


def make_nested_not_filter(depth):
    return '{"not":' * depth + '{"size":{"equalTo":1}}' + "}" * depth


@pytest.fixture(scope="module")
def files(spark):
    ddl = "name string, size bigint, cost decimal(4, 2), day date, seen timestamp_ntz, live boolean"
    rows = [
        (
            "a",
            1,
            Decimal("0.10"),
            date(2025, 1, 1),
            parse_timestamp("2025-01-01"),
            True,
        ),
        (
            "b",
            2,
            Decimal("0.20"),
            date(2025, 1, 2),
            parse_timestamp("2025-01-02"),
            False,
        ),
        ("c",),
    ]
    return create_df(spark, ddl, rows)


@pytest.mark.parametrize(
    "tree, names",
    [
        ({"size": {"greaterThan": 0, "lessThan": 2}}, "a"),
        ({"size": {"greaterThanOrEqualTo": 1.5}}, "b"),
        ({"not": {"size": {"equalTo": 1}}}, "b"),
        ({"or": [{"size": {"isNull": True}}, {"live": {"equalTo": True}}]}, "ac"),
        ({"and": [{"cost": {"notEqualTo": 0.1}}, {"day": {"isNull": False}}]}, "b"),
        ({"day": {"lessThanOrEqualTo": "2025-01-01"}}, "a"),
        ('{"seen": {"equalTo": "2025-01-02T10:00+10:00"}}', "b"),
        ({"name": {"equalTo": "a' OR '1' = '1"}}, ""),
        ({"or": [{"size": {"equalTo": size}} for size in range(2, 350)]}, "b"),
        (make_nested_not_filter(1000), "a"),
        (make_nested_not_filter(1201), "b"),
        ({"size": {"lessThan": 10**30}, "cost": {"greaterThan": -(2**63)}}, "ab"),
        (
            '{"cost": {"lessThan": 1e400, "greaterThan": 1e-50}, "size": {"lessThan": 2e0}}',
            "a",
        ),
    ],
    ids=lambda tree: str(tree)[:40],
)
def test_filter_request_returns_matching_rows(tree, names, files):
    assert values(apply_filter_request(files, tree), "name") == Counter(names)


@pytest.mark.parametrize(
    "tree",
    [
        {},
        {"and": []},
        {"not": {}},
        {"size": {}},
        {"size": 1},
        {"weight": {"equalTo": 1}},
        {"name": {"like": "a%"}},
        {"name": {"equalTo": None}},
        {"name": {"isNull": None}},
        {"size": {"equalTo": "1"}},
        {"size": {"equalTo": True}},
        {"day": {"equalTo": "soon"}},
        {"name": {"equalTo": "é" * (MAX_REQUEST_BYTES // 2)}},
        make_nested_not_filter(MAX_REQUEST_BYTES // 8),
        "[]",
        "{",
    ],
    ids=lambda tree: str(tree)[:40],
)
def test_invalid_filter_request_is_rejected(tree, files):
    with pytest.raises(BadRequest):
        apply_filter_request(files, tree)


@pytest.mark.parametrize("levels", [3, 12, 270])
def test_nested_filter_follows_three_valued_logic(levels, spark):
    rng = Random(levels)
    rows = list(product([None, *range(levels + 1)], [None, 0, 1]))
    # Encode true, unknown and false as 1, 0 and -1, so AND is the minimum and NOT is negation.
    filter_json, truth_table = '{"y":{"equalTo":1}}', {
        (x, y): {None: 0, 0: -1, 1: 1}[y] for x, y in rows
    }
    for level in range(levels):
        equals_level = {
            row: 0 if row[0] is None else 1 if row[0] == level else -1 for row in rows
        }
        if rng.random() < 0.7:
            filter_json = f'{{"x":{{"notEqualTo":{level}}},"not":{filter_json}}}'
            truth_table = {
                row: min(-equals_level[row], -truth_table[row]) for row in rows
            }
        else:
            filter_json = f'{{"or":[{{"x":{{"equalTo":{level}}}}},{filter_json}]}}'
            truth_table = {
                row: max(equals_level[row], truth_table[row]) for row in rows
            }
    filtered_df = apply_filter_request(
        create_df(spark, "x int, y int", rows).repartition(2), filter_json
    )
    assert values(filtered_df) == Counter(row for row in rows if truth_table[row] == 1)


def test_response_selects_requested_columns_and_sorts_nulls_as_largest(files):
    request = {"mart": "files", "columns": ["name"], "order": ["-size"]}
    page = serve_request({"files": lambda: files}, request)
    assert (page.rows.collect(), page.total_count) == ([("c",), ("b",), ("a",)], 3)
    request |= {
        "order": ["live"],
        "filter": {"name": {"notEqualTo": "a"}},
        "offset": 1,
        "size": 9,
    }
    page = serve_request({"files": lambda: files}, request)
    assert (page.rows.collect(), page.total_count) == ([("c",)], 2)


def test_pagination_preserves_sort_order_across_partitions(spark):
    numbers_df = spark.range(5000).selectExpr("id % 3 AS rest", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = execute_request(
            {"n": lambda: numbers_df}, {"mart": "n", "order": ["-rest"]}
        )
    expected = sorted(
        ((n % 3, n) for n in range(5000)), key=lambda row: (-row[0], row[1])
    )
    assert len(result.numbered.inputFiles()) > 1
    for offset, size in [(0, 5000), (1660, 20), (4990, 100), (10**30, 1), (7, 0)]:
        assert (
            result.page(offset, size).rows.collect() == expected[offset : offset + size]
        )


@pytest.mark.parametrize(
    "fields",
    [
        {"mart": "secrets"},
        {"mart": None},
        {"columns": ["weight"]},
        {"columns": []},
        {"order": ["+size"]},
        {"filter": {}},
        {"limit": 1},
        {"offset": -1},
        {"size": "1"},
        {"columns": ["name"] * MAX_REQUEST_BYTES},
    ],
    ids=lambda fields: str(fields)[:30],
)
def test_invalid_paginated_request_is_rejected(fields, files):
    with pytest.raises(BadRequest):
        serve_request({"files": lambda: files}, {"mart": "files"} | fields)


def test_shared_views_exclude_restricted_columns_and_rows(spark, files):
    shares = [
        Share("narrow", allow=["size", "name"], deny=["name"]),
        Share("cheap", deny=["cost", "day", "seen", "live"], row_filter="cost <> 0.2"),
    ]
    publish_shares(files, shares)
    assert spark.table("share_narrow").columns == ["name", "size"]
    assert values(spark.table("share_cheap")) == {("a", 1): 1}


def test_unknown_column_in_denylist_raises(files):
    with pytest.raises(ValueError, match="costs"):
        Share("leaky", deny=["costs"]).restrict(files)
