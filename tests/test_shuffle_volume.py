"""Tests that key validation and small marts shuffle far less data than they read."""

import pytest

from labstrata.marts.exceptions import do_not_sequence
from labstrata.operators.constraints import KeyViolation, validate_primary_key
from labstrata.session import materialize
from labstrata.staging.tracking import TRACKED_ROWS
from tests.support import parse_timestamp, create_df

NUM_ROWS = 5000


def sum_shuffle_metric(node, metric_name):
    """Sum a metric over all shuffles in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return sum_shuffle_metric(node.executedPlan(), metric_name)
    if node.nodeName().endswith("QueryStage"):
        return sum_shuffle_metric(node.plan(), metric_name)
    node_value = (
        node.metrics().apply(metric_name).value()
        if node.nodeName() == "Exchange"
        else 0
    )
    children = node.children()
    return node_value + sum(
        sum_shuffle_metric(children.apply(i), metric_name)
        for i in range(children.size())
    )


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Return a function that sums a shuffle metric over every collect() call in the test."""
    plans, df_class = [], type(spark.range(0))
    original_collect = df_class.collect

    def collect_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan())
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", collect_spy)
    return lambda metric_name: sum(
        sum_shuffle_metric(plan, metric_name) for plan in plans
    )


def test_validating_unique_key_shuffles_few_bytes_per_row(spark, shuffled):
    df = spark.range(NUM_ROWS).selectExpr("sha2(string(id), 512) AS name")
    validate_primary_key("names", df, ["name"], False)
    assert 0 < shuffled("shuffleBytesWritten") < 30 * NUM_ROWS


def test_key_validation_tolerates_hash_collisions(spark):
    df = create_df(spark, "a string, b string", [("x", None), (None, "x")])
    assert df.selectExpr("xxhash64(a, b)").distinct().count() == 1
    validate_primary_key("pairs", df, ["a", "b"], True)
    with pytest.raises(KeyViolation, match="is null in 1 rows"):
        validate_primary_key("pairs", df.filter("a = 'x'"), ["a", "b"], False)


def test_do_not_sequence_shuffles_only_libraries_ever_flagged(spark, shuffled):
    old_ts = parse_timestamp("2025-01-01")
    new_ts = parse_timestamp("2025-02-01")
    rows = [{"library_id": f"L{n}", "load_datetime": new_ts} for n in range(NUM_ROWS)]
    rows += [
        {"library_id": library_id, "load_datetime": old_ts, "run": "DNS"}
        for library_id in ("L0", "M", None)
    ]
    flagged_rows = do_not_sequence.compute(
        materialize(create_df(spark, TRACKED_ROWS.ddl, rows))
    ).collect()
    assert sorted((row.library_id for row in flagged_rows), key=str) == ["M", None]
    assert shuffled("shuffleRecordsWritten") < 10
