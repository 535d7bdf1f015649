"""Tests for querying published permanent views from a separate Spark session."""

import uuid
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from labstrata.plans.model import MERGE, incremental, full_refresh, sql_view
from labstrata.serving.publication import (
    attach_catalog,
    profile_catalog,
    build_model_sql,
    publish_catalog,
)
from labstrata.serving.shares import Share
from labstrata.warehouse import Layer, Table
from tests.support import create_df, values

COLUMNS = "id int, colour string"
rebuilt_table = full_refresh(Table("replaced", Layer.MART, COLUMNS), [])(None)
merged_table = incremental(Table("merged", Layer.VAULT, COLUMNS, ("id",)), MERGE, [])(
    None
)


@sql_view(Table("short", Layer.MART, COLUMNS), [merged_table])
def short_colours(things):
    return f"SELECT * FROM {things} WHERE colour RLIKE '^.{{3}}$'"


@pytest.fixture
def database(spark, warehouse):
    """Publish two tables, a view and a share, then update the tables; return the database name."""
    database_name = f"test_{uuid.uuid4().hex}"
    replace_target = warehouse.open(rebuilt_table.table)
    merge_target = warehouse.open(merged_table.table)
    replace_target.replace(create_df(spark, COLUMNS, [(1, "red")]))
    merge_target.merge(create_df(spark, COLUMNS, [(1, "red"), (2, "red"), (3, "red")]))
    share = Share("ids", deny=["colour"], row_filter="colour <> 'red'")
    marts = {"whole": rebuilt_table, "patched": merged_table, "short": short_colours}
    publish_catalog(
        warehouse,
        database_name,
        marts,
        [(share, build_model_sql(warehouse, merged_table))],
    )

    replace_target.replace(create_df(spark, COLUMNS, []))
    merge_target.merge(create_df(spark, COLUMNS, [(2, "tan"), (3, None)]))
    merge_target.merge(create_df(spark, COLUMNS, [(2, "blue"), (4, "tan")]))
    return database_name


def test_published_views_reflect_later_loads_in_new_session(spark, database):
    assert values(profile_catalog(spark.newSession(), database)) == Counter(
        [("whole", "id", 0, 0), ("whole", "colour", 0, 0), ("ids", "id", 2, 2)]
        + [("patched", "id", 4, 4), ("patched", "colour", 4, 3)]
        + [("short", "id", 2, 2), ("short", "colour", 2, 2)]
    )


def test_share_is_restored_without_metastore_and_restricts_rows_and_columns(
    spark, warehouse, database
):
    spark.sql(f"DROP VIEW {database}.ids")
    attach_catalog(warehouse, database)
    shared_df = spark.newSession().table(f"{database}.ids")
    assert values(shared_df) == Counter([2, 4])
    with pytest.raises(AnalysisException):
        shared_df.filter("colour = 'blue'")
