"""Predefined requests and shares, and the consumer-facing catalog."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from labstrata.operators.rows import union_all
from labstrata.plans.daily import PUBLIC_VIEWS
from labstrata.plans.history import RECORDED_HISTORY, LoadHistory
from labstrata.plans.replay import replay, replay_build
from labstrata.serving.filters import apply_filter_requests
from labstrata.serving.publication import profile_catalog, publish_catalog
from labstrata.serving.requests import execute_request
from labstrata.serving.shares import Share, publish_shares
from labstrata.serving.views import rows_of
from labstrata.session import map_concurrently, make_temp_path
from labstrata.sources.tables import Sources
from labstrata.vault.links import library_workflow_run_link
from labstrata.vault.objects import VERSION_KEY, live_objects, version_timeline
from labstrata.vault.sequencing import finished_runs
from labstrata.vault.workflows import run_summaries

INVENTORY_REQUESTS = {
    "large_hot": {
        "and": [
            {"size_bytes": {"greaterThanOrEqualTo": 10_000_000_000}},
            {"storage_class": {"equalTo": "Standard"}},
        ]
    },
    "untraced": {
        "ingest_id": {"isNull": True},
        "or": [
            {"size_bytes": {"lessThan": 1_000_000}},
            {"last_modified_date": {"lessThanOrEqualTo": "2024-12-31T00:00"}},
        ],
    },
    "not_archived": {"not": {"archive_status": {"equalTo": "DeepArchiveAccess"}}},
    "recent_moved": {
        "last_modified_date": {"greaterThan": "2025-07-01T00:00"},
        "storage_class": {"notEqualTo": "Standard"},
        "e_tag": {"isNull": False},
    },
}

ORDERED_REQUESTS = {
    "newest_clinical": {
        "mart": "lims",
        "filter": {"workflow": {"equalTo": "clinical"}},
        "columns": ["library_id", "sequencing_run_id"],
        "order": ["-sequencing_run_date", "library_id", "sequencing_run_id"],
    },
    "largest_reads": {
        "mart": "fastq",
        "columns": ["library_id", "bucket", "object_key", "size_bytes"],
        "order": ["-size_bytes", "bucket", "object_key", "version_id"],
    },
    "unsuccessful_runs": {
        "mart": "workflow",
        "filter": {"workflow_status": {"notEqualTo": "SUCCEEDED"}},
        "columns": ["portal_run_id", "library_id", "workflow_status"],
        "order": ["workflow_name", "-workflow_end", "portal_run_id", "library_id"],
    },
}
_MART_DEPENDENCIES = (finished_runs, library_workflow_run_link, run_summaries)

SHARED_COLUMNS = (
    "s3_object_id bucket object_key size_bytes storage_class attributes".split()
)
FILE_LOG_SHARES = (
    Share("allow_list", allow=["s3_object_id", "bucket", "size_bytes"]),
    Share("deny_list", deny=["object_key", "attributes"]),
    Share("row_filter", row_filter="storage_class <> 'DeepArchive'"),
)


def filter_requests(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the live object versions matching each predefined inventory request."""
    matches_df = apply_filter_requests(
        replay(spark, source_dir, history, live_objects), INVENTORY_REQUESTS
    )
    detail_columns = ("size_bytes", "storage_class", "last_modified_date")
    return matches_df.select(
        "request_name", "s3_object_id", *VERSION_KEY, *detail_columns
    )


def filtered_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rows exposed by each predefined share, with hidden columns set to null."""
    events_df = Sources(spark, source_dir).read("object_events").select(*SHARED_COLUMNS)
    views = publish_shares(events_df, FILE_LOG_SHARES)
    visible_df = union_all(
        df.withColumn("share_name", lit(name)) for name, df in views.items()
    )
    return visible_df.select("share_name", *SHARED_COLUMNS)


def ordered_requests(
    spark: SparkSession, source_dir: str, history: LoadHistory = RECORDED_HISTORY
) -> DataFrame:
    """Return the full results of the predefined ordered requests, with row positions."""
    requested_marts = {
        request["mart"]: PUBLIC_VIEWS[request["mart"]]
        for request in ORDERED_REQUESTS.values()
    }
    build = replay_build(
        spark, source_dir, history, *requested_marts.values(), *_MART_DEPENDENCIES
    )
    mart_readers = {
        name: partial(rows_of, build.warehouse, mart)
        for name, mart in requested_marts.items()
    }

    def run_named_request(name: str) -> DataFrame:
        result = execute_request(mart_readers, ORDERED_REQUESTS[name])
        return result.numbered.selectExpr(
            f"'{name}' AS request_name",
            "row_position",
            f"{result.total_count}L AS total_count",
            "* EXCEPT (row_position)",
        )

    return union_all(map_concurrently(spark, run_named_request, ORDERED_REQUESTS))
