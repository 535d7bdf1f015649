"""Read and summarize the event bus archive, a nested directory tree of JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, count_if, expr

from labstrata.functions.json_fields import allow_duplicate_keys, object_size

DOCUMENT_DDL = """event_id string, detail_type string, event_source string,
    event_time timestamp_ntz, account_id string, cloud_region string, detail variant"""
JSON_FILE_GLOB = "*.{json,jsonl,ndjson}{,.gz,.bz2}"


def read_archive(
    spark: SparkSession, root: str, one_per_file: bool = False
) -> DataFrame:
    """Recursively read the JSON files under ``root``, parsing the nested ``detail`` as a variant.

    Files are read as JSON Lines, or as multiline JSON if ``one_per_file`` is set. Non-JSON files
    are skipped. A malformed document fails the read instead of being counted as an event.
    """
    allow_duplicate_keys(spark)
    reader = spark.read.schema(DOCUMENT_DDL).options(
        pathGlobFilter=JSON_FILE_GLOB, mode="FAILFAST"
    )
    return reader.json(root, multiLine=one_per_file, recursiveFileLookup=True)


def summarize_archive(documents_df: DataFrame) -> DataFrame:
    """Count documents, distinct events and non-object details by type, source and date."""
    with_date_df = documents_df.withColumn(
        "event_date", expr("CAST(event_time AS date)")
    )
    return with_date_df.groupBy("detail_type", "event_source", "event_date").agg(
        expr("count(*) AS documents"),
        count_distinct("event_id").alias("distinct_events"),
        count_if(object_size("detail", "$") < 0).alias("unreadable_details"),
    )
