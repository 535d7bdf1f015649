"""Inventories of FASTQ files, BAM files and workflow output locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, when

from labstrata.functions import identifiers as ids
from labstrata.operators.joins import without
from labstrata.plans.model import full_refresh, sql_view
from labstrata.session import materialize
from labstrata.vault.hubs import OBJECT_BUSINESS_KEY
from labstrata.vault.objects import VERSION_KEY, live_objects, version_timeline
from labstrata.warehouse import Layer, Table

# Object key patterns: workflow outputs, exclusions, and the output folder prefix.
OUTPUT_KEY = r"(?is)(^v1|^byob-icav2/.*/(analysis|primary))/.*\d{8}\w{8}/"
EXCLUDED_OUTPUT_KEY = r"(?is)^byob-icav2/.*/logs|iap_xaccount_test.tmp"
OUTPUT_FOLDER = r"(?s)^.*\d{8}\w{8}/"

_FILE_DDL = """filename string, format string, size_bytes bigint, storage_class string, e_tag string,
    last_modified_date timestamp_ntz"""

FASTQ = Table(
    "mart_fastq",
    Layer.MART,
    f"""bucket string, object_key string, version_id string, sequencing_run_id string,
    sequencing_run_date date, portal_run_id string, cohort_id string, library_id string, {_FILE_DDL}""",
    key=VERSION_KEY,
    looked_up_by=("library_id", "sequencing_run_id"),
)
BAM = Table(
    "mart_bam",
    Layer.MART,
    f"""bucket string, object_key string, version_id string, library_id string,
    portal_run_id string, cohort_id string, {_FILE_DDL}""",
    key=(*VERSION_KEY, "library_id"),
    looked_up_by=("library_id", "portal_run_id"),
)
FASTQ_HISTORY = Table(
    "mart_fastq_history",
    Layer.MART,
    """s3_object_id string, library_id string, bucket string, object_key string, version_id string,
    version_active boolean, effective_from timestamp_ntz, effective_to timestamp_ntz,
    is_current smallint, is_deleted smallint, reason string, storage_class string,
    portal_run_id string, cohort_id string, sequencing_run_id string, filename string, ext1 string,
    ext2 string, ext3 string, size_bytes bigint, e_tag string, last_modified_date timestamp_ntz,
    attributes string, ingest_id string""",
    key=("s3_object_id", "library_id"),
)
OUTPUT_LOCATIONS = Table(
    "mart_output_locations",
    Layer.MART,
    "portal_run_id string, bucket string, cohort_id string, prefix string, key_count bigint",
    key=("portal_run_id", "bucket"),
    nullable_key=True,
)


def _with_path_attributes(objects: DataFrame) -> DataFrame:
    """Add the file attributes parsed from the object key.

    Marts re-parse the key instead of joining the path satellites, so that building one from the
    stored timeline is a filtered scan without a shuffle.
    """
    parsed = objects.withColumns(
        {
            "filename": ids.file_name("object_key"),
            "portal_run_id": ids.portal_run_id("object_key"),
            "sequencing_run_id": ids.sequencing_run_id("object_key"),
            "cohort_id": ids.cohort_id("object_key"),
        }
    )
    return parsed.withColumns(ids.extract_extensions("filename"))


def _explode_by_library(files: DataFrame) -> DataFrame:
    library_ids = ids.extract_library_ids("object_key", ids.LIBRARY_ID_OR_UNDETERMINED)
    return files.withColumn("library_id", explode(library_ids))


@full_refresh(FASTQ, [live_objects])
def fastq_files(live: DataFrame) -> DataFrame:
    """Return live FASTQ files with their sequencing run, run date, cohort and library."""
    return (
        _with_path_attributes(live.filter("contains(object_key, 'fastq.')"))
        .filter("ext2 = 'fastq' AND ext1 IN ('gz', 'ora')")
        .withColumnRenamed("ext1", "format")
        .withColumns(
            {
                "library_id": ids.library_id(
                    "object_key", ids.LIBRARY_ID_OR_UNDETERMINED
                ),
                "sequencing_run_date": ids.sequencing_run_date("sequencing_run_id"),
            }
        )
    )


@full_refresh(BAM, [live_objects])
def bam_files(live: DataFrame) -> DataFrame:
    """Return live BAM files and their indexes, with one row per library ID in the path."""
    files = _with_path_attributes(live.filter("object_key LIKE ANY ('%bam', '%bai')"))
    files = files.filter("ext1 IN ('bam', 'bai')").withColumnRenamed("ext1", "format")
    return _explode_by_library(files)


@sql_view(FASTQ_HISTORY, [version_timeline])
def fastq_history(timeline: str) -> str:
    """Select every historical state of each FASTQ file, with its effective period."""
    library_ids_sql = (
        f"regexp_extract_all(object_key, r'{ids.LIBRARY_ID_OR_UNDETERMINED}', 0)"
    )
    return f"""
        SELECT *, explode(array_distinct({library_ids_sql})) AS library_id
        FROM (
            SELECT
                *,
                regexp_substr(object_key, r'{ids.PORTAL_RUN_FOLDER}') AS portal_run_id,
                regexp_substr(object_key, r'{ids.SEQUENCING_RUN_FOLDER}') AS sequencing_run_id,
                regexp_substr(object_key, r'{ids.COHORT_FOLDER}') AS cohort_id,
                regexp_replace(object_key, r'{ids.DIRECTORY_PREFIX}', '') AS filename,
                split_part(filename, '.', -1) AS ext1,
                split_part(filename, '.', -2) AS ext2,
                split_part(filename, '.', -3) AS ext3
            FROM {timeline}
            WHERE contains(object_key, 'fastq.'))
        WHERE ext2 = 'fastq'"""


def _aggregate_by_run(objects: DataFrame) -> DataFrame:
    """Count non-null keys and take the minimum output prefix per bucket and workflow run."""
    portal_run_id = ids.portal_run_id("object_key").alias("portal_run_id")
    return objects.groupBy("bucket", portal_run_id).agg(
        F.min(ids.extract_first_match("object_key", OUTPUT_FOLDER)).alias("prefix"),
        expr("count(object_key) AS key_count"),
    )


@full_refresh(OUTPUT_LOCATIONS, [live_objects, "portal_objects"])
def output_locations(live: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the output folder and file count per workflow run and bucket.

    Buckets with no live objects in the file service fall back to the latest legacy listing.
    """
    # Null out non-output keys instead of filtering, so the same pass finds all live buckets.
    key = live.object_key
    output_key = when(key.rlike(OUTPUT_KEY) & ~key.rlike(EXCLUDED_OUTPUT_KEY), key)
    current = materialize(
        _aggregate_by_run(live.withColumn("object_key", output_key)), "outputs"
    )

    is_latest = col("exported_at") == listings.agg(F.max("exported_at")).scalar()
    legacy = listings.filter(is_latest).select(*OBJECT_BUSINESS_KEY).distinct()
    locations = current.filter("key_count > 0").union(
        without(_aggregate_by_run(legacy), current, ["bucket"])
    )
    return locations.withColumn("cohort_id", ids.cohort_id("prefix"))
