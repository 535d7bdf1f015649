"""Satellites for S3 objects: events, versions, legacy listings and IDs parsed from paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from labstrata.functions import identifiers as ids
from labstrata.functions.hashing import fingerprint, hash_key
from labstrata.operators.ranking import last_per_key, nulls_last_key
from labstrata.operators.rows import union_all
from labstrata.operators.snapshots import (
    filter_after_watermark,
    compute_snapshot_changes,
)
from labstrata.operators.timeline import compute_timeline_upserts
from labstrata.plans.load import Load
from labstrata.plans.model import (
    APPEND,
    INSERT_NEW,
    MERGE,
    incremental,
    make_partial_merge,
    view,
)
from labstrata.sources.schemas import string_columns_ddl
from labstrata.vault.hubs import OBJECT_BUSINESS_KEY
from labstrata.vault.shapes import OBJECT_STORE_SOURCE, get_attribute_names, satellite
from labstrata.warehouse import Layer, Table

FILE_SERVICE_SOURCE = "file_manager_s3_object"
VERSION_KEY = (*OBJECT_BUSINESS_KEY, "version_id")
EVENT_ORDER = ("event_time", "sequencer", "s3_object_id")

# An object version is live if its latest event satisfies this predicate.
IS_LIVE = "is_current_state AND event_type <> 'Deleted'"

_FILE_NAME_COLUMNS = ("filename", "ext1", "ext2", "ext3")
_VERSION_STATE_COLUMNS = tuple(
    """s3_object_id size_bytes e_tag sha256 last_modified_date storage_class attributes ingest_id
    reason version_id version_active""".split()
)

EVENT_HISTORY = satellite(
    "sat_object_history",
    "s3object_hk string",
    """s3_object_id string, event_type string, version_id string, event_time timestamp_ntz,
    size_bytes bigint, sha256 string, last_modified_date timestamp_ntz, e_tag string,
    storage_class string, sequencer string, is_delete_marker boolean,
    number_duplicate_events bigint, attributes string, deleted_date timestamp_ntz,
    deleted_sequencer string, number_reordered bigint, ingest_id string, is_current_state boolean,
    reason string, archive_status string, is_accessible boolean""",
    key=["s3_object_id"],
)
VERSION_TIMELINE = satellite(
    "sat_object_versions",
    "s3_object_id string, s3object_hk string, bucket string, object_key string",
    """version_id string, size_bytes bigint, e_tag string, sha256 string,
    last_modified_date timestamp_ntz, storage_class string, attributes string, ingest_id string,
    reason string, version_active boolean, effective_from timestamp_ntz, effective_to timestamp_ntz,
    is_current smallint, is_deleted smallint, archive_status string, sequencer string,
    landed_at timestamp_ntz""",
    key=["s3_object_id"],
)
LIVE_OBJECTS = Table(
    "live_objects",
    Layer.VAULT,
    """bucket string, object_key string, version_id string, s3_object_id string, size_bytes bigint,
    storage_class string, archive_status string, e_tag string, last_modified_date timestamp_ntz,
    ingest_id string""",
    key=VERSION_KEY,
)
LEGACY_LISTING = satellite(
    "sat_object_tombstones",
    "s3object_hk string",
    """id bigint, bucket string, object_key string, size_bytes bigint, e_tag string,
    last_modified_date timestamp_ntz, is_deleted smallint""",
    key=[*OBJECT_BUSINESS_KEY, "hash_diff", "load_datetime"],
)
RUN_IDS = satellite(
    "sat_object_run_ids",
    "bucket string, object_key string, s3object_hk string",
    f"""portal_run_id string, sequencing_run_id string, {string_columns_ddl(_FILE_NAME_COLUMNS)},
    exported_at timestamp_ntz""",
    key=OBJECT_BUSINESS_KEY,
)
LIBRARY_IDS = satellite(
    "sat_object_library_ids",
    "bucket string, object_key string, library_id string, s3object_hk string",
    string_columns_ddl(_FILE_NAME_COLUMNS),
    key=[*OBJECT_BUSINESS_KEY, "library_id"],
)


def _with_object_hash_key(objects: DataFrame) -> DataFrame:
    return objects.withColumn("s3object_hk", hash_key(*OBJECT_BUSINESS_KEY))


@incremental(EVENT_HISTORY, APPEND, ["object_events"])
def event_history(load: Load, events: DataFrame) -> DataFrame:
    """Load file service events incrementally, using a watermark on event time."""
    rows = _with_object_hash_key(load.due_once(events, "event_time", ["s3_object_id"]))
    rows = rows.withColumn(
        "hash_diff", fingerprint(*get_attribute_names(EVENT_HISTORY))
    )
    return load.stamp(rows, FILE_SERVICE_SOURCE)


@incremental(VERSION_TIMELINE, MERGE, ["object_events"])
def version_timeline(load: Load, events: DataFrame) -> DataFrame:
    """Return SCD Type 2 upserts for object versions, with each state valid until the next event.

    New events are selected by arrival time rather than event time, so late events are included.
    Hashes are derived from the other columns, so they are added last to reduce shuffle size.
    """
    hashes = {
        "s3object_hk": hash_key(*OBJECT_BUSINESS_KEY),
        "hash_diff": fingerprint(*_VERSION_STATE_COLUMNS),
    }
    new_events = (
        load.due_once(events, "landed_at", ["s3_object_id"])
        .withColumnsRenamed(
            {"event_time": "effective_from", "is_current_state": "version_active"}
        )
        .withColumn("is_deleted", expr("CAST(event_type = 'Deleted' AS smallint)"))
    )
    new_events = new_events.select(
        *(name for name in new_events.columns if name in VERSION_TIMELINE.schema.names)
    )
    existing = None if load.stored is None else load.stored.drop(*hashes)
    upserts = compute_timeline_upserts(
        existing,
        load.stamp(new_events, FILE_SERVICE_SOURCE),
        VERSION_KEY,
        EVENT_ORDER[1:],
    )
    return upserts.withColumns(hashes)


@view(LIVE_OBJECTS, ["object_events"])
def _get_live_versions(events: DataFrame) -> DataFrame:
    select_exprs = [
        *LIVE_OBJECTS.schema.names,
        "event_time",
        "sequencer",
        f"{IS_LIVE} AS is_live",
    ]
    latest_events = last_per_key(
        events.selectExpr(*select_exprs), VERSION_KEY, nulls_last_key(*EVENT_ORDER)
    )
    return latest_events.filter("is_live")


@view(LIVE_OBJECTS, [version_timeline], shortcut=_get_live_versions)
def live_objects(timeline: DataFrame) -> DataFrame:
    """Return the latest state of each active, non-deleted object version."""
    return timeline.filter("is_current = 1 AND is_deleted = 0 AND version_active")


@incremental(LEGACY_LISTING, MERGE, ["portal_objects"])
def legacy_listing(load: Load, listings: DataFrame) -> DataFrame:
    """Load legacy portal objects, soft-deleting those whose ID is missing from a later snapshot."""
    watermark = load.greatest()
    new_listings = _with_object_hash_key(
        filter_after_watermark(listings, "exported_at", watermark)
    ).withColumns(
        {
            "hash_diff": fingerprint("id", "size_bytes", "e_tag", "last_modified_date"),
            "record_source": lit("data_portal_s3object"),
        }
    )
    snapshots = new_listings.withColumnRenamed("exported_at", "load_datetime")
    return compute_snapshot_changes(
        load.stored, watermark, snapshots, "id", "last_modified_date"
    )


@incremental(
    RUN_IDS,
    make_partial_merge(*_FILE_NAME_COLUMNS),
    ["object_events", "portal_objects"],
)
def run_ids_in_paths(load: Load, events: DataFrame, listings: DataFrame) -> DataFrame:
    """Extract workflow run IDs, sequencing run IDs, file names and extensions from object paths.

    Incremental loads select new objects by arrival time, so they include late-arriving objects
    that the hub skips.
    """
    pending_sources = [
        load.past_mark(events, "landed_at").select(*OBJECT_BUSINESS_KEY),
        filter_after_watermark(listings, "exported_at", load.greatest("exported_at")),
    ]
    object_keys = (
        union_all(pending_sources)
        .groupBy(*OBJECT_BUSINESS_KEY)
        .agg(F.max("exported_at").alias("exported_at"))
    )
    return (
        load.stamp(
            _with_object_hash_key(load.unstored(object_keys, OBJECT_BUSINESS_KEY)),
            OBJECT_STORE_SOURCE,
        )
        .withColumn("filename", ids.file_name("object_key"))
        .withColumns(ids.extract_extensions("filename"))
        .withColumn("portal_run_id", ids.portal_run_id("object_key"))
        .withColumn("sequencing_run_id", ids.sequencing_run_id("object_key"))
        .withColumn(
            "hash_diff", hash_key("s3object_hk", "portal_run_id", "sequencing_run_id")
        )
    )


@incremental(LIBRARY_IDS, INSERT_NEW, [run_ids_in_paths], news_only=True)
def library_ids_in_paths(load: Load, examined: DataFrame) -> DataFrame:
    """Extract all library IDs from each object path so that files can be looked up by library."""
    library_ids = ids.extract_library_ids("object_key", ids.LIBRARY_ID_OR_UNDETERMINED)
    return (
        load.stamp(examined)
        .withColumn("library_id", explode(library_ids))
        .withColumn("hash_diff", hash_key("s3object_hk", "library_id"))
    )
