-- The validity timeline of every object version.
SELECT
    s3_object_id, sha256(concat(bucket, object_key)) AS s3object_hk, version_id, size_bytes, e_tag,
    sha256, last_modified_date, storage_class, attributes, ingest_id, reason, version_active,
    effective_from, effective_to, is_current, is_deleted
FROM ordered_events
