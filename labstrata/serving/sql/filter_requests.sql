-- The live versions that pass each standing request.
SELECT
    request_name, s3_object_id, bucket, object_key, version_id, size_bytes, storage_class,
    last_modified_date
FROM (
    SELECT
        *,
        size_bytes >= 10000000000 AND storage_class = 'Standard' AS large_hot,
        ingest_id IS NULL
            AND (size_bytes < 1000000 OR last_modified_date <= TIMESTAMP '2024-12-31') AS untraced,
        NOT archive_status = 'DeepArchiveAccess' AS not_archived,
        last_modified_date > TIMESTAMP '2025-07-01'
            AND storage_class <> 'Standard' AND e_tag IS NOT NULL AS recent_moved
    FROM live_versions
)
UNPIVOT (passes FOR request_name IN (large_hot, untraced, not_archived, recent_moved))
WHERE passes
