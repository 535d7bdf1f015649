-- What each standing share shows.
SELECT
    'row_filter' AS share_name,
    s3_object_id, bucket, object_key, size_bytes, storage_class, attributes
FROM object_events
WHERE storage_class <> 'DeepArchive'
UNION ALL
SELECT 'allow_list', s3_object_id, bucket, NULL, size_bytes, NULL, NULL FROM object_events
UNION ALL
SELECT 'deny_list', s3_object_id, bucket, NULL, size_bytes, storage_class, NULL FROM object_events
