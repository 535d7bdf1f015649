-- The live object versions.
SELECT bucket, object_key, version_id, s3_object_id, event_time, size_bytes, storage_class
FROM live_versions
