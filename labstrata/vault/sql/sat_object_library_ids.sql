-- Each library in every object's path.
SELECT
    bucket, object_key, library_id, sha256(concat(bucket, object_key)) AS s3object_hk,
    TIMESTAMP '2026-04-02' AS load_datetime,
    's3' AS record_source,
    sha256(concat(s3object_hk, library_id)) AS hash_diff,
    filename, ext1, ext2, ext3
FROM (SELECT *, unnest(list_distinct(library_ids)) AS library_id FROM object_paths)
