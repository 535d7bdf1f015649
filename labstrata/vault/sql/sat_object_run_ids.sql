-- The run ids and file name in every object's path.
SELECT
    bucket, object_key, sha256(concat(bucket, object_key)) AS s3object_hk,
    TIMESTAMP '2026-04-02' AS load_datetime,
    's3' AS record_source,
    sha256(concat(s3object_hk, portal_run_id, sequencing_run_id)) AS hash_diff,
    portal_run_id, sequencing_run_id, filename, ext1, ext2, ext3
FROM object_paths
