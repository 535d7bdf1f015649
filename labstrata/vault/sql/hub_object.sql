-- Each object name with the first and last load that took it.
WITH taken (bucket, object_key, taken_at) AS (
    SELECT bucket, object_key, load_1 FROM object_events JOIN loads ON landed_at <= load_1
    UNION ALL
    SELECT bucket, object_key, load_1 FROM portal_objects JOIN loads ON exported_at <= load_1
    UNION ALL
    SELECT bucket, object_key, load_2 FROM object_events JOIN loads ON event_time > load_1
    UNION ALL
    SELECT bucket, object_key, load_2 FROM portal_objects JOIN loads ON last_modified_date > load_1
)
SELECT
    sha256(concat(bucket, object_key)) AS s3object_hk,
    bucket,
    object_key,
    min(taken_at) AS load_datetime,
    's3' AS record_source,
    max(taken_at) AS last_seen_datetime
FROM taken
GROUP BY bucket, object_key
