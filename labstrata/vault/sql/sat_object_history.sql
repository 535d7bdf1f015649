-- File events that did not arrive late.
SELECT
    sha256(concat(bucket, object_key)) AS s3object_hk,
    if(event_time > load_1, load_2, load_1) AS load_datetime,
    'file_manager_s3_object' AS record_source,
    sha256(to_json(
        [UNPACK(COLUMNS(e.* EXCLUDE (bucket, object_key, landed_at))::TEXT)]
    )::TEXT) AS hash_diff,
    e.* EXCLUDE (bucket, object_key, landed_at)
FROM object_events e JOIN loads ON event_time > load_1 OR landed_at <= load_1
