-- Every file event with the period for which it describes its version.
SELECT
    *,
    is_current_state AS version_active,
    event_time AS effective_from,
    lead(event_time, 1, TIMESTAMP '9999-12-31') OVER version AS effective_to,
    (lead(s3_object_id) OVER version IS NULL)::SMALLINT AS is_current,
    (event_type = 'Deleted')::SMALLINT AS is_deleted
FROM object_events
WINDOW version AS (
    PARTITION BY bucket, object_key, version_id ORDER BY event_time, sequencer, s3_object_id
)
