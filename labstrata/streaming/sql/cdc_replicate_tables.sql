-- The greatest change of each key in the three replicated tables.
SELECT
    'portal_objects' AS table_name, bucket AS key_1, object_key AS key_2, exported_at AS changed_at,
    id::VARCHAR AS change_id, e_tag, size_bytes
FROM portal_objects
QUALIFY 1 = row_number() OVER (
    PARTITION BY bucket, object_key
    ORDER BY exported_at DESC, id DESC, last_modified_date DESC, e_tag DESC, size_bytes DESC
)
UNION ALL BY NAME
SELECT
    'workflow_states' AS table_name, run_record_id AS key_1, state_time AS changed_at,
    state_id AS change_id, status, payload.payload_data
FROM workflow_states
QUALIFY 1 = row_number() OVER (PARTITION BY run_record_id ORDER BY state_time DESC, state_id DESC)
UNION ALL BY NAME
SELECT
    'sequencing_runs' AS table_name, instrument_run_id AS key_1, landed_at AS changed_at,
    sequence_id AS change_id, status, len(libraries)::INTEGER AS library_count
FROM sequencing_runs
WHERE instrument_run_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY instrument_run_id ORDER BY landed_at DESC, sequence_id DESC
)
