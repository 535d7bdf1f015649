-- Comments on both kinds of run that did not arrive late.
WITH notes (record_source, run_id, landed_at, e) AS (
    SELECT 'workflow_manager_comment', portal_run_id, landed_at, unnest(comments)
    FROM workflow_runs
    UNION ALL
    SELECT 'sequence_run_manager_comment', instrument_run_id, landed_at, unnest(comments)
    FROM sequencing_runs
)
SELECT
    sha256(run_id) AS run_hk,
    if(e.created_at > load_1, load_2, load_1) AS load_datetime,
    record_source,
    sha256(to_json(
        [e.comment_id]
        || if(record_source LIKE 'workflow%', [e.comment_text], [])
        || [e.created_at::TEXT, e.created_by, e.updated_at::TEXT, e.is_deleted::TEXT]
    )::TEXT) AS hash_diff,
    e.*
FROM notes JOIN loads ON e.created_at > load_1 OR landed_at <= load_1
WHERE run_id IS NOT NULL AND e IS NOT NULL
