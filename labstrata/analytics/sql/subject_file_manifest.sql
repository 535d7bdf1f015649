-- Each subject's live files, through the libraries of the path or else of the workflow run.
WITH files AS (
    SELECT bucket, object_key, version_id, size_bytes, storage_class, portal_run_id
    FROM stream_live_objects JOIN sat_object_run_ids USING (bucket, object_key)
),
traced AS (
    SELECT files.*, library_id, 'path' AS found_by
    FROM files JOIN sat_object_library_ids USING (bucket, object_key)
    UNION ALL
    SELECT files.*, library_id, 'run'
    FROM files
    JOIN link_library_workflow_run USING (portal_run_id)
    ANTI JOIN (SELECT bucket, object_key FROM sat_object_library_ids) USING (bucket, object_key)
),
found AS (
    SELECT DISTINCT entity_id AS internal_subject_id, traced.* EXCLUDE library_id
    FROM traced JOIN effectivity_subject_owner USING (library_id)
    WHERE entity = 'subject_id' AND is_current = 1
)
SELECT
    found.* EXCLUDE portal_run_id,
    count(*) OVER (PARTITION BY bucket, object_key, version_id) AS subject_count,
    portal_run_id, workflow_name, workflow_version, upper(run_status) AS workflow_status
FROM found LEFT JOIN sat_workflow_summary USING (portal_run_id)
