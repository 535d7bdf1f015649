-- Every workflow run with each of its libraries.
SELECT
    portal_run_id, library_id, workflow_name, workflow_version,
    upper(run_status) AS workflow_status,
    run_start AS workflow_start,
    run_end AS workflow_end,
    (epoch_us(run_end) - epoch_us(run_start)) / 1e6 AS workflow_duration,
    summary_comment AS workflow_comment
FROM sat_workflow_summary LEFT JOIN link_library_workflow_run USING (portal_run_id)
