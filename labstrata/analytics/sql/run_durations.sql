-- Every named run that succeeded, with the seconds until its first success.
SELECT
    run_record_id,
    workflow_name,
    workflow_version,
    min(state_time) FILTER (upper(status) = 'SUCCEEDED') AS succeeded_at,
    (epoch_us(succeeded_at) - epoch_us(min(state_time))) / 1e6 AS actual_seconds
FROM workflow_runs JOIN workflow_states USING (run_record_id)
WHERE workflow_name IS NOT NULL
GROUP BY run_record_id, workflow_name, workflow_version
HAVING succeeded_at IS NOT NULL
