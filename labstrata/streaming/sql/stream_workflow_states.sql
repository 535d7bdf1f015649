-- Landed workflow run states, without their time of insertion.
SELECT
    event_id,
    event_time,
    coalesce(text['portalRunId'], '') AS portal_run_id,
    coalesce(text['status'], '') AS status,
    coalesce(text['timestamp'], '') AS state_timestamp,
    coalesce(text['workflowName'], '') AS workflow_name,
    coalesce(text['workflowVersion'], '') AS workflow_version,
    coalesce(text['workflowRunName'], '') AS workflow_run_name,
    coalesce((doc -> '$.linkedLibraries')::TEXT, '{}') AS libraries,
    record_source
FROM accepted_events
WHERE detail_type = 'WorkflowRunStateChange'
