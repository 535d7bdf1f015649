-- Each run's statuses on the bus and in the replica.
WITH sides (portal_run_id, status, event_id, state_id) AS (
    SELECT doc ->> '$.portalRunId', upper(doc ->> '$.status'), event_id, NULL
    FROM judged_events
    WHERE record_source = 'lab.workflowmanager:WorkflowRunStateChange'
        AND json_type(doc, '$.portalRunId') = 'VARCHAR'
        AND json_type(doc, '$.status') = 'VARCHAR'
    UNION ALL
    SELECT portal_run_id, upper(status), NULL, state_id
    FROM workflow_states JOIN workflow_runs USING (run_record_id)
)
SELECT
    portal_run_id,
    status,
    count(DISTINCT event_id) AS bus_count,
    count(state_id) AS replica_count,
    CASE
        WHEN replica_count = 0 THEN 'bus_only'
        WHEN bus_count = 0 THEN 'replica_only'
        WHEN bus_count = replica_count THEN 'equal'
        ELSE 'counts_differ'
    END AS verdict
FROM sides
GROUP BY portal_run_id, status
