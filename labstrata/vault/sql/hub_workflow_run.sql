-- Each workflow run id with the first and last load that took it.
WITH taken AS (
    SELECT portal_run_id, load_1 AS taken_at FROM workflow_runs JOIN loads ON landed_at <= load_1
    UNION ALL
    SELECT portal_run_id, load_2
    FROM workflow_runs JOIN loads ON origin = 'portal' AND started_at > load_1
    UNION ALL
    SELECT portal_run_id, load_2
    FROM workflow_runs
    JOIN workflow_states USING (run_record_id)
    JOIN loads ON origin = 'manager' AND state_time > load_1
    UNION ALL
    SELECT id, unnest([load_1, load_2])
    FROM (SELECT list_name, unnest([left_id, right_id]) AS id FROM curated_pairs)
    JOIN loads ON list_name = 'run_alias' AND id IS NOT NULL
)
SELECT
    sha256(portal_run_id) AS workflow_run_hk,
    portal_run_id,
    min(taken_at) AS load_datetime,
    'portal_workflow_manager' AS record_source,
    max(taken_at) AS last_seen_datetime
FROM taken
GROUP BY portal_run_id
