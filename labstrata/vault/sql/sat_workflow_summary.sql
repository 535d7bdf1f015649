-- One summary per run: from the manager, else the portal, else an alias's base run.
WITH last_states AS (
    SELECT *, min(state_time) OVER (PARTITION BY run_record_id) AS first_time
    FROM workflow_states
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_record_id ORDER BY state_time DESC, state_id DESC
    )
),
last_comments AS (
    SELECT run_record_id, c.comment_text
    FROM (SELECT run_record_id, unnest(comments) AS c FROM workflow_runs)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_record_id
        ORDER BY c.created_at DESC, c.comment_id DESC, c.comment_text DESC
    )
),
managed AS (
    SELECT
        run_record_id, portal_run_id, workflow_name, workflow_version, code_version,
        validation_state, status AS run_status, first_time AS run_start, state_time AS run_end,
        coalesce(state_comment, comment_text) AS summary_comment
    FROM managed_runs
    LEFT JOIN last_states USING (run_record_id)
    LEFT JOIN last_comments USING (run_record_id)
),
candidates AS (
    SELECT 1 AS kind, 'workflow_manager' AS record_source, * FROM managed
    UNION ALL
    SELECT
        2, 'data_portal_workflow', run_record_id, portal_run_id, workflow_name, workflow_version,
        code_version, validation_state, string_split(end_status, ';;')[1], started_at, ended_at,
        nullif(string_split(end_status, ';;')[2], '')
    FROM workflow_runs
    WHERE origin = 'portal'
    UNION ALL
    SELECT 3, 'mdm__workflow_run', managed.* REPLACE (right_id AS portal_run_id)
    FROM managed JOIN curated_pairs ON left_id = portal_run_id
    WHERE list_name = 'run_alias' AND right_id IS NOT NULL
)
SELECT
    portal_run_id,
    sha256(portal_run_id) AS workflow_run_hk,
    * EXCLUDE (kind, run_record_id, portal_run_id)
FROM candidates
QUALIFY 1 = row_number() OVER (PARTITION BY portal_run_id ORDER BY kind, run_record_id DESC)
