-- Every state and every managed run, matched where possible.
SELECT
    sha256(portal_run_id) AS workflow_run_hk,
    TIMESTAMP '2026-04-02' AS load_datetime,
    'workflow_manager' AS record_source,
    sha256(to_json(
        [UNPACK(COLUMNS(* EXCLUDE (portal_run_id, payload_data))::TEXT)]
    )::TEXT) AS hash_diff,
    * EXCLUDE portal_run_id
FROM (
    SELECT
        portal_run_id, run_record_id, execution_id, run_name, run_comment, workflow_name,
        workflow_version, code_version, validation_state, execution_engine, state_id, status,
        state_time, state_comment, payload.*
    FROM managed_runs FULL JOIN workflow_states USING (run_record_id)
)
