-- Portal runs that did not arrive late.
SELECT
    sha256(portal_run_id) AS workflow_run_hk,
    if(started_at > load_1, load_2, load_1) AS load_datetime,
    'data_portal_workflow' AS record_source,
    sha256(to_json([
        run_record_id, workflow_name, run_name, execution_id, workflow_version, started_at::TEXT,
        ended_at::TEXT, end_status
    ])::TEXT) AS hash_diff,
    run_record_id, workflow_name, run_name, execution_id, workflow_version, started_at, ended_at,
    end_status,
    if(json_valid(input_json), input_json, NULL) AS input_json,
    if(json_valid(output_json), output_json, NULL) AS output_json
FROM workflow_runs JOIN loads ON started_at > load_1 OR landed_at <= load_1
WHERE origin = 'portal'
