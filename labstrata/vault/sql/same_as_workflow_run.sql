-- Each listed pair of a workflow run and its alias.
SELECT DISTINCT
    left_id AS base_portal_run_id,
    right_id AS alias_portal_run_id,
    sha256(sha256(left_id) || sha256(right_id)) AS sal_workflow_run_hk,
    sha256(left_id) AS base_workflow_run_hk,
    sha256(right_id) AS alias_workflow_run_hk,
    TIMESTAMP '2026-04-02' AS load_datetime,
    'mdm__workflow_run' AS record_source
FROM curated_pairs
WHERE list_name = 'run_alias' AND left_id IS NOT NULL AND right_id IS NOT NULL
