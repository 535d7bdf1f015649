-- Billed cost per run and billing project.
SELECT
    portal_run_id,
    if(usage_context_type = 'Project', usage_context, NULL) AS ica_project,
    workflow_name,
    workflow_version,
    upper(run_status) AS workflow_status,
    try_cast(sum(cost) AS DECIMAL(10, 2)) AS total_cost,
    try_cast(
        sum(cost) FILTER (category = 'Compute' AND NOT is_license_cost) AS DECIMAL(10, 2)
    ) AS compute_cost,
    try_cast(sum(cost) FILTER (is_license_cost) AS DECIMAL(10, 2)) AS license_cost
FROM sat_workflow_usage JOIN sat_workflow_summary USING (portal_run_id)
GROUP BY ALL
