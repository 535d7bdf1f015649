-- Staged usage lines with the run that their execution names.
WITH attributed AS (
    SELECT
        staged.*,
        execution_id,
        license IS NOT NULL AS is_license_cost,
        max(portal_run_id) OVER (PARTITION BY execution_id) AS run
    FROM stage_usage_rows staged LEFT JOIN usage_metadata_parse USING (metadata)
)
SELECT
    sha256(run) AS workflow_run_hk, run AS portal_run_id, usage_id, billing_date, execution_id,
    usage_context, usage_context_type, user_name, product, usage_type_description, quantity,
    usage_unit, price_per_unit, cost, cost_unit, category, usage_timestamp, cloud_region,
    is_license_cost
FROM attributed
WHERE run IS NOT NULL AND usage_context NOT IN ('development', 'staging')
