-- Each usage line's cost in equal shares for the current projects of its run's libraries.
WITH receivers AS (
    SELECT
        portal_run_id, library_id, project_id, count(*) OVER (PARTITION BY portal_run_id) AS shares
    FROM link_library_workflow_run
    LEFT JOIN (SELECT * FROM effectivity_project WHERE is_current = 1) USING (library_id)
)
SELECT
    project_id,
    date_trunc('month', billing_date)::DATE AS billing_month,
    sum(cost::DOUBLE / coalesce(shares, 1)) AS total_cost,
    sum(if(is_license_cost, cost::DOUBLE, 0) / coalesce(shares, 1)) AS license_cost,
    count(DISTINCT portal_run_id) AS run_count,
    count(DISTINCT library_id) AS library_count
FROM sat_workflow_usage LEFT JOIN receivers USING (portal_run_id)
WHERE cost IS NOT NULL
GROUP BY ALL
