-- Null and repeated keys per source table.
WITH keys (table_name, key) AS (
    SELECT 'object_events', [s3_object_id] FROM object_events
    UNION ALL SELECT 'portal_objects', [bucket, object_key, exported_at::TEXT] FROM portal_objects
    UNION ALL SELECT 'usage_report', [usage_id, billing_date] FROM usage_report
    UNION ALL SELECT 'workflow_runs', [portal_run_id] FROM workflow_runs
    UNION ALL SELECT 'sequencing_runs', [instrument_run_id] FROM sequencing_runs
    UNION ALL SELECT 'library_changes', [history_id::TEXT] FROM library_changes
    UNION ALL SELECT 'tracking_sheet', [library_id, exported_at::TEXT] FROM tracking_sheet
),
counted AS (
    SELECT table_name, list_count(key) = len(key) AS whole, count(*) AS n
    FROM keys
    GROUP BY table_name, key
)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS null_key_rows,
    count(*) FILTER (whole AND n > 1) AS repeated_keys,
    coalesce(sum(n - 1) FILTER (whole), 0)::BIGINT AS surplus_rows,
    coalesce(max(n) FILTER (whole), 0) AS most_rows,
    null_key_rows = 0 AND repeated_keys = 0 AS passed
FROM unnest([
    'object_events', 'portal_objects', 'usage_report', 'workflow_runs', 'sequencing_runs',
    'library_changes', 'tracking_sheet'
]) audited (table_name)
LEFT JOIN counted USING (table_name)
GROUP BY table_name
