-- Inserts and updates per date and operation.
SELECT
    cdc_timestamp::DATE AS change_date,
    op,
    count(*) AS row_count,
    count(DISTINCT record_id) AS record_count,
    min(cdc_timestamp) AS first_change,
    max(cdc_timestamp) AS last_change
FROM library_changes
WHERE op IN ('I', 'U')
GROUP BY ALL
