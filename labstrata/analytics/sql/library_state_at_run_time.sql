-- Each run's libraries with their last change by the time of linking.
WITH taken AS (
    SELECT run_record_id, e.library_id, portal_run_id, min(e.association_date) AS linked_at
    FROM (SELECT *, unnest(libraries) AS e FROM workflow_runs)
    WHERE e.library_id IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT
        *,
        sample_record_id IS DISTINCT FROM first_value(sample_record_id) OVER (
            PARTITION BY library_id ORDER BY cdc_timestamp DESC, history_id DESC
        ) AS sample_changed
    FROM library_changes
)
SELECT taken.*, history_id, phenotype, quality, sample_record_id, sample_changed
FROM taken
LEFT JOIN changes ON changes.library_id = taken.library_id AND cdc_timestamp <= linked_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY run_record_id, taken.library_id ORDER BY cdc_timestamp DESC, history_id DESC
)
