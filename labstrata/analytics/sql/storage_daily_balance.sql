-- The versions whose last event by the end of each day did not delete them.
WITH days AS (
    SELECT bucket, event_time::DATE AS balance_date, count(*) AS event_count
    FROM object_events
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    days.*,
    count(s3_object_id) AS stored_versions,
    coalesce(sum(size_bytes), 0)::BIGINT AS stored_bytes
FROM days
LEFT JOIN ordered_events e
    ON e.bucket = days.bucket
    AND event_type <> 'Deleted'
    AND effective_from::DATE <= balance_date
    AND coalesce(effective_to::DATE, DATE '9999-12-31') > balance_date
GROUP BY ALL
