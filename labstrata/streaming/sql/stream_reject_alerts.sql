-- Rejected deliveries per type and minute.
SELECT
    detail_type,
    date_trunc('minute', event_time) AS window_start,
    date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
    count(*) AS rejected
FROM judged_events
WHERE outcome = 'rejected'
GROUP BY ALL
