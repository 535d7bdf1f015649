-- The true numbers of objects that the sketches estimate.
SELECT
    bucket,
    coalesce(month, 'all') AS period,
    count(*) AS event_count,
    count(DISTINCT object_key) AS active_objects
FROM (SELECT *, strftime(event_time, '%Y-%m') AS month FROM object_events)
WHERE event_time IS NOT NULL
GROUP BY bucket, ROLLUP (month)
