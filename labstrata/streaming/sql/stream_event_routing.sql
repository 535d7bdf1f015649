-- The outcome and number of deliveries of every event.
SELECT event_id, detail_type, event_source, event_time, outcome, count(*) AS deliveries
FROM judged_events
GROUP BY ALL
