-- Rows whose time is null, or at or before the last 13:40 load that preceded their arrival.
WITH timed (table_name, source_time, landed_at) AS (
    SELECT 'object_events', event_time, landed_at FROM object_events
    UNION ALL
    SELECT 'workflow_states', state_time, landed_at FROM workflow_states
)
SELECT
    table_name,
    source_time::DATE AS source_date,
    count(*) AS row_count,
    count(*) FILTER (source_time IS NULL OR source_time <= time_bucket(
        INTERVAL 1 DAY, landed_at - INTERVAL 1 MICROSECOND, TIMESTAMP '2000-01-01 13:40:00'
    )) AS missed_rows,
    max(epoch_us(landed_at) - epoch_us(source_time)) / 1e6 AS longest_delay_seconds
FROM timed
GROUP BY ALL
