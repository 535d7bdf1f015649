-- Landed sequencing run states, without their time of insertion.
SELECT
    event_id,
    event_time,
    coalesce(text['id'], '') AS record_id,
    coalesce(text['status'], '') AS status,
    coalesce(text['instrumentRunId'], '') AS instrument_run_id,
    coalesce(text['startTime'], '') AS start_time,
    coalesce(text['endTime'], '') AS end_time,
    coalesce(text['sampleSheetName'], '') AS samplesheet_name,
    record_source
FROM accepted_events
WHERE detail_type = 'SequenceRunStateChange'
