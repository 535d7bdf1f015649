-- Landed library linking events, without their time of insertion.
SELECT
    event_id,
    event_time,
    coalesce(text['sequenceRecordId'], '') AS record_id,
    coalesce(text['instrumentRunId'], '') AS instrument_run_id,
    coalesce(text['sequenceRunId'], '') AS sequence_run_id,
    coalesce(text['timeStamp'], '') AS link_timestamp,
    coalesce((doc -> '$.linkedLibrary')::TEXT, '{}') AS libraries,
    record_source
FROM accepted_events
WHERE detail_type = 'SequenceRunLibraryLinkingChange'
