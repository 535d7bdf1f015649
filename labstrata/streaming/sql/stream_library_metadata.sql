-- Landed library metadata changes, without their time of insertion.
SELECT
    event_id,
    event_time,
    coalesce(text['refId'], 'None') AS record_id,
    coalesce(text['action'], 'None') AS action,
    coalesce(text['data.libraryId'], '') AS library_id,
    coalesce(text['data.phenotype'], '') AS phenotype,
    coalesce(text['data.workflow'], '') AS workflow,
    coalesce(text['data.quality'], '') AS quality,
    coalesce(text['data.type'], '') AS library_type,
    coalesce(text['data.assay'], '') AS assay,
    coalesce(text['data.coverage'], '') AS coverage,
    coalesce(text['data.overrideCycles'], '') AS override_cycles,
    coalesce(text['data.sample'], '') AS sample_record_id,
    coalesce(text['data.subject'], '') AS subject_record_id,
    record_source || ':library' AS record_source
FROM accepted_events
WHERE detail_type = 'MetadataStateChange'
