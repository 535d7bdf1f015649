-- The ids that each library change points at.
SELECT * FROM (
    SELECT library_id, cdc_timestamp, 'sample_id' AS entity, business_id AS entity_id
    FROM library_changes JOIN metadata_records m ON m.record_id = sample_record_id
    UNION ALL
    SELECT library_id, cdc_timestamp, 'external_sample_id', external_sample_id
    FROM library_changes JOIN metadata_records m ON m.record_id = sample_record_id
    UNION ALL
    SELECT library_id, cdc_timestamp, 'external_subject_id', business_id
    FROM library_changes JOIN metadata_records m ON m.record_id = subject_record_id
    UNION ALL
    SELECT library_id, cdc_timestamp, 'project_name', business_id
    FROM (SELECT *, unnest(project_record_ids) AS project FROM library_changes)
    JOIN metadata_records m ON m.record_id = project
)
WHERE library_id <> '' AND entity_id <> ''
