-- Values without a parent, per check.
WITH missing (check_name, missing_value) AS (
    SELECT 'state_run', run_record_id
    FROM workflow_states ANTI JOIN workflow_runs USING (run_record_id)
    UNION ALL
    SELECT 'library_sample', sample_record_id
    FROM library_changes ANTI JOIN metadata_records m ON m.record_id = sample_record_id
    UNION ALL
    SELECT 'workflow_library', library_id
    FROM (SELECT unnest(libraries).library_id AS library_id FROM workflow_runs)
    ANTI JOIN library_changes USING (library_id)
    UNION ALL
    SELECT 'sequencing_library', library_id
    FROM (SELECT unnest(libraries).library_id AS library_id FROM sequencing_runs)
    ANTI JOIN library_changes USING (library_id)
    UNION ALL
    SELECT 'trimmed_external_sample', trimmed
    FROM (SELECT trim(external_sample_id, ' ') AS trimmed FROM metadata_records)
    ANTI JOIN metadata_records ON trimmed = external_sample_id
)
SELECT *, count(*) AS child_rows FROM missing WHERE missing_value IS NOT NULL GROUP BY ALL
