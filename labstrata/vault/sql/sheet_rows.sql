-- The id cells of both sheets, with when each row was exported and from when it counts.
SELECT
    load_datetime AS exported_at,
    load_datetime AS effective_from,
    'Library_Tracking_MetaData' AS record_source,
    library_id, sample_id, external_sample_id, subject_id, external_subject_id, project_name,
    project_owner, experiment_id
FROM dated_tracking
UNION ALL
SELECT
    exported_at, run_date + INTERVAL 11 HOUR, 'Google_LIMS',
    library_id, sample_id, external_sample_id, subject_id, external_subject_id, project_name,
    project_owner, NULL
FROM counted_lims
