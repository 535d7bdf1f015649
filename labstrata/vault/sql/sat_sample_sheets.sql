-- Sample sheets that did not arrive late.
SELECT
    sha256(instrument_run_id) AS sequencing_run_hk,
    if(e.association_timestamp > load_1, load_2, load_1) AS load_datetime,
    'sequence_run_manager_samplesheet' AS record_source,
    sha256(to_json([
        e.sheet_id, e.sheet_name, e.association_status, e.association_timestamp::TEXT
    ])::TEXT) AS hash_diff,
    e.*
FROM (SELECT instrument_run_id, landed_at, unnest(sample_sheets) AS e FROM sequencing_runs)
JOIN loads ON e.association_timestamp > load_1 OR landed_at <= load_1
WHERE instrument_run_id IS NOT NULL AND e IS NOT NULL
