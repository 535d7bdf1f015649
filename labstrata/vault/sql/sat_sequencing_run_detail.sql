-- Finished runs that did not arrive late.
SELECT
    sha256(instrument_run_id) AS sequencing_run_hk,
    instrument_run_id AS sequencing_run_id,
    if(end_time > load_1, load_2, load_1) AS load_datetime,
    'sequence_run_manager_sequence' AS record_source,
    sha256(to_json([
        sequence_id, status, start_time::TEXT, end_time::TEXT, reagent_barcode, flowcell_barcode,
        ica_project_id, sequence_run_id, experiment_name
    ])::TEXT) AS hash_diff,
    sequence_id, status, start_time, end_time, reagent_barcode, flowcell_barcode, ica_project_id,
    sequence_run_id, experiment_name
FROM sequencing_runs JOIN loads ON end_time > load_1 OR landed_at <= load_1
WHERE end_time IS NOT NULL AND instrument_run_id IS NOT NULL
