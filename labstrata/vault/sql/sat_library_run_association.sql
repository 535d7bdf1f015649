-- Library associations that did not arrive late.
SELECT
    sha256(sha256(instrument_run_id) || sha256(e.library_id)) AS library_sequencing_run_hk,
    if(e.association_date > load_1, load_2, load_1) AS load_datetime,
    'sequence_run_manager_libraryassociation' AS record_source,
    sha256(to_json([e.association_id, e.association_date::TEXT, e.status])::TEXT) AS hash_diff,
    e.association_id, e.association_date, e.status
FROM (SELECT instrument_run_id, landed_at, unnest(libraries) AS e FROM sequencing_runs)
JOIN loads ON e.association_date > load_1 OR landed_at <= load_1
WHERE instrument_run_id IS NOT NULL AND e.library_id IS NOT NULL
