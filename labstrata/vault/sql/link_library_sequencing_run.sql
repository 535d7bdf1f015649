-- Each pair of a library and a sequencing run, with the first load that saw it.
SELECT
    library_id,
    sequencing_run_id,
    sha256(sha256(sequencing_run_id) || sha256(library_id)) AS library_sequencing_run_hk,
    sha256(library_id) AS library_hk,
    sha256(sequencing_run_id) AS sequencing_run_hk,
    min(if(exported_at <= load_1, load_1, load_2)) AS load_datetime,
    'lab' AS record_source
FROM (
    SELECT library_id, illumina_id AS sequencing_run_id, exported_at FROM counted_lims
    UNION ALL
    SELECT unnest(libraries).library_id, instrument_run_id, landed_at FROM sequencing_runs
) JOIN loads ON true
WHERE library_id <> '' AND sequencing_run_id <> ''
GROUP BY library_id, sequencing_run_id
