-- Each sequencing run id with the first load that saw it.
SELECT
    sha256(sequencing_run_id) AS sequencing_run_hk,
    sequencing_run_id,
    min(if(exported_at <= load_1, load_1, load_2)) AS load_datetime,
    'lab' AS record_source,
    load_datetime AS last_seen_datetime
FROM (
    SELECT illumina_id AS sequencing_run_id, exported_at FROM counted_lims
    UNION ALL
    SELECT instrument_run_id, landed_at FROM sequencing_runs
) JOIN loads ON true
WHERE sequencing_run_id <> ''
GROUP BY sequencing_run_id
