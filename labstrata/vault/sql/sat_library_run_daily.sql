-- The run details of the greatest log row of each library and day.
SELECT
    library_id, run_date, illumina_id AS sequencing_run_id,
    sha256(sha256(illumina_id) || sha256(library_id)) AS library_sequencing_run_hk,
    load_datetime, record_source,
    sha256(concat(
        run_date, run, override_cycles, secondary_analysis, number_fastqs, fastq, results, notes,
        trello
    )) AS hash_diff,
    run, override_cycles, secondary_analysis, number_fastqs, fastq, results, notes, trello
FROM stage_lims_rows
WHERE library_id IS NOT NULL AND illumina_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY library_id, run_date) = row_number() OVER (
    PARTITION BY library_id, run_date
    ORDER BY illumina_id, run, override_cycles, secondary_analysis, number_fastqs, fastq, results,
        notes, trello
)
