-- The rows of the three standing requests, each numbered in its own order.
SELECT
    'newest_clinical' AS request_name,
    row_number() OVER (
        ORDER BY sequencing_run_date DESC NULLS FIRST, library_id, sequencing_run_id
    ) AS row_position,
    count(*) OVER () AS total_count,
    library_id, sequencing_run_id
FROM mart_lims
WHERE workflow = 'clinical'
UNION ALL BY NAME
SELECT
    'largest_reads' AS request_name,
    row_number() OVER (
        ORDER BY size_bytes DESC NULLS FIRST, bucket, object_key, version_id
    ) AS row_position,
    count(*) OVER () AS total_count,
    library_id, bucket, object_key, size_bytes
FROM mart_fastq
UNION ALL BY NAME
SELECT
    'unsuccessful_runs' AS request_name,
    row_number() OVER (
        ORDER BY workflow_name, workflow_end DESC NULLS FIRST, portal_run_id, library_id
    ) AS row_position,
    count(*) OVER () AS total_count,
    library_id, portal_run_id, workflow_status
FROM mart_workflow
WHERE workflow_status <> 'SUCCEEDED'
