-- The rows under each published name, and how many of them fill each of its columns.
WITH shared AS (
    SELECT s3_object_id, bucket, object_key, size_bytes, storage_class, attributes
    FROM object_events
),
counted AS (
    SELECT 'lims' AS name, count(*) AS size, count(COLUMNS(*)) FROM mart_lims
    UNION ALL BY NAME
    SELECT 'fastq' AS name, count(*) AS size, count(COLUMNS(*)) FROM mart_fastq
    UNION ALL BY NAME
    SELECT 'fastq_history' AS name, count(*) AS size, count(COLUMNS(*)) FROM mart_fastq_history
    UNION ALL BY NAME
    SELECT 'bam' AS name, count(*) AS size, count(COLUMNS(*)) FROM mart_bam
    UNION ALL BY NAME
    SELECT 'workflow' AS name, count(*) AS size, count(COLUMNS(*)) FROM mart_workflow
    UNION ALL BY NAME
    SELECT 'accreditation' AS name, count(*) AS size, count(COLUMNS(*)) FROM mart_accreditation
    UNION ALL BY NAME
    SELECT 'allow_list' AS name, count(*) AS size, count(COLUMNS(*))
    FROM (SELECT s3_object_id, bucket, size_bytes FROM shared)
    UNION ALL BY NAME
    SELECT 'deny_list' AS name, count(*) AS size, count(COLUMNS(* EXCLUDE (object_key, attributes)))
    FROM shared
    UNION ALL BY NAME
    SELECT 'row_filter' AS name, count(*) AS size, count(COLUMNS(*))
    FROM shared
    WHERE storage_class <> 'DeepArchive'
)
SELECT name AS published_name, column_name, size AS row_count, filled_count
FROM counted UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (name, size))))
