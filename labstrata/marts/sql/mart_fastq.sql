-- The live raw read files.
SELECT
    bucket, object_key, version_id, sequencing_run_id,
    try_cast(
        if(length(day) = 8, day[:4], if(day < '70', '20', '19') || day[:2])
        || '-' || day[-4:-3] || '-' || day[-2:] AS DATE
    ) AS sequencing_run_date,
    portal_run_id, cohort_id, library_ids[1] AS library_id, filename, ext1 AS format, size_bytes,
    storage_class, e_tag, last_modified_date
FROM live_versions
JOIN (SELECT *, split_part(sequencing_run_id, '_', 1) AS day FROM object_paths)
    USING (bucket, object_key)
WHERE ext2 = 'fastq' AND ext1 IN ('gz', 'ora')
