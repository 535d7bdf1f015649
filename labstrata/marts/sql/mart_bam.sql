-- The live alignments and indexes under each library in their path.
SELECT
    bucket, object_key, version_id, unnest(list_distinct(library_ids)) AS library_id, portal_run_id,
    cohort_id, filename, ext1 AS format, size_bytes, storage_class, e_tag, last_modified_date
FROM live_versions JOIN object_paths USING (bucket, object_key)
WHERE ext1 IN ('bam', 'bai')
