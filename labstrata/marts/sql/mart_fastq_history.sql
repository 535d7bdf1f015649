-- Every event of a raw read file under each library in its path.
SELECT
    s3_object_id, unnest(list_distinct(library_ids)) AS library_id, bucket, object_key, version_id,
    version_active, effective_from, effective_to, is_current, is_deleted, reason, storage_class,
    portal_run_id, cohort_id, sequencing_run_id, filename, ext1, ext2, ext3, size_bytes, e_tag,
    last_modified_date, attributes, ingest_id
FROM ordered_events JOIN object_paths USING (bucket, object_key)
WHERE ext2 = 'fastq'
