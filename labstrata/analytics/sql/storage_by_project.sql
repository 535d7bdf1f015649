-- Live versions and bytes under each project of the libraries in their path.
WITH projects AS (
    SELECT DISTINCT s3_object_id, business_id AS project_id
    FROM (
        SELECT
            s3_object_id,
            unnest(regexp_extract_all(object_key, 'L\d{7}|L(?:PRJ|CCR|MDX|TGX)\d{6}')) AS library_id
        FROM live_versions
    )
    JOIN (SELECT library_id, unnest(project_record_ids) AS record_id FROM latest_changes)
        USING (library_id)
    JOIN metadata_records USING (record_id)
    WHERE business_id IS NOT NULL
)
SELECT
    project_id, storage_class, count(*) AS versions,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM live_versions LEFT JOIN projects USING (s3_object_id)
GROUP BY ALL
