-- Listed objects modified since the last listing that added any, flagged if a later one lacks them.
WITH RECURSIVE exports AS (
    SELECT
        exported_at,
        max(last_modified_date) AS newest,
        row_number() OVER (ORDER BY exported_at) AS n
    FROM portal_objects
    GROUP BY exported_at
),
marks (n, mark) AS (
    SELECT 1::BIGINT, TIMESTAMP '-infinity'
    UNION ALL
    SELECT n + 1, if(newest > mark, exported_at, mark) FROM marks JOIN exports USING (n)
),
absences AS (
    SELECT id, max(exported_at) AS last_absence
    FROM (
        SELECT id, exports.exported_at FROM portal_objects, exports
        EXCEPT
        SELECT id, exported_at FROM portal_objects
    )
    GROUP BY id
)
SELECT DISTINCT
    sha256(concat(bucket, object_key)) AS s3object_hk,
    exported_at AS load_datetime,
    'data_portal_s3object' AS record_source,
    sha256(to_json([
        id::TEXT, size_bytes::TEXT, e_tag, last_modified_date::TEXT
    ])::TEXT) AS hash_diff,
    id, bucket, object_key, size_bytes, e_tag, last_modified_date,
    coalesce(last_absence > exported_at, false)::SMALLINT AS is_deleted
FROM portal_objects
JOIN exports USING (exported_at)
JOIN marks USING (n)
LEFT JOIN absences USING (id)
WHERE last_modified_date > mark
