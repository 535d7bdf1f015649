-- What the key of every object says.
SELECT
    *,
    nullif(regexp_extract(object_key, '/(\d{8}[a-zA-Z0-9]{8})/', 1), '') AS portal_run_id,
    nullif(regexp_extract(
        object_key, '/((?:\d{6}|\d{8})_(?:A|LH)\d{5}_\d{4}_[A-Z0-9]{10})/', 1
    ), '') AS sequencing_run_id,
    nullif(regexp_extract(object_key, '(?s)byob-icav2/(.+?)/', 1), '') AS cohort_id,
    regexp_extract_all(object_key, 'L\d{7}|L(?:PRJ|CCR|MDX|TGX)\d{6}|Undetermined') AS library_ids,
    regexp_replace(object_key, '(?s)^.+[/\\]', '') AS filename,
    coalesce(string_split(filename, '.')[-1], '') AS ext1,
    coalesce(string_split(filename, '.')[-2], '') AS ext2,
    coalesce(string_split(filename, '.')[-3], '') AS ext3
FROM (
    SELECT bucket, object_key FROM object_events UNION SELECT bucket, object_key FROM portal_objects
)
