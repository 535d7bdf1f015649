-- Output folders and file counts per run and bucket.
WITH counted AS (
    SELECT bucket, object_key
    FROM live_versions
    WHERE regexp_matches(object_key, '(^v1|^byob-icav2/.*/(analysis|primary))/.*\d{8}\w{8}/', 'is')
        AND NOT regexp_matches(object_key, '^byob-icav2/.*/logs|iap_xaccount_test.tmp', 'is')
    UNION ALL
    SELECT DISTINCT bucket, object_key
    FROM portal_objects ANTI JOIN live_versions USING (bucket)
    WHERE exported_at = (SELECT max(exported_at) FROM portal_objects)
)
SELECT
    portal_run_id,
    bucket,
    nullif(regexp_extract(prefix, '(?s)byob-icav2/(.+?)/', 1), '') AS cohort_id,
    prefix,
    key_count
FROM (
    SELECT
        portal_run_id,
        bucket,
        min(nullif(regexp_extract(object_key, '(?s)^.*\d{8}\w{8}/'), '')) AS prefix,
        count(*) AS key_count
    FROM counted JOIN object_paths USING (bucket, object_key)
    GROUP BY ALL
)
