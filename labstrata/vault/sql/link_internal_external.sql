-- Each pair of an internal and an external subject or sample id.
WITH pairs AS (
    SELECT DISTINCT entity, internal_id, trim(external_id, ' ') AS external_id
    FROM (
        SELECT 'subject', subject_id, external_subject_id FROM sheet_rows
        UNION ALL
        SELECT 'sample', sample_id, external_sample_id FROM sheet_rows
        UNION ALL
        SELECT model, linked_id, own_id FROM linked_records WHERE model = 'subject'
        UNION ALL
        SELECT model, business_id, external_sample_id FROM metadata_records WHERE model = 'sample'
    ) seen (entity, internal_id, external_id)
    WHERE internal_id <> '' AND seen.external_id <> ''
)
SELECT
    *,
    sha256(sha256(external_id) || sha256(internal_id)) AS link_hk,
    sha256(internal_id) AS internal_hk,
    sha256(external_id) AS external_hk,
    TIMESTAMP '2026-04-02' AS load_datetime,
    'lab' AS record_source
FROM pairs
