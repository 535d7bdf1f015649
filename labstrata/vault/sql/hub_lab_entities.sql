-- Each id of the seven kinds with the first load that saw it.
WITH seen AS (
    SELECT entity, entity_id, exported_at FROM sheet_entities
    UNION ALL
    SELECT
        CASE model
            WHEN 'sample' THEN 'sample_id'
            WHEN 'individual' THEN 'subject_id'
            WHEN 'subject' THEN 'external_subject_id'
            WHEN 'project' THEN 'project_name'
            WHEN 'contact' THEN 'project_owner'
        END,
        business_id,
        NULL
    FROM metadata_records
    UNION ALL
    SELECT 'external_sample_id', external_sample_id, NULL
    FROM metadata_records
    WHERE model = 'sample'
)
SELECT
    entity,
    entity_id,
    sha256(entity_id) AS entity_hk,
    min(if(exported_at <= load_1, load_1, load_2)) AS load_datetime,
    'lab' AS record_source,
    load_datetime AS last_seen_datetime
FROM seen JOIN loads ON true
WHERE entity IS NOT NULL AND entity_id <> ''
GROUP BY entity, entity_id
