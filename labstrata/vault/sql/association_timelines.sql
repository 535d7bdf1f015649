-- The timeline of each kind of id of each library, from all dated mentions.
SELECT
    *,
    lead(effective_from, 1, TIMESTAMP '9999-12-31') OVER mentions AS effective_to,
    (lead(entity_id) OVER mentions IS NULL)::SMALLINT AS is_current,
    sha256(sha256(entity_id) || sha256(library_id)) AS link_hk
FROM (
    SELECT entity, library_id, entity_id, effective_from, record_source
    FROM sheet_entities
    WHERE library_id <> ''
    UNION
    SELECT entity, library_id, entity_id, cdc_timestamp, 'metadata_manager_historicallibrary'
    FROM service_entities
    WHERE NOT (entity LIKE 'external%' AND regexp_matches(entity_id, '^ | $'))
)
WINDOW mentions AS (
    PARTITION BY entity, library_id ORDER BY effective_from, record_source, entity_id
)
