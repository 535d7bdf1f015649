-- Each pair of a library and an id of the seven kinds.
SELECT
    *,
    sha256(sha256(entity_id) || sha256(library_id)) AS link_hk,
    sha256(library_id) AS library_hk,
    sha256(entity_id) AS entity_hk,
    TIMESTAMP '2026-04-02' AS load_datetime,
    'lab' AS record_source
FROM (
    SELECT entity, library_id, entity_id FROM sheet_entities WHERE library_id <> ''
    UNION
    SELECT entity, library_id, if(entity LIKE 'external%', trim(entity_id, ' '), entity_id)
    FROM service_entities
)
