-- The descriptions of projects, contacts, subjects and individuals.
WITH tidy AS (
    SELECT
        model,
        record_id,
        trim(regexp_replace(
            COLUMNS('^(business_id|full_name|description|email|origin_label)$'), '[\r\n]', '', 'g'
        ), ' ')
    FROM metadata_records
),
own AS (
    SELECT * REPLACE (
        if(model IN ('project', 'contact'), full_name, NULL) AS full_name,
        if(model IN ('project', 'contact'), description, NULL) AS description,
        if(model = 'contact', email, NULL) AS email,
        if(model = 'individual', origin_label, NULL) AS origin_label
    )
    FROM tidy
    WHERE model IN ('project', 'contact', 'subject', 'individual') AND business_id IS NOT NULL
)
SELECT
    model, record_id, sha256(business_id) AS entity_hk,
    TIMESTAMP '2026-04-02' AS load_datetime,
    'metadata_manager_' || model AS record_source,
    sha256(concat(record_id, full_name, description, email, origin_label)) AS hash_diff,
    full_name, description, email, origin_label
FROM own
