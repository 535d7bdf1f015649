-- The current rows of each quarterly load, for libraries with a hash that no earlier load saw.
WITH quarters (load_datetime, is_last) AS (
    VALUES
        (TIMESTAMP '2025-07-02', false), (TIMESTAMP '2025-10-02', false),
        (TIMESTAMP '2026-01-02', false), (TIMESTAMP '2026-04-02', true)
),
current_rows AS (
    SELECT
        load_datetime,
        record_id,
        trim(regexp_replace(
            COLUMNS('^(library_id|workflow|phenotype|library_type|assay|quality)$'),
            '[\r\n]', '', 'g'
        ), ' ')
    FROM library_changes JOIN quarters ON is_last OR cdc_timestamp <= load_datetime
    QUALIFY 1 = row_number() OVER (
        PARTITION BY load_datetime, record_id ORDER BY cdc_timestamp DESC, history_id DESC
    )
),
hashed AS (
    SELECT
        sha256(library_id) AS library_hk,
        load_datetime,
        'metadata_manager' AS record_source,
        sha256(concat(record_id, workflow, phenotype, library_type, assay, quality)) AS hash_diff,
        record_id, workflow, phenotype, library_type, assay, quality
    FROM current_rows
    WHERE library_id IS NOT NULL
)
SELECT *
FROM hashed
SEMI JOIN (
    SELECT library_hk, hash_diff, min(load_datetime) AS load_datetime FROM hashed GROUP BY ALL
) USING (library_hk, load_datetime)
